"""Feature importance from MLlib models: trees, logistic regression, permutation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    DecisionTreeClassificationModel, DecisionTreeClassifier, GBTClassificationModel, GBTClassifier, LogisticRegression,
    RandomForestClassificationModel, RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burdenkit.operators.forests import exchanged_predictions, forest_leaves
from burdenkit.session import materialize, ship_package

TREE_MODELS = {
    "decision_tree": lambda seed: DecisionTreeClassifier(maxDepth=5, seed=seed),
    "random_forest": lambda seed: RandomForestClassifier(numTrees=50, maxDepth=6, seed=seed),
    "boosted_trees": lambda seed: GBTClassifier(maxIter=30, maxDepth=4, seed=seed),
}


def as_model_input(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Features as one vector (remaining NULLs as 0) and the label as a double."""
    filled = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features],
                       F.col(label).cast("double").alias("label"))
    return VectorAssembler(inputCols=features, outputCol="features").transform(filled)


def ranked(spark, rows: list[tuple[str, float]], value_name: str, by_abs: bool = False) -> DataFrame:
    """(feature, value, rank) with rank 1 the largest (absolute) value, ties by name."""
    df = spark.createDataFrame(rows, f"feature string, {value_name} double")
    score = F.abs(F.col(value_name)) if by_abs else F.col(value_name)
    w = Window.orderBy(score.desc(), F.col("feature").asc())
    return df.select("feature", value_name, F.row_number().over(w).cast("int").alias("rank"))


def fit_trees(train: DataFrame, features: list[str], label: str, seed: int = 88) -> dict:
    data = as_model_input(train, features, label).cache()
    models = {name: make(seed).fit(data) for name, make in TREE_MODELS.items()}
    data.unpersist()
    return models


STORED_MODELS = {"decision_tree": DecisionTreeClassificationModel, "random_forest": RandomForestClassificationModel,
                 "boosted_trees": GBTClassificationModel}


def save_trees(models: dict, folder: str) -> None:
    for name, model in models.items():
        model.save(f"{folder}/{name}")


def load_trees(folder: str) -> dict:
    return {name: kind.load(f"{folder}/{name}") for name, kind in STORED_MODELS.items()}


def tree_importances(spark, models: dict, features: list[str]) -> DataFrame:
    """One row per model and feature with importance and rank."""
    parts = []
    for name, model in models.items():
        imp = model.featureImportances.toArray()
        parts.append(ranked(spark, [(f, float(imp[i])) for i, f in enumerate(features)], "importance")
                     .select(F.lit(name).alias("model"), "feature", "importance", "rank"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def logistic_coefficients(spark, train: DataFrame, features: list[str], label: str) -> DataFrame:
    """Signed coefficients of a logistic regression with intercept, ranked by size."""
    data = as_model_input(train, features, label)
    model = LogisticRegression(maxIter=200, regParam=0.0, tol=1e-10, standardization=False).fit(data)
    coef = model.coefficients.toArray()
    return ranked(spark, [(f, float(coef[i])) for i, f in enumerate(features)], "coefficient", by_abs=True)


def accuracy(predictions: DataFrame, group: list[str] | None = None) -> DataFrame:
    hit = (F.col("prediction") == F.col("label")).cast("double")
    return predictions.groupBy(*(group or [])).agg(F.avg(hit).alias("accuracy"))


def permutation_importance(model: RandomForestClassificationModel, test: DataFrame, features: list[str], label: str,
                           repeats: int = 10, seed: int = 88, block_rows: int = 500) -> DataFrame:
    """Mean and spread of the accuracy lost when one feature is shuffled.

    Rows are dealt at random into blocks of about ``block_rows``, and each block
    is one row with an array. There, the i-th member borrows the feature of the
    one some places on, a random number of places for each feature and repeat.
    So only the test rows themselves are shuffled between tasks, and a block is
    scored for all features and repeats at once.
    """
    ship_package(test.sparkSession)
    base = test.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features],
                       F.col(label).cast("double").alias("label"))
    blocks = test.count() // block_rows + 1
    dealt = materialize(base.withColumn("_block", F.floor(F.rand(seed) * blocks)), "dealt_rows")
    members = dealt.groupBy("_block").agg(F.collect_list(F.struct(*base.columns)).alias("_rows"))
    trials = F.array(*[F.struct(F.lit(f).alias("_f"), F.lit(r).alias("_r")) for f in features for r in range(repeats)])
    # at least one place on, unless the block has a single member
    turns = F.greatest(F.size("_rows") - 1, F.lit(1))
    places = F.transform(trials, lambda t: 1 + F.pmod(F.xxhash64(F.lit(seed), F.col("_block"), t["_f"], t["_r"]), turns))
    forest = forest_leaves(model)

    def hits_of_block(block: pa.Table) -> pa.Table:
        rows = block["_rows"].combine_chunks().flatten()
        *values, labels = [column.to_numpy(zero_copy_only=False) for column in rows.flatten()]
        turned = block["_places"].combine_chunks().flatten().to_numpy().reshape(len(features), repeats, 1)
        predicted = exchanged_predictions(forest, np.array(values), (np.arange(len(rows)) + turned) % len(rows))
        return pa.table({"_f": np.repeat(features, repeats), "_r": np.tile(np.arange(repeats), len(features)),
                         "_hits": (predicted == labels).sum(axis=2).ravel()})

    scored = (members.withColumn("_places", places).groupBy("_block")
              .applyInArrow(hits_of_block, "_f string, _r bigint, _hits bigint")
              .groupBy("_f", "_r").agg(F.sum("_hits").alias("_hits")))
    hit = (F.col("prediction") == F.col("label")).cast("long")
    base_row = model.transform(VectorAssembler(inputCols=features, outputCol="features").transform(base)).agg(
        F.sum(hit).alias("hits"), F.count(F.lit(1)).alias("m")).first()
    m, base_hits = base_row["m"], base_row["hits"] or 0
    # Drops are computed from whole hit counts, so an unused feature gives exactly 0.
    drops = scored.groupBy(F.col("_f").alias("feature")).agg(
        ((F.lit(repeats * base_hits) - F.sum("_hits")) / F.lit(repeats * m)).alias("mean_drop"),
        (F.stddev_pop("_hits") / F.lit(m)).alias("std_drop"))
    w = Window.orderBy(F.col("mean_drop").desc(), F.col("feature").asc())
    return drops.select("feature", "mean_drop", "std_drop", F.row_number().over(w).cast("int").alias("rank"))

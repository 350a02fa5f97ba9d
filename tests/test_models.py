"""Model-based feature screening: laws, held-out accuracy and an exact round trip."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from burdenkit.operators import importance as imp
from burdenkit.operators.forests import exchanged_predictions, forest_leaves
from burdenkit.plans import features
from burdenkit.sources.tables import read_table


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_tree_importance_laws(spark, sf):
    rows = features.tree_importance(spark, sf).toPandas()
    assert set(rows["model"]) == {"decision_tree", "random_forest", "boosted_trees"}
    for model, g in rows.groupby("model"):
        assert (g["importance"] >= 0).all()
        assert math.isclose(g["importance"].sum(), 1.0, rel_tol=1e-9)
        assert sorted(g["rank"]) == list(range(1, len(g) + 1))
        assert g.set_index("feature").loc["c_age", "rank"] <= 5


def test_logistic_importance_laws(spark, sf):
    a = features.logistic_importance(spark, sf).toPandas().set_index("feature")
    b = features.logistic_importance(spark, sf).toPandas().set_index("feature")
    assert a.loc["c_age", "coefficient"] > 0 and a.loc["c_age", "rank"] <= 5
    for f in a.index:
        assert math.isclose(a.loc[f, "coefficient"], b.loc[f, "coefficient"], rel_tol=1e-4, abs_tol=1e-9)


def test_forest_beats_majority_on_held_out_rows_and_permutation_laws(spark, sf):
    prepared, feats, models = features._trained(spark, sf)
    test = prepared.where(F.col("split") == "test")
    data = imp.as_model_input(test, feats, features.LABEL)
    hits = models["random_forest"].transform(data).agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    majority = test.groupBy(features.LABEL).count().agg(F.max("count")).first()[0] / test.count()
    assert hits > majority
    perm = imp.permutation_importance(models["random_forest"], test, feats, features.LABEL) \
        .toPandas().set_index("feature")
    rf = models["random_forest"].featureImportances.toArray()
    for i, f in enumerate(feats):
        if rf[i] == 0.0:
            assert perm.loc[f, "mean_drop"] == 0.0
    assert perm.loc["c_age", "mean_drop"] > 0


def test_exchanged_predictions_are_those_of_the_forest(spark):
    rng = np.random.default_rng(5)
    values = rng.integers(0, 40, (3, 400)).astype(float)
    labels = rng.integers(0, 3, 400).astype(float)

    def model_input(columns: np.ndarray, label: np.ndarray):
        df = spark.createDataFrame(np.column_stack([*columns, label]).tolist(), "a double, b double, c double, y double")
        return imp.as_model_input(df, ["a", "b", "c"], "y")

    # deep enough for trees of more than 64 leaves
    data = model_input(values, labels)
    forest = RandomForestClassifier(numTrees=5, maxDepth=12, seed=1).fit(data)
    leaves = forest_leaves(forest)
    assert len(leaves) > 5
    lenders = (np.arange(400) + np.array([[[7], [50]]] * 3)) % 400
    got = exchanged_predictions(leaves, values, lenders)
    for feature in range(3):
        for trial in range(2):
            exchanged = values.copy()
            exchanged[feature] = values[feature][lenders[feature, trial]]
            # a wrong prediction shows as a label that differs
            mixed = model_input(exchanged, got[feature, trial])
            assert forest.transform(mixed).where("prediction != label").count() == 0


def test_compare_importances_copies_sources(spark, sf):
    out = features.compare_importances(spark, sf).toPandas().set_index("feature")
    assert len(out) == 28
    trees = features.tree_importance(spark, sf).toPandas()
    sources = [(prefix, "importance", "importance", trees[trees["model"] == model]) for prefix, model in
               (("dt", "decision_tree"), ("rf", "random_forest"), ("gbt", "boosted_trees"))]
    sources += [("lr", "coefficient", "coefficient", features.logistic_importance(spark, sf).toPandas()),
                ("perm", "mean_drop", "mean_drop", features.permutation_importance(spark, sf).toPandas())]
    for prefix, name, value, source in sources:
        source = source.set_index("feature").loc[out.index]
        assert (out[f"{prefix}_{name}"] == source[value]).all() and (out[f"{prefix}_rank"] == source["rank"]).all()


def test_one_hot_round_trip(spark, data_root):
    d = f"{data_root}/odd"
    bank = read_table(spark, d, "bank_customers")
    out = features.one_hot(spark, d)
    for c in features.CODE_COLUMNS:
        ind = [x for x in out.columns if x.startswith(f"{c}_") and x[len(c) + 1:].lstrip("-").isdigit()]
        total = sum((F.col(x) for x in ind), F.lit(0))
        value = sum((F.col(x) * F.lit(int(x[len(c) + 1:])) for x in ind), F.lit(0))
        check = out.select(c, total.alias("t"), value.alias("v"))
        assert check.where(F.col(c).isNotNull() & ((F.col("t") != 1) | (F.col("v") != F.col(c)))).count() == 0
        assert check.where(F.col(c).isNull() & (F.col("t") != 0)).count() == 0
    assert out.count() == bank.count()

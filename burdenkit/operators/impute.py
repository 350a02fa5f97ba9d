"""Iterative regression imputation at scale.

Each round regresses every incomplete feature on all other features over the
rows where it was observed, and replaces its originally missing cells with the
predictions. The regressions need only Gram matrices (features x features
sums), which each partition computes with numpy and Spark adds up, so the
driver solves small systems whose size does not depend on the row count. The
predictions are applied as Spark column expressions. Rows without gaps add the
same to every round, so their sums are taken once; a round reads and writes only
rows with gaps, in the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenkit.session import materialize, ship_package

GRAM_SCHEMA = "t int, a int, b int, v double"


def _gram_partials(features: list[str], targets: list[str]):
    k = len(features)

    def run(batches):
        acc = np.zeros((len(targets), k + 1, k + 1))
        for pdf in batches:
            z = np.column_stack([np.ones(len(pdf)), pdf[features].to_numpy(dtype=float)])
            for i, t in enumerate(targets):
                known = ~pdf[f"_miss_{t}"].to_numpy(dtype=bool)
                zk = z[known]
                acc[i] += zk.T @ zk
        t_idx, a_idx, b_idx = np.meshgrid(np.arange(len(targets)), np.arange(k + 1), np.arange(k + 1),
                                          indexing="ij")
        yield pd.DataFrame({"t": t_idx.ravel().astype("int32"), "a": a_idx.ravel().astype("int32"),
                            "b": b_idx.ravel().astype("int32"), "v": acc.ravel()})
    return run


def _solve(gram: np.ndarray, j: int, ridge: float = 1e-8) -> np.ndarray | None:
    """Coefficients (intercept first) of column j on the others, or None without data."""
    if gram[0, 0] < 2:
        return None
    idx = [i for i in range(gram.shape[0]) if i != j]
    a = gram[np.ix_(idx, idx)]
    b = gram[idx, j]
    scale = np.maximum(np.diag(a), 1.0)
    coef = np.linalg.lstsq(a + ridge * np.diag(scale), b, rcond=None)[0]
    full = np.zeros(gram.shape[0])
    full[idx] = coef
    return full


def _prediction(coef: np.ndarray, features: list[str]) -> Column:
    expr = F.lit(float(coef[0]))
    for i, f in enumerate(features, start=1):
        if coef[i] != 0.0:
            expr = expr + F.lit(float(coef[i])) * F.col(f)
    return expr


def iterative_impute(df: DataFrame, targets: list[str], extra: dict[str, Column],
                     max_iter: int = 100, tol: float = 1e-3) -> DataFrame:
    """Fill NULLs of ``targets`` by repeated linear regression on the other features.

    ``extra`` adds predictor columns (codes, indicators) as expressions over
    ``df``. Start values are column means; rounds stop after ``max_iter`` or
    when no imputed value moves by more than ``tol`` x the column's known range.
    Known values are never changed.
    """
    spark = df.sparkSession
    ship_package(spark)
    stats = df.agg(*[x for c in targets for x in (F.avg(c).alias(f"m_{c}"), F.min(c).alias(f"lo_{c}"),
                                                  F.max(c).alias(f"hi_{c}"),
                                                  F.count_if(F.col(c).isNull()).alias(f"n_{c}"))]).first()
    mean = {c: stats[f"m_{c}"] if stats[f"m_{c}"] is not None else 0.0 for c in targets}
    span = {c: (stats[f"hi_{c}"] - stats[f"lo_{c}"]) if stats[f"m_{c}"] is not None else 0.0
            for c in targets}
    incomplete = [c for c in targets if stats[f"n_{c}"] > 0]
    extra_names = list(extra)
    features = list(targets) + extra_names
    work = df.select(
        "*", *[F.col(c).isNull().alias(f"_miss_{c}") for c in targets],
        *[F.coalesce(F.col(c).cast("double"), F.lit(mean[c])).alias(f"_z_{c}") for c in targets],
        *[expr.cast("double").alias(f"_z_{n}") for n, expr in extra.items()])
    zcols = [f"_z_{f}" for f in features]
    if not incomplete:
        return df

    def sums_of(rows: DataFrame) -> np.ndarray:
        partial = rows.select(*zcols, *[f"_miss_{t}" for t in incomplete]).toDF(
            *features, *[f"_miss_{t}" for t in incomplete]).mapInPandas(
            _gram_partials(features, incomplete), GRAM_SCHEMA)
        grams = np.zeros((len(incomplete), len(features) + 1, len(features) + 1))
        for r in partial.groupBy("t", "a", "b").agg(F.sum("v").alias("v")).collect():
            grams[r["t"], r["a"], r["b"]] = r["v"]
        return grams

    gaps = reduce(Column.__or__, [F.col(f"_miss_{t}") for t in incomplete])
    complete = work.where(~gaps)
    settled = sums_of(complete)
    work = materialize(work.where(gaps), "impute_start")
    for _ in range(max_iter):
        grams = settled + sums_of(work)
        updates = {}
        for i, t in enumerate(incomplete):
            coef = _solve(grams[i], features.index(t) + 1)
            if coef is not None:
                pred = _prediction(coef, zcols)
                updates[f"_z_{t}"] = F.when(F.col(f"_miss_{t}"), pred).otherwise(F.col(f"_z_{t}"))
        if not updates:
            break
        stepped = materialize(work.select(
            *[updates.get(c, F.col(c)).alias(c) for c in work.columns],
            *[F.col(c).alias(f"_prev{c}") for c in updates]), "impute_round")
        moved = stepped.agg(*[F.max(F.abs(F.col(c) - F.col(f"_prev{c}"))).alias(c) for c in updates]).first()
        work = stepped.drop(*[f"_prev{c}" for c in updates])
        if all((moved[f"_z_{t}"] or 0.0) <= tol * span[t] for t in incomplete if f"_z_{t}" in updates):
            break
    return complete.unionByName(work).select(*[F.col(f"_z_{c}").alias(c) if c in targets else F.col(c) for c in df.columns])

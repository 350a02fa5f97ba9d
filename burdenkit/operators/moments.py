"""Pairwise co-moments of many numeric columns in one distributed pass.

Each partition computes, with numpy over Arrow batches, the pairwise-complete
count, sums, sums of squares and cross products of all column pairs (a few
small matrices), and Spark adds the partial results. Values are shifted by a
per-column centre first, so the final variances do not suffer from
cancellation. The output has one row per ordered column pair, whatever the
number of rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burdenkit.session import ship_package

MOMENT_SCHEMA = "a int, b int, n long, sa double, sb double, saa double, sbb double, sab double"


def _partial_moments(columns: list[str], centre: list[float]):
    k = len(columns)
    shift = np.array(centre, dtype=float)

    def run(batches):
        n = np.zeros((k, k))
        sa = np.zeros((k, k))
        saa = np.zeros((k, k))
        sab = np.zeros((k, k))
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype=float, na_value=np.nan) - shift
            m = (~np.isnan(x)).astype(float)
            z = np.where(m > 0, x, 0.0)
            n += m.T @ m
            sa += z.T @ m
            saa += (z * z).T @ m
            sab += z.T @ z
        ia, ib = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({"a": ia.ravel().astype("int32"), "b": ib.ravel().astype("int32"),
                            "n": n.ravel().astype("int64"), "sa": sa.ravel(), "sb": sa.T.ravel(),
                            "saa": saa.ravel(), "sbb": saa.T.ravel(), "sab": sab.ravel()})
    return run


def pairwise_moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """(a, b, n, sa, sb, saa, sbb, sab) over rows where both columns are present.

    ``a`` and ``b`` index ``columns``; sums are of values minus the column mean.
    """
    ship_package(df.sparkSession)
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns]).first()
    centre = [float(means[c]) if means[c] is not None else 0.0 for c in columns]
    data = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    partial = data.mapInPandas(_partial_moments(columns, centre), MOMENT_SCHEMA)
    return partial.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])


def pearson_from_moments(m: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """Correlation from co-moments; NULL when n < 2 or a column is constant."""
    n = F.col("n").cast("double")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    va = F.col("saa") - F.col("sa") * F.col("sa") / n
    vb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    ok = (F.col("n") >= 2) & (va > F.lit(tolerance) * F.col("saa")) & (vb > F.lit(tolerance) * F.col("sbb"))
    corr = F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(va * vb))))
    return m.select("a", "b", "n", corr.alias("corr"))

"""Exact continuous percentiles without collecting a group into one task.

Spark's exact ``percentile`` aggregate keeps every value of a group in one
task's memory, and a sort can't part equal values. Here rows are first counted
per distinct value, the counts are added up in order of value, and each
percentile is read from the one or two values that cover ``p x (n - 1)``, with
linear interpolation. A value that most rows share is one counted row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burdenkit.operators.cohort import null_safe_join
from burdenkit.operators.numbering import add_running_total


def exact_percentiles(df: DataFrame, group_cols: list[str], value_col: str,
                      probs: dict[str, float]) -> DataFrame:
    """One row per group with a column per named probability (NULL-free values only).

    Groups without any non-NULL value are absent.
    """
    counts = (df.where(F.col(value_col).isNotNull())
              .groupBy(*group_cols, F.col(value_col).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_n")))
    return percentiles_of_counts(counts, group_cols, "_v", "_n", probs)


def percentiles_of_counts(counts: DataFrame, group_cols: list[str], value_col: str, count_col: str,
                          probs: dict[str, float]) -> DataFrame:
    """``exact_percentiles`` of rows that are already counted per group and distinct value."""
    rows = counts.select(*group_cols, F.col(value_col).alias("_v"), F.col(count_col).alias("_n"))
    ordered = add_running_total(rows, [*group_cols, "_v"], "_n", "_before")
    sizes = ordered.groupBy(*group_cols).agg(F.min("_before").alias("_first"), F.sum("_n").alias("_size"))
    placed = null_safe_join(ordered, sizes, group_cols, "inner")
    after = F.col("_before") + F.col("_n") - F.col("_first")
    last = F.col("_size") - 1
    found = placed.groupBy(*group_cols).agg(F.max("_size").alias("_size"), *[
        F.min(F.when(after > at, F.col("_v"))).alias(f"_{end}_{name}") for name, p in probs.items()
        for end, at in (("lo", F.floor(p * last)), ("hi", F.least(F.floor(p * last) + 1, last)))])

    def value(name: str, p: float):
        low, high, h = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), p * last
        return (low + (h - F.floor(h)) * (high - low)).alias(name)

    return found.select(*group_cols, *[value(name, float(p)) for name, p in probs.items()])

"""Gaussian density curves of many columns from counts on a fine grid.

Values are counted in cells a fortieth of the bandwidth wide, and each cell acts as its mean. Around a mean the first
error term vanishes, so a value u bandwidths away is off by about (u^2 - 1) / 12,800 of its share: under 1% as far as ten
bandwidths. Farther values are left out, which together are less than a thousandth of what a single value gives at its
own place. A cell meets only the points it reaches, so no plan compares all values with all points.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burdenkit.operators.profile import unpivot
from burdenkit.session import materialize

CELLS_PER_BANDWIDTH = 40


def density_curves(df: DataFrame, columns: list[str], points: int = 200, few: int = 10) -> DataFrame:
    """``points`` evenly spaced x per column with the density there and the bandwidth, deviation x n^(-1/5).

    NULL and non-finite values don't count. Columns with at most ``few`` distinct values are left out.
    """
    def finite(names: list[str]) -> DataFrame:
        return unpivot(df, names).where(F.abs("value") < F.lit(math.inf))

    # one row per column, small enough to send to every task
    stats = materialize(finite(columns).groupBy("column_name").agg(
        F.count("value").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"),
        F.stddev_samp("value").alias("deviation")).where("lo < hi").select(
        "column_name", "n", "lo", "hi", (F.col("deviation") * F.pow("n", F.lit(-0.2))).alias("bandwidth")), "density_stats")
    cell = F.floor((F.col("value") - F.col("lo")) / F.col("bandwidth") * CELLS_PER_BANDWIDTH)
    cells = materialize(finite(columns).join(F.broadcast(stats), "column_name").groupBy("column_name", cell.alias("cell")).agg(
        F.count("value").alias("weight"), F.avg("value").alias("mean"), (F.min("value") < F.max("value")).alias("mixed")), "density_cells")
    # a mixed cell has two distinct values at least; only columns that may have few are counted exactly
    least = cells.groupBy("column_name").agg(F.sum(F.when(F.col("mixed"), 2).otherwise(1)).alias("distinct"))
    unsure = [r["column_name"] for r in least.where(F.col("distinct") <= few).collect()]
    if unsure:
        counted = finite(unsure).groupBy("column_name").agg(F.count_distinct("value").alias("distinct"))
        left_out = [r["column_name"] for r in counted.where(F.col("distinct") <= few).collect()]
        stats, cells = (t.where(~F.col("column_name").isin(left_out)) for t in (stats, cells))

    step = (F.col("hi") - F.col("lo")) / (points - 1)
    reach = F.sqrt(2 * F.log(1000.0 * F.col("n"))) * F.col("bandwidth")
    first = F.greatest(F.ceil((F.col("mean") - reach - F.col("lo")) / step), F.lit(0))
    last = F.least(F.floor((F.col("mean") + reach - F.col("lo")) / step), F.lit(points - 1))
    reached = cells.join(F.broadcast(stats), "column_name").withColumns({"first": first, "last": last}).where("first <= last").select(
        "*", F.explode(F.sequence("first", "last")).alias("at"))
    distance = (F.col("lo") + F.col("at") * step - F.col("mean")) / F.col("bandwidth")
    sums = reached.groupBy("column_name", "at").agg(F.sum(F.col("weight") * F.exp(-distance * distance / 2)).alias("total"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("at"))
    density = F.coalesce("total", F.lit(0.0)) / (F.col("n") * F.col("bandwidth") * math.sqrt(2 * math.pi))
    return grid.join(sums, ["column_name", "at"], "left").select(
        "column_name", (F.col("at") + 1).cast("int").alias("point"),
        F.when(F.col("at") == points - 1, F.col("hi")).otherwise(F.col("lo") + F.col("at") * step).alias("x"),
        density.alias("density"), "bandwidth")

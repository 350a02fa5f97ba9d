"""Per-key series statistics that stay parallel when one key holds most rows.

A window partitioned by user puts all of a user's rows in one task. Here
rows are numbered globally in (key, order) sequence with distributed
numbering and cut into blocks of equal size. A window runs per block, which
also holds the few rows before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burdenkit.operators.numbering import add_row_number
from burdenkit.operators.quantiles import exact_percentiles

BLOCK_ROWS = 100_000

def trailing_frames(df: DataFrame, key: str, order: list[str], value: str, n: int = 7) -> DataFrame:
    """Every row with ``_frame``: its own value and those of up to n-1 rows before it."""
    block = F.floor(F.col("_pos") / BLOCK_ROWS)
    numbered = add_row_number(df, [key, *order], name="_pos", start=0)
    # the last rows of a block are also sent to the next one, whose first rows look back at them
    ends = F.col("_pos") % BLOCK_ROWS >= BLOCK_ROWS - (n - 1)
    copies = numbered.select("*", F.explode(F.when(ends, F.array(block, block + 1)).otherwise(F.array(block))).alias("_block"))
    window = Window.partitionBy("_block").orderBy("_pos").rowsBetween(-(n - 1), 0)
    pair = F.struct(F.col(key).alias("k"), F.col(value).cast("double").alias("v"))
    framed = copies.select("*", F.collect_list(pair).over(window).alias("_rows")).where(F.col("_block") == block)
    own = F.filter("_rows", lambda r: r["k"].eqNullSafe(F.col(key)) & r["v"].isNotNull())
    return framed.select(*df.columns, F.transform(own, lambda r: r["v"]).alias("_frame"))


def frame_mean(frame: Column) -> Column:
    return F.aggregate(frame, F.lit(0.0), lambda acc, x: acc + x) / F.size(frame)


def frame_median(frame: Column) -> Column:
    s = F.array_sort(frame)
    size = F.size(s)
    mid = F.floor(size / 2).cast("int")
    return F.when(size % 2 == 1, F.get(s, mid)).otherwise((F.get(s, mid - 1) + F.get(s, mid)) / 2)


def moving_average(df: DataFrame, key: str, order: list[str], value: str, n: int = 7,
                   name: str = "moving_avg") -> DataFrame:
    """Mean of each row's value and the n-1 values before it within its key."""
    frames = trailing_frames(df, key, order, value, n)
    return frames.select(*df.columns, frame_mean(F.col("_frame")).alias(name))


def moving_median(df: DataFrame, key: str, order: list[str], value: str, n: int = 7,
                  name: str = "moving_median") -> DataFrame:
    """Median of each row's value and the n-1 values before it within its key."""
    frames = trailing_frames(df, key, order, value, n)
    return frames.select(*df.columns, frame_median(F.col("_frame")).alias(name))


def distribution_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key: n, median, p90, mode, sample excess kurtosis and entropy (bits).

    Moments, the mode and the entropy come from partial aggregates (frequencies
    per key and value), and the percentiles from distributed exact quantiles,
    so a dominant key is never gathered into one task.
    """
    vals = df.select(key, F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    moments = vals.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.kurtosis("x").alias("_g2"),
                                    F.var_pop("x").alias("_var"))
    n = F.col("n")
    kurt = F.when((n >= 4) & (F.col("_var") > 0),
                  ((n + 1) * F.col("_g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    freq = vals.groupBy(key, "x").agg(F.count(F.lit(1)).alias("c"))
    shape = freq.groupBy(key).agg(
        F.max(F.struct(F.col("c"), (-F.col("x")).alias("neg"))).alias("_top"),
        F.sum(F.col("c") * F.log2("c")).alias("_clogc"), F.sum("c").alias("_total"))
    entropy = F.log2(F.col("_total")) - F.col("_clogc") / F.col("_total")
    pct = exact_percentiles(vals, [key], "x", {"median": 0.5, "p90": 0.9})
    return moments.join(shape, key).join(pct, key, "left").select(
        key, F.col("n").cast("bigint").alias("n"), "median", "p90", (-F.col("_top.neg")).alias("mode"),
        kurt.alias("kurtosis"), F.greatest(entropy, F.lit(0.0)).alias("entropy"))

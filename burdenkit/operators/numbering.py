"""Gap-free row numbers over a global order, without a single-task window.

A global ``row_number()`` window moves every row into one task. Instead the
rows are range-partitioned and sorted, each partition's size is counted, and
each row's number is its partition's offset plus its position inside the
partition. Only the per-partition counts (one row per partition) are
broadcast. The sorted rows are written once to the shared folder first, so
that both passes see the same partitioning and survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burdenkit.session import materialize


def _sort_key(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_last()


def add_row_number(df: DataFrame, order_by: list, name: str = "LogID",
                   start: int | Column = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ascending order of ``order_by``, NULLs last."""
    columns = df.columns
    tagged = materialize(df.sort(*[_sort_key(c) for c in order_by])
                         .select("*", F.spark_partition_id().alias("_part"),
                                 F.monotonically_increasing_id().alias("_mono")), "numbered")
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (tagged.join(F.broadcast(offsets), "_part")
            .select(*columns, (start_col + F.col("_before") + F.col("_mono") - F.col("_first"))
                    .cast("bigint").alias(name)))


def add_running_total(df: DataFrame, order_by: list, amount: str, name: str) -> DataFrame:
    """The total of ``amount`` over all rows before each row, in ascending order of ``order_by``, NULLs last."""
    columns, keys = df.columns, [_sort_key(c) for c in order_by]
    tagged = materialize(df.sort(*keys).select("*", F.spark_partition_id().alias("_part")), "ordered")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy("_part").agg(F.sum(amount).alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    return (tagged.join(F.broadcast(offsets), "_part")
            .select(*columns, (F.col("_offset") + F.coalesce(F.sum(amount).over(inside), F.lit(0))).alias(name)))

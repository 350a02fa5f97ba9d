"""Table updates expressed as joins: fill a column by key, overwrite by condition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_from(target: DataFrame, source: DataFrame, key: str | list[str],
                columns: list[str]) -> DataFrame:
    """Add ``columns`` to ``target`` if missing and fill them from ``source`` by key.

    ``source`` must hold at most one row per key. Target rows without a match
    keep their current value (NULL for a newly added column).
    """
    keys = [key] if isinstance(key, str) else list(key)
    out = target
    for c in columns:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast(source.schema[c].dataType))
    src = source.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns],
                        F.lit(True).alias("_matched"))
    joined = out.join(src, keys, "left")
    return joined.select(*[
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        if c in columns else F.col(c) for c in out.columns])


def update_where(df: DataFrame, condition: Column, values: dict[str, Column]) -> DataFrame:
    """Overwrite ``values`` in rows meeting ``condition``; other rows are unchanged."""
    return df.select(*[F.when(condition, values[c]).otherwise(F.col(c)).alias(c)
                       if c in values else F.col(c) for c in df.columns])

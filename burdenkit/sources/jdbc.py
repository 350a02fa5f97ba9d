"""Relational database export and parallel read-back over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_size: int = 1000) -> None:
    """Replace ``table`` with the rows of ``df``, inserting in batches."""
    (df.write.mode("overwrite").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str, slices: int,
              properties: dict | None = None, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read ``table`` in ``slices`` parallel range queries over ``partition_column``."""
    if bounds is None:
        row = spark.read.jdbc(url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                                   f"FROM {table}) b", properties=properties or {}).first()
        bounds = (row["lo"] or 0, row["hi"] or 0)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=bounds[0],
                           upperBound=bounds[1] + 1, numPartitions=slices, properties=properties or {})


def round_trip(df: DataFrame, url: str, table: str, key: str, slices: int = 8,
               properties: dict | None = None) -> DataFrame:
    """Write ``df`` to a database table and read it back in parallel slices by ``key``."""
    write_jdbc(df, url, table, properties)
    bounds = df.agg(F.min(key), F.max(key)).first()
    return read_jdbc(df.sparkSession, url, table, key, slices, properties,
                     (bounds[0] or 0, bounds[1] or 0))

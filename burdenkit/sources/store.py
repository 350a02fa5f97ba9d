"""Writing stored datasets: named tables, period partitions, CSV exports."""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_tables(tables: dict[str, DataFrame], out_dir: str, concurrent: bool = True) -> dict[str, str]:
    """Overwrite one Parquet dataset per named table; returns their paths.

    The writes are independent jobs, so they are submitted together from
    several threads and Spark runs their tasks side by side.
    """
    from concurrent.futures import ThreadPoolExecutor

    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in tables}

    def write(name: str) -> None:
        tables[name].write.mode("overwrite").parquet(paths[name])

    if concurrent and len(tables) > 1:
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            list(pool.map(write, tables))
    else:
        for name in tables:
            write(name)
    return paths


def write_by_period(df: DataFrame, path: str, period: str = "Year") -> str:
    """Write a fact partitioned by period, replacing only the periods written.

    The rebalance hint groups rows of a period into few tasks, so each period
    gets a few well-sized files instead of one per task; adaptive execution
    splits a period that is too large and merges small ones.
    """
    (df.hint("rebalance", period).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(period).parquet(path))
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Export a result as CSV with a header and no index column."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def append_record(spark: SparkSession, log: str, record: dict) -> None:
    """Add a record to a log. It is one file, renamed into place, so readers see it whole or not at all."""
    spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1).write.mode("append").text(log)


def read_records(spark: SparkSession, log: str) -> list[dict]:
    """All records of a log, in no order; none if the log doesn't exist yet."""
    try:
        return [json.loads(row["value"]) for row in spark.read.text(log).collect()]
    except AnalysisException:
        return []


def latest_version(spark: SparkSession, base: str) -> dict:
    """The last record of what was published under ``base``; empty if nothing was."""
    return max(read_records(spark, f"{base.rstrip('/')}/_versions"), key=lambda r: (r["number"], r["path"]), default={})


def announce_version(spark: SparkSession, base: str, path: str, **details) -> None:
    """Make ``path``, which must be complete, the current version under ``base``."""
    number = latest_version(spark, base).get("number", 0) + 1
    append_record(spark, f"{base.rstrip('/')}/_versions", {"number": number, "path": path, **details})


def new_version(base: str) -> str:
    """A folder under ``base`` that no version uses yet."""
    return f"{base.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"


def publish_version(df: DataFrame, base: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version under ``base`` and announce it as current.

    Readers follow the log of versions, so a half-written version is never
    visible and the version being read is never overwritten.
    """
    path = new_version(base)
    df.write.partitionBy(*(partition_by or [])).parquet(path)
    announce_version(df.sparkSession, base, path)
    return path


def current_version(spark: SparkSession, base: str) -> str | None:
    """The path of the current version under ``base``, if any."""
    return latest_version(spark, base).get("path")


def replace_periods(df: DataFrame, base: str, periods: list[int], period: str = "Year") -> None:
    """Make the rows of ``df`` the whole content of ``periods`` in the table under ``base``; other periods stay as they are.

    Each period is a folder of its own, and a version of the table names the folder of every period. One record switches
    all of them, so readers see either the old or the new rows. A period that ``df`` has no rows for becomes empty.
    """
    path = new_version(base)
    df.where(F.col(period).isin(periods)).withColumn("_period", F.col(period)).hint("rebalance", "_period") \
        .write.partitionBy("_period").parquet(path)
    written = {row["_period"] for row in df.sparkSession.read.parquet(path).select("_period").distinct().collect()}
    kept = {p: at for p, at in latest_version(df.sparkSession, base).get("periods", {}).items() if int(p) not in periods}
    announce_version(df.sparkSession, base, path, periods=kept | {str(p): f"{path}/_period={p}" for p in written})


def read_periods(spark: SparkSession, base: str) -> DataFrame:
    """The current rows of a table kept by ``replace_periods``."""
    return spark.read.parquet(*latest_version(spark, base)["periods"].values())

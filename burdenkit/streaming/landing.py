"""One current table of observations from zipped extracts that land in any order.

Each batch of archives is parsed, cleaned and stored as a change. Of the extracts that carry a natural key, only the
newest counts, by the time of its file and then its path. That order comes from the files and not from their arrival, so
late, repeated or regrouped batches lead to the same table. Changes are folded into a base whenever they outgrow it: each
row is rewritten a few times at most, and a reader meets at most twice the rows of the table.

What was stored is recorded in a log after it is complete. A batch that is repeated after a stop is found there and
skipped; one that was cut short is written anew, and its leftovers are never read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenkit.operators.clean import clean_indicators
from burdenkit.operators.cohort import null_safe_join
from burdenkit.operators.maintenance import NATURAL_KEY
from burdenkit.operators.star import FACT_VALUES
from burdenkit.session import materialize
from burdenkit.sources.archives import parse_archives, quarantine, typed_feed_rows
from burdenkit.sources.store import append_record, new_version, read_records

ORIGIN = ("source_time", "source_path")
LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def newest_extracts(rows: DataFrame) -> DataFrame:
    """Rows of the newest extract of each natural key, repeats kept; NULLs in a key are equal."""
    stamp = F.struct(*ORIGIN)
    newest = rows.groupBy(*NATURAL_KEY).agg(F.max(stamp).alias("_newest"))
    return null_safe_join(rows, newest, NATURAL_KEY, "inner").where(stamp == F.col("_newest")).drop("_newest")


def _stored_rows(spark: SparkSession, records: list[dict]) -> tuple[list[dict], DataFrame | None]:
    """The last base with the changes since, and their rows."""
    base = max((r for r in records if r["kind"] == "base"), key=lambda r: r["batch"], default=None)
    live = [r for r in records if r["kind"] == "change" and (base is None or r["batch"] > base["batch"])]
    live += [base] if base else []
    parts = [spark.read.parquet(r["rows"]) for r in live]
    return live, reduce(DataFrame.unionByName, parts) if parts else None


def store_extracts(listing: DataFrame, batch: int, table_dir: str) -> None:
    """Take one batch of archives into the table under ``table_dir``; a batch that is already stored changes nothing."""
    spark, log = listing.sparkSession, f"{table_dir}/_log"
    records = read_records(spark, log)
    if all(r["batch"] < batch for r in records):
        folder = new_version(table_dir)
        parsed = materialize(parse_archives(listing), "landed_archives")
        quarantine(parsed).write.parquet(f"{folder}/quarantine")
        clean = clean_indicators(typed_feed_rows(parsed, ORIGIN), ORIGIN).select(*ORIGIN, *FACT_VALUES)
        newest_extracts(clean).write.parquet(f"{folder}/rows")
        size = spark.read.parquet(f"{folder}/rows").count()
        append_record(spark, log, {"kind": "change", "batch": batch, "rows": f"{folder}/rows", "size": size,
                                   "quarantine": f"{folder}/quarantine"})
        records = read_records(spark, log)
    live, rows = _stored_rows(spark, records)
    changed = sum(r["size"] for r in live if r["kind"] == "change")
    if len(live) > 1 and changed >= sum(r["size"] for r in live if r["kind"] == "base"):
        folder = new_version(table_dir)
        newest_extracts(rows).write.parquet(folder)
        append_record(spark, log, {"kind": "base", "batch": max(r["batch"] for r in live), "rows": folder,
                                   "size": spark.read.parquet(folder).count()})


def current_observations(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as it stands: every row of the newest extract of its natural key, with that extract's path."""
    live, rows = _stored_rows(spark, read_records(spark, f"{table_dir}/_log"))
    if rows is None:
        raise ValueError(f"no extract has landed in {table_dir}")
    return (newest_extracts(rows) if len(live) > 1 else rows).select("source_path", *FACT_VALUES)


def rejected_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lines that were rejected and archives that could not be opened, of every batch so far."""
    changes = [r["quarantine"] for r in read_records(spark, f"{table_dir}/_log") if r["kind"] == "change"]
    return spark.read.parquet(*changes)


def follow_extracts(spark: SparkSession, landing: str, table_dir: str, file_format: str = "binaryFile",
                    max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start taking in the files that land in ``landing``, from where the last run stopped.

    ``landing`` is a folder of archives, or with ``file_format="parquet"`` one of listings that hold them. Progress is
    saved beside the table. With ``available_now`` the query ends when it has caught up.
    """
    # by default, files a week older than the newest one seen are passed over
    reader = spark.readStream.format(file_format).schema(LISTING_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.load(landing).writeStream.option("checkpointLocation", f"{table_dir}/_progress").foreachBatch(
        lambda listing, batch: store_extracts(listing, batch, table_dir))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

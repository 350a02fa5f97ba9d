"""Cleaning the indicator feed continuously with Structured Streaming.

New feed files landing in a folder are read as a stream with the declared
schema, validated, deduplicated across all batches with streaming
``dropDuplicates`` (its state lives in the checkpoint), parsed, and appended
to a Parquet table by the file sink. The checkpoint records source offsets,
state and committed output together, so a stopped job resumes where it
stopped with no lost or doubled rows. For large state, run with the RocksDB
state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from burdenkit.operators.clean import CLEAN_COLUMNS, derive_columns, validate_rows
from burdenkit.functions.codebooks import FEED_KEPT_COLUMNS
from burdenkit.sources.tables import feed_schema


def clean_stream(stream: DataFrame) -> DataFrame:
    """The streaming form of feed cleaning: filter, deduplicate across batches, parse."""
    kept = validate_rows(stream.select(*FEED_KEPT_COLUMNS)).dropDuplicates(FEED_KEPT_COLUMNS)
    return derive_columns(kept).select(*CLEAN_COLUMNS)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_clean_stream(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       state_store: str | None = ROCKSDB_PROVIDER, max_bytes_per_trigger: int | None = None):
    """Start the streaming clean from ``landing_dir`` into ``output_dir``.

    Every micro-batch opens and commits the whole state, so a backlog is best cut by size
    (``max_bytes_per_trigger``): then many small files need no more of them
    than a few large ones. Spark takes either this limit or that on files, not both.

    The deduplication state holds every distinct kept row seen so far, so by
    default it lives in the RocksDB state store (on local disk, backed up to
    the checkpoint) rather than in executor memory. The provider is recorded
    in the checkpoint; restarts must use the same one.
    """
    if state_store:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", state_store)
    reader = spark.readStream.schema(feed_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    cleaned = clean_stream(reader.parquet(landing_dir))
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output_dir)


def run_until_caught_up(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> None:
    """Process everything that has landed so far, then stop."""
    query = start_clean_stream(spark, landing_dir, output_dir, checkpoint_dir, True, max_files_per_trigger,
                               max_bytes_per_trigger=max_bytes_per_trigger)
    query.awaitTermination()
    if query.exception():
        raise query.exception()

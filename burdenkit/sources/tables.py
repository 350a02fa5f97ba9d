"""Reading the input tables, one Parquet dataset per table name."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burdenkit.functions.codebooks import FEED_COLUMNS
from burdenkit.session import code_digest


_TYPES = {"int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
          "string": T.StringType()}


def feed_schema() -> T.StructType:
    """The declared 34-column schema of the indicator feed."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in FEED_COLUMNS])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table by name from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, name: str = "indicator_feed") -> DataFrame:
    """Read the indicator feed with its declared schema (no inference pass)."""
    return spark.read.schema(feed_schema()).parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A headered CSV scan; with a schema no inference pass is made.

    Rows end in a line feed. Quoted fields may hold commas, line breaks and doubled quotes; backslashes are plain text.
    """
    # a file whose header names other columns, or in another order, is refused instead of loaded wrongly
    reader = spark.read.options(header=True, multiLine=True, lineSep="\n", escape='"', enforceSchema=False)
    return (reader.schema(schema) if schema is not None else reader.option("inferSchema", True)).csv(path)


def read_file_set(spark: SparkSession, folder: str, pattern: str, exclude: str | None = None,
                  file_format: str = "csv", schema: T.StructType | None = None) -> DataFrame:
    """All files of a folder matching ``pattern`` in one scan, labelled by file name.

    ``label`` is the leading run of letters and spaces of the file name
    ('Unknown' when empty); ``source_file`` is the name itself.
    """
    reader = spark.read.format(file_format).option("pathGlobFilter", pattern)
    if file_format == "csv":
        reader = reader.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(folder).withColumn("source_file", F.url_decode(F.col("_metadata.file_name")))
    if exclude:
        df = df.where(~F.col("source_file").rlike(exclude))
    lead = F.rtrim(F.regexp_extract("source_file", r"^([\p{L} ]*)", 1))
    return df.withColumn("label", F.when(lead == "", F.lit("Unknown")).otherwise(lead))


def read_parquet_union(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Several Parquet datasets read as one, columns matched by name."""
    return spark.read.option("mergeSchema", True).parquet(*paths)


def input_fingerprint(spark: SparkSession, data_dir: str, tables: list[str]) -> str:
    """A short digest of the input files' paths, sizes and modification times, and of this package's code."""
    files = spark.read.format("binaryFile").load([table_path(data_dir, t) for t in tables])
    digest = F.xxhash64("path", "length", "modificationTime")
    summary = files.agg(F.count(F.lit(1)), F.bit_xor(digest), F.sum(digest.cast("decimal(38,0)"))).first()
    return hashlib.sha1("|".join([*map(str, summary), code_digest()]).encode()).hexdigest()[:16]

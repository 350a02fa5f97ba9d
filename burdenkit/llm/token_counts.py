"""Token counts with a cache keyed by content digest and tokenizer version.

Equal texts are encoded once, and texts counted by an earlier run are not encoded again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenkit.llm.columns import free_name
from burdenkit.llm.encoding import encoder, vocabulary_digest
from burdenkit.session import run_folder, ship_package
from burdenkit.sources.tables import read_table

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


def _digest(text):
    return F.unhex(F.sha2(text.cast("binary"), 256))


def _encode_lengths(tokenizer: str):
    def count(batches):
        ids = encoder(tokenizer)
        for batch in batches:
            batch["n_tokens"] = [len(ids(t)) for t in batch.pop("text")]
            yield batch

    return count


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """``docs`` with ``n_bytes`` and ``n_tokens`` for every row.

    ``tokenizer`` is the path of a vocabulary file that every executor can open; ``cache`` is a
    folder on shared storage, created if absent; a digest that two jobs or a repeated write have
    stored twice counts once. A NULL text counts as empty. Repeated rows stay, each with its count; other columns pass through, and
    columns already named ``n_bytes`` or ``n_tokens`` are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    version = vocabulary_digest(tokenizer)
    digest = free_name(docs, "digest")
    # a first, empty append makes the folder readable for the join below
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    text = F.coalesce("text", F.lit(""))
    known = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    # the partial aggregate leaves one row per text and task before texts move
    distinct = docs.select(_digest(text).alias("digest"), text.alias("text")).groupBy("digest").agg(
        F.first("text").alias("text"))
    misses = distinct.join(known, "digest", "left_anti")
    (misses.mapInPandas(_encode_lengths(tokenizer), "digest binary, n_tokens bigint")
     .select(F.lit(version).alias("tokenizer"), "digest", "n_tokens")
     .write.mode("append").parquet(cache))
    counts = (spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
              .groupBy(F.col("digest").alias(digest)).agg(F.min("n_tokens").alias("n_tokens")))
    keyed = docs.drop("n_bytes", "n_tokens").withColumns(
        {digest: _digest(text), "n_bytes": F.octet_length(text).cast("bigint")})
    return keyed.join(counts, digest).drop(digest)


def document_token_counts(spark: SparkSession, data_dir: str, context: int = 1024) -> DataFrame:
    """Length in bytes and tokens of every document, and whether it overruns a context of 1,024 tokens.

    The cache starts empty, so that the result depends on this run's tables alone.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(docs, tokenizer, run_folder(spark, "token_counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > context).alias("over_limit"))

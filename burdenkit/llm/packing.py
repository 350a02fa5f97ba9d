"""Packing token sequences of fixed capacity with minimum bin slack.

Which lengths share a sequence depends only on how many pieces of each length exist, and that
table has at most ``capacity`` rows however large the corpus is. So the driver plans patterns over
lengths, each used as often as the pieces last, and Spark hands the places out to the pieces.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burdenkit.llm.encoding import encoder
from burdenkit.session import materialize, ship_package
from burdenkit.sources.tables import read_table

END_ID = 0
ROWS_PER_FRAME = 2000


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a first one that takes the rest."""
    first = (length - 1) % capacity + 1
    return [(0, first)] + [(at, capacity) for at in range(first, length, capacity)]


def fullest_fit(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The combination of available lengths that fills one sequence most, holding the longest of them.

    Subset sums are kept as the bits of an integer; walking back through the sums that each length
    could reach tells how often it is used.
    """
    lengths = sorted(counts, reverse=True)
    first = lengths[0]
    goal = capacity - first
    mask = (1 << goal + 1) - 1
    steps: list[tuple[int, int, int]] = []
    reach = 1
    for length in lengths:
        left = min(counts[length] - (length == first), goal // length)
        times = 1
        while left > 0:
            take = min(times, left)
            steps.append((length, take, reach))
            reach |= (reach << length * take) & mask
            left -= take
            times *= 2
        if reach >> goal & 1:
            break
    fill = reach.bit_length() - 1
    used = {first: 1}
    for length, take, before in reversed(steps):
        if not before >> fill & 1:
            used[length] = used.get(length, 0) + take
            fill -= length * take
    return used


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces: (length, first rank, ranks, uses per sequence, first sequence, offset).

    The fullest combination is repeated while the pieces last, so each round uses up a length or
    leaves fewer of it than the combination needs.
    """
    left, taken, sequence = {k: n for k, n in counts.items() if n}, dict.fromkeys(counts, 0), 0
    places = []
    while left:
        used = fullest_fit(left, capacity)
        repeats = min(left[k] // n for k, n in used.items())
        offset = 0
        for length, n in used.items():
            places.append((length, taken[length], n * repeats, n, sequence, offset))
            offset += length * n
            taken[length] += n * repeats
            left[length] -= n * repeats
            if not left[length]:
                del left[length]
        sequence += repeats
    return places


def _pieces(tokenizer: str, capacity: int, keep_ids: bool):
    """Cut and number the pieces: ``_rank`` counts equal lengths within the task that ``_part`` names."""

    def encode(batches):
        ids_of = encoder(tokenizer)
        part, ranks = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "_part", "_rank"] + ["ids"] * keep_ids
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(ids_of(text), END_ID).astype("<u4")
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    own = ids[start:start + length]
                    rows.append((doc_id, piece, start, length, zlib.crc32(own.tobytes()), part, ranks[length])
                                + ((own.astype(np.int32),) if keep_ids else ()))
                    ranks[length] += 1
                if len(rows) >= ROWS_PER_FRAME:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
            yield pd.DataFrame(rows, columns=names)

    return encode


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, keep_ids: bool = True) -> DataFrame:
    """Every document's pieces with the sequence and offset where each is placed.

    A document is its ids and then id 0; only documents longer than ``capacity`` are cut. Returns
    doc_id, piece, start, length, ids_crc32 (of the ids as little-endian unsigned integers),
    sequence_id, offset and, with ``keep_ids``, the ids themselves (see ``assemble``). ``doc_id`` is
    taken as text or number as it comes and may be NULL or repeated: each row is packed by itself. A
    NULL text is an empty document of one id. Other columns are left out. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id string, piece int, start bigint, length bigint, ids_crc32 bigint, _part int, _rank bigint"
              + (", ids array<int>" if keep_ids else ""))
    texts = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = materialize(texts.mapInPandas(_pieces(tokenizer, capacity, keep_ids), schema)
                         .withColumn("doc_id", F.col("doc_id").cast(id_type)), "pieces")

    # ranks across tasks: pieces of a length in earlier tasks come first
    per_task = pieces.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(per_task.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))), "ranks")
    counts = {r["length"]: r["n"] for r in offsets.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = spark.createDataFrame(
        plan_sequences(counts, capacity),
        "length bigint, _first bigint, _ranks bigint, _uses bigint, _sequence bigint, _offset bigint")

    ranked = (pieces.join(offsets.drop("_n"), ["length", "_part"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    nth = F.col("_rank") - F.col("_first")
    # the places are bounded by the capacity, not by the corpus
    return (ranked.join(F.broadcast(places), "length")
            .where((F.col("_rank") >= F.col("_first")) & (nth < F.col("_ranks")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("_sequence") + F.floor(nth / F.col("_uses"))).cast("bigint").alias("sequence_id"),
                    (F.col("_offset") + F.col("length") * (nth % F.col("_uses"))).alias("offset"),
                    *(["ids"] if keep_ids else [])))


def assemble(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id and its ids, at most ``capacity`` of them."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, for training without padding."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer, keep_ids=False)

"""Near-duplicate documents by SimHash fingerprints, matched through a Golay code.

A 64-bit fingerprint is cut into three segments. Among three segments with at most two wrong bits
one has none, and the next one at most two. The perfect Golay code of length 23 maps a segment to the
codewords near it: two segments at most two bits apart always share one, because some word lies
within one bit of both. So an exact segment and a codeword of the next form a key, a few keys a
fingerprint, on which every pair within two bits meets.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenkit.llm.columns import free_name
from burdenkit.llm.components import connected_components
from burdenkit.session import materialize, ship_package
from burdenkit.sources.tables import read_table

SHINGLE_SEED = 42
SHINGLES_AT_ONCE = 30_000
#: A text of more bytes is hashed piece by piece.
BYTES_AT_ONCE = 500_000
SPACE = re.compile(rb"[\x09-\x0D ]")
#: Position and width of the segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY_GENERATOR = 0b101011100011


def shingle_hashes(parts: list[bytes], words: int) -> list[int]:
    """XXH64 of each run of ``words`` words, or of the whole sequence if it is shorter."""
    from xxhash import xxh64_intdigest

    if not parts:
        return []
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(words, len(parts))
    return [xxh64_intdigest(joined[a:b], SHINGLE_SEED)
            for a, b in zip(starts[:len(parts) - width + 1].tolist(), ends[width - 1:].tolist())]


def _bits(hashes: list[int]) -> np.ndarray:
    return np.unpackbits(np.asarray(hashes, dtype="<u8").view(np.uint8), bitorder="little").reshape(-1, 64)


def _print_of_long(raw: bytes, words: int) -> np.ndarray:
    """The fingerprint of one text, with the bits counted piece by piece; pieces end at white space."""
    counts, total, parts, at = np.zeros(64, dtype=np.int64), 0, [], 0
    while at < len(raw):
        space = SPACE.search(raw, at + BYTES_AT_ONCE)
        end = space.start() if space else len(raw)
        parts += raw[at:end].split()
        at = end
        if len(parts) >= words or (at == len(raw) and parts and not total):
            hashes = shingle_hashes(parts, words)
            counts += _bits(hashes).sum(axis=0, dtype=np.int64)
            total += len(hashes)
            parts = parts[len(parts) - words + 1:]
    return np.packbits(2 * counts > total, bitorder="little").view("<u8")


def _majority(hashes: list[int], sizes: list[int]) -> np.ndarray:
    """One fingerprint per run of ``hashes``: the bits set in over half of the run."""
    prints = np.zeros(len(sizes), dtype=np.uint64)
    size = np.asarray(sizes, dtype=np.int64)
    full = np.flatnonzero(size)
    if len(full):
        starts = (np.cumsum(size) - size)[full]
        over_half = 2 * np.add.reduceat(_bits(hashes), starts, axis=0, dtype=np.int64) > size[full, None]
        prints[full] = np.packbits(over_half, axis=1, bitorder="little").view("<u8")[:, 0]
    return prints


def fingerprints(texts, words: int) -> np.ndarray:
    """SimHash fingerprints of texts; a text without words gets zero."""
    done, hashes, sizes = [], [], []
    for text in texts:
        # bytes.lower and bytes.split touch A-Z and ASCII white space only
        raw = text.encode("utf-8").lower()
        if len(raw) > BYTES_AT_ONCE:
            done += [_majority(hashes, sizes), _print_of_long(raw, words)]
            hashes, sizes = [], []
            continue
        own = shingle_hashes(raw.split(), words)
        hashes += own
        sizes.append(len(own))
        if len(hashes) >= SHINGLES_AT_ONCE:
            done.append(_majority(hashes, sizes))
            hashes, sizes = [], []
    return np.concatenate([*done, _majority(hashes, sizes)])


def simhash(text, words: int = 3):
    """A column's fingerprint as a signed long; NULL counts as an empty text."""

    @F.pandas_udf("bigint")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprints(texts, words).view(np.int64))

    return prints(F.coalesce(text, F.lit("")))


def _remainder(words: np.ndarray) -> np.ndarray:
    for bit in range(22, 10, -1):
        words = words ^ ((words >> bit & 1) * (GOLAY_GENERATOR << bit - 11))
    return words


@functools.cache
def _errors() -> np.ndarray:
    """The error of at most three bits behind each of the 2,048 remainders."""
    ones = 1 << np.arange(23)
    twos = (ones[:, None] ^ ones).ravel()
    near = np.unique(np.concatenate([[0], ones, twos, (twos[:, None] ^ ones).ravel()]))
    table = np.zeros(2048, dtype=np.int64)
    table[_remainder(near)] = near
    return table


def near_codewords(words: np.ndarray, width: int) -> np.ndarray:
    """Per word a row of codeword indices: those of the word and of each word one bit away."""
    variants = words[:, None] ^ np.concatenate([[0], 1 << np.arange(width)])
    return (variants ^ _errors()[_remainder(variants)]) >> 11


def _keys(batches):
    for batch in batches:
        prints = batch["print"].to_numpy()
        parts = [(prints.view(np.uint64) >> np.uint64(at)).astype(np.int64) & (1 << width) - 1 for at, width in SEGMENTS]
        for i in range(3):
            nearby = np.sort(near_codewords(parts[(i + 1) % 3], SEGMENTS[(i + 1) % 3][1]), axis=1)
            new = np.diff(nearby, axis=1, prepend=-1) != 0
            key = (parts[i][:, None] << 12 | nearby) * 3 + i
            yield pd.DataFrame({"key": key[new], "print": np.repeat(prints, new.sum(axis=1))})


def near_prints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints of ``prints`` within two bits of each other.

    Pairs meet on shared keys. A fingerprint that meets another is then checked exactly: two of them are
    within two bits if and only if some word is within one bit of both, so each is sent to its 65 such
    words, and those that arrive at one word (65 at most) are linked to the smallest of them. The rows
    made grow with the number of fingerprints, not with the pairs among them.
    """
    keyed = materialize(prints.mapInPandas(_keys, "key bigint, print bigint"), "golay")
    shared = materialize(keyed.groupBy("key").agg(F.min("print").alias("lo"), F.max("print").alias("hi"))
                         .where("lo < hi").select("key"), "golay_shared")
    met = keyed.join(shared, "key", "left_semi").select("print").distinct()
    flips = F.transform(F.sequence(F.lit(0), F.lit(63)),
                        lambda i: F.col("print").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), i)))
    middles = met.select("print", F.explode(F.concat(F.array("print"), flips)).alias("middle"))
    groups = middles.groupBy("middle").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
    return groups.select(F.array_min("prints").alias("a"), F.explode("prints").alias("b")).where("a <> b")


def near_duplicates(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of ``docs``.

    Fingerprints link at two or fewer differing bits; a component is named by its smallest doc_id. Rows
    without words have fingerprint zero and link like any other. NULL ids are passed over when a
    component is named, and repeated rows each get theirs. Other columns are left out.
    """
    ship_package(docs.sparkSession)
    printed = materialize(docs.select("doc_id", simhash(F.col("text"), words).alias("print")), "prints")
    distinct = materialize(printed.groupBy("print").agg(F.min("doc_id").alias("first_doc")), "distinct_prints")
    roots = connected_components(near_prints(distinct.select("print"))).withColumnRenamed("node", "print")
    rooted = distinct.join(roots, "print", "left").withColumn("component", F.coalesce("component", "print"))
    named = materialize(rooted.groupBy("component").agg(F.min("first_doc").alias("component_id")), "components")
    members = materialize(rooted.join(named, "component").select("print", "component_id"), "members")
    return printed.join(members, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash over runs of three words."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def without_near_duplicates(docs: DataFrame, words: int = 3) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates: the first as stored.

    Rows are told apart by their place, not by doc_id, so NULL and repeated ids lose nothing. Texts without words are
    near duplicates of each other.
    """
    row = free_name(docs, "row")
    rows = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), words)
    later = materialize(groups.where("doc_id <> component_id").select(F.col("doc_id").alias(row)), "later_copies")
    return rows.join(later, row, "left_anti").drop(row)

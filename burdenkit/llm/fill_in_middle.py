"""Documents rearranged for training on filling in the middle.

A text is cut into units, a run of letters or any other single character, and two cuts between units part it into a
prefix, a middle and a suffix. Models see the middle last, after either prefix and suffix (``psm``) or suffix and prefix
(``spm``); some texts stay plain. The work is a chain of Arrow kernels per batch of texts.
"""

from __future__ import annotations

import itertools
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenkit.session import ship_package
from burdenkit.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT, SPM_PERCENT = 10, 20
#: A unit in UTF-8: letters, or one other character with the bytes that continue it.
UNIT = r"[A-Za-z]+|[^A-Za-z\x80-\xBF][\x80-\xBF]*"
#: Where a text may be parted for the sake of memory: before anything but a letter.
UNIT_START = re.compile(rb"[^A-Za-z\x80-\xBF]")
#: A byte that no UTF-8 text holds.
BREAK = b"\xff"
#: Bytes of text that are held as units at once.
BLOCK_BYTES = 1_000_000
PIECES = "n long, prefix string, middle string, suffix string"


def _blocks(text: bytes):
    """The text in blocks of about BLOCK_BYTES that end between units."""
    start = 0
    while len(text) - start > BLOCK_BYTES:
        found = UNIT_START.search(text, start + BLOCK_BYTES)
        if found is None:
            break
        yield text[start:found.start()]
        start = found.start()
    yield text[start:]


def _running(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def _role_pieces(blocks: pa.Array, sizes: np.ndarray, cuts: np.ndarray) -> list[pa.Array]:
    """Of each block of ``sizes`` units, the parts before, between and after its two cuts."""
    lists = pc.split_pattern(pc.replace_substring_regex(blocks, UNIT, rb"\0" + BREAK), BREAK)
    parents = pc.list_parent_indices(lists)
    units = pc.list_flatten(lists)
    # each list ends in an empty string, after the last break; its ordinal is the block's size
    first = pa.array(_running(sizes + 1)[:-1])
    ordinal = pc.subtract(pa.array(np.arange(len(units))), pc.take(first, parents))
    ends = [np.zeros_like(sizes), cuts[0], cuts[1], sizes]
    parts = []
    for start, end in itertools.pairwise(ends):
        role = pc.and_(pc.greater_equal(ordinal, pc.take(pa.array(start), parents)),
                       pc.less(ordinal, pc.take(pa.array(end), parents)))
        kept = pa.ListArray.from_arrays(pa.array(_running(end - start), pa.int32()), pc.filter(units, role))
        parts.append(pc.binary_join(kept, b""))
    return parts


def cut_units(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Per text its number of units n and its prefix, middle and suffix.

    The cuts lie after ``first`` and ``second`` modulo n + 1 units, in either order. A long text is worked through in
    blocks, so that memory grows with its length and not with its number of units.
    """
    parted = [list(_blocks(text)) for text in texts.cast(pa.binary()).to_pylist()]
    per_text = np.array([len(blocks) for blocks in parted], dtype=np.int64)
    blocks = [block for blocks in parted for block in blocks]
    sizes = pc.count_substring_regex(pa.array(blocks, pa.binary()), UNIT).to_numpy().astype(np.int64)
    before = _running(sizes)
    text_starts = before[_running(per_text)]
    n = np.diff(text_starts)
    cuts = np.sort([column.to_numpy() % (n + 1) for column in (first, second)], axis=0)
    inside = np.clip(np.repeat(cuts + text_starts[:-1], per_text, axis=1) - before[:-1], 0, sizes)

    parts, start = [[], [], []], 0
    ends = np.cumsum([len(b) for b in blocks]) // BLOCK_BYTES
    for end in [*(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(blocks)]:
        if end > start:
            for role, piece in zip(parts, _role_pieces(pa.array(blocks[start:end], pa.binary()), sizes[start:end], inside[:, start:end])):
                role.append(piece)
        start = end
    offsets = pa.array(_running(per_text), pa.int32())
    whole = [pc.binary_join(pa.ListArray.from_arrays(offsets, pa.concat_arrays(role) if role else pa.array([], pa.binary())), b"")
             for role in parts]
    return pa.StructArray.from_arrays([pa.array(n), *[piece.cast(pa.string()) for piece in whole]],
                                      ["n", "prefix", "middle", "suffix"])


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the document's id and the seed only; NULL counts as an empty id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = PLAIN_PERCENT,
                   spm_percent: int = SPM_PERCENT) -> DataFrame:
    """``docs`` (doc_id, text) with n, form, prefix_chars, middle_chars and output, the text rearranged.

    ``form`` is plain for ``plain_percent`` of the documents and for every text that is empty or NULL or holds one of the
    markers; there ``output`` is the text itself and the lengths are NULL. Of the others, ``spm_percent`` are spm and the
    rest psm. Equal ids are cut at equal places. Columns of ``docs`` named like a result, in any case, are replaced.
    """
    ship_package(docs.sparkSession)
    results = ("n", "form", "prefix_chars", "middle_chars", "output")
    kept = [c for c in docs.columns if c.lower() not in results]
    text = F.coalesce("text", F.lit(""))
    first, second, plain, order = _draws(F.col("doc_id"), seed)
    stays = (text == "") | F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when(stays | (plain % 100 >= 100 - plain_percent), "plain")
            .when(order % 100 < spm_percent, "spm").otherwise("psm"))
    cut = docs.select(*kept, form.alias("form"), F.arrow_udf(cut_units, PIECES)(text, first, second).alias("n"))
    prefix, middle, suffix = F.col("n.prefix"), F.col("n.middle"), F.col("n.suffix")
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(prefix, middle, suffix)))
    moved = F.col("form") != "plain"
    return cut.select(*kept, F.col("n.n").alias("n"), "form", F.when(moved, F.length(prefix)).cast("bigint").alias("prefix_chars"),
                      F.when(moved, F.length(middle)).cast("bigint").alias("middle_chars"), output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The original text of a rearranged one: the pieces between its markers, in their old order."""
    pieces = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(pieces[1], pieces[3], pieces[2]))
            .when(form == "spm", F.concat(pieces[2], pieces[3], pieces[1])).otherwise(output))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's form and cuts, with digests of the rearranged text and of the text rebuilt from it."""
    docs = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    restored = restore(F.col("output"), F.col("form"))
    return docs.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored, 256).alias("restored_sha256"))

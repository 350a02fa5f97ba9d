"""Removal of long passages that occur more than once anywhere in a collection.

The common prefixes of all texts' suffixes are built column by column, one symbol per document each round, as
for a suffix array over many documents. Doing that for a whole corpus at once would need one order over all of
it. Here only suffixes that can share a whole window of bytes are ordered together: windows are dealt out by an
anchor run of bytes that equal windows share (see ``windows``), and segments that no other one could match are
left out before any bytes move.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenkit.llm.columns import free_name
from burdenkit.llm.windows import in_chunks, prefix_sums, run_hash, segments
from burdenkit.session import materialize, ship_package
from burdenkit.sources.tables import read_table

#: Distinct segments around one anchor that are ordered together. Beyond that, windows are counted by their hashes.
GROUP_ROWS = 1_000
#: Segments that a task orders at a time, at least.
ROWS_AT_ONCE = 8_000
OUTSIDE = 256
RUNS = "array<struct<first: int, windows: int>>"


def _cut(window: int):
    def cut(batches):
        for batch in batches:
            keys = batch["key"].to_numpy()
            for rows, offsets, pieces in in_chunks((t.encode("utf-8") for t in batch["text"]), window):
                found = segments(pieces, window)
                piece = found.pop("text")
                found["start"] += offsets[piece]
                yield pd.DataFrame({"key": keys[rows[piece]], **found})

    return cut


def shared_columns(group: np.ndarray, before: np.ndarray, strings: list[bytes], window: int) -> np.ndarray:
    """Whether a window of string i that starts at byte j also stands in another string of its group.

    ``group`` is ascending, and strings of a group are aligned at ``before``. From the last column to the first, every
    string gets one more symbol in front: the order of the suffixes is updated by a stable sort on that symbol, and
    their common prefixes grow by one where it is the same.
    """
    sizes = np.fromiter(map(len, strings), dtype=np.int64, count=len(strings))
    raw = np.frombuffer(b"".join(strings), dtype=np.uint8).astype(np.int16)
    begins = np.cumsum(sizes) - sizes
    shared = np.zeros((len(strings), int(sizes.max())), dtype=bool)
    order = np.arange(len(strings))
    common = np.zeros(len(strings) + 1, dtype=np.int32)  # with the suffix before, in the current order
    for column in range(int((sizes - before).max()) - 1, -int(before.max()) - 1, -1):
        at = before[order] + column
        inside = (at >= 0) & (at < sizes[order])
        symbol = np.where(inside, raw[begins[order] + np.where(inside, at, 0)], OUTSIDE)
        key = group[order] * (OUTSIDE + 1) + symbol
        moved = np.argsort(key, kind="stable")
        key = key[moved]
        same = np.flatnonzero((key[1:] == key[:-1]) & (symbol[moved[1:]] != OUTSIDE)) + 1
        # what two suffixes share is the least that any neighbours between them share
        between = np.column_stack([moved[same - 1] + 1, moved[same] + 1]).ravel()
        grown = np.zeros_like(common)
        if len(same):
            grown[same] = np.minimum(np.minimum.reduceat(common, between)[::2] + 1, window)
        order, common = order[moved], grown
        full = common >= window
        hit = np.flatnonzero(full[:-1] | full[1:])
        shared[order[hit], before[order[hit]] + column] = True
    return shared


def _runs(flags: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"first": int(a), "windows": int(b - a)} for a, b in zip(edges[::2], edges[1::2])]


def _order(window: int):
    """Find shared windows within partitions sorted by anchor; a group is never parted."""

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        group = np.cumsum(np.diff(rows["anchor"].to_numpy(), prepend=0) != 0)
        shared = shared_columns(group, rows["before"].to_numpy(dtype=np.int64), list(rows["bytes"]), window)
        found = pd.DataFrame({"anchor": rows["anchor"], "content": rows["content"], "runs": [_runs(s) for s in shared]})
        return found[~rows["copied"]]

    def order(batches):
        waiting = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) < ROWS_AT_ONCE:
                continue
            rows = pd.concat(waiting, ignore_index=True)
            last = int(np.searchsorted(rows["anchor"].to_numpy(), rows["anchor"].iloc[-1]))
            if last:
                yield solve(rows[:last])
            waiting = [rows[last:]]
        rows = pd.concat(waiting, ignore_index=True) if waiting else []
        if len(rows):
            yield solve(rows)

    return order


def _hashed(window: int):
    """The hash of each window of a segment, for groups too large to be ordered in one task."""

    def hashed(batches):
        for batch in batches:
            for anchor, content, copied, raw in zip(*(batch[c] for c in ("anchor", "content", "copied", "bytes"))):
                sums = prefix_sums(np.frombuffer(raw, dtype=np.uint8))
                at = np.arange(len(raw) - window + 1)
                half = at + window // 2
                yield pd.DataFrame({"anchor": anchor, "content": content, "copied": copied, "first": at,
                                    "upper": run_hash(sums, at, half).view(np.int64),
                                    "lower": run_hash(sums, half, at + window).view(np.int64)})

    return hashed


def _take(window: int):
    def take(batches):
        for batch in batches:
            rows = [(s["anchor"], s["content"], s["copied"], s["before"], raw[s["start"]:s["start"] + s["windows"] + window - 1])
                    for raw, parts in zip((t.encode("utf-8") for t in batch["text"]), batch["parts"]) for s in parts]
            yield pd.DataFrame(rows, columns=["anchor", "content", "copied", "before", "bytes"])

    return take


def _key(text):
    return F.unhex(F.md5(text.cast("binary")))


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """(key, starts): per text the runs of windows (first, windows) that also start anywhere else.

    ``texts`` has key (a digest of the text) and text; rows with the same key count as repeats of each other.
    """
    cut = texts.mapInPandas(_cut(window), "key binary, start int, windows int, before int, anchor bigint, content bigint")
    counts = materialize(cut.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n")), "counts")
    # a content that occurs twice is repeated throughout; one that occurs once is open if others share its anchor
    anchors = counts.groupBy("anchor").agg(
        F.sum("n").alias("total"), ((F.min("n") == 1) & (F.count(F.lit(1)) > 1)).alias("open")).where("total > 1")
    known = materialize(counts.join(anchors, "anchor").select(
        "anchor", "content", (F.col("n") > 1).alias("copied"), "open"), "known")
    candidates = materialize(cut.join(known, ["anchor", "content"]), "segments")

    # around an anchor with open contents, one segment of each content is compared byte by byte
    part = F.struct("key", "start", "windows", "before")
    contents = materialize(candidates.where("open").groupBy("anchor", "content").agg(
        F.max("copied").alias("copied"), F.min(part).alias("part")), "contents")
    wanted = contents.select("part.key", F.struct("anchor", "content", "copied", "part.start", "part.windows", "part.before").alias("part"))
    sources = texts.groupBy("key").agg(F.first("text").alias("text")).join(
        wanted.groupBy("key").agg(F.collect_list("part").alias("parts")), "key")
    strings = sources.select("text", "parts").mapInPandas(_take(window), "anchor bigint, content bigint, copied boolean, before int, bytes binary")
    sizes = contents.groupBy("anchor").agg((F.count(F.lit(1)) > GROUP_ROWS).alias("crowded")).where("crowded")
    crowded = materialize(sizes, "crowded_anchors")
    strings = materialize(strings.join(crowded, "anchor", "left"), "strings")

    ordered = (strings.where("crowded IS NULL").drop("crowded").repartition("anchor").sortWithinPartitions("anchor")
               .mapInPandas(_order(window), f"anchor bigint, content bigint, runs {RUNS}"))
    hashed = strings.where("crowded").select("anchor", "content", "copied", "bytes").mapInPandas(
        _hashed(window), "anchor bigint, content bigint, copied boolean, first int, upper bigint, lower bigint")
    frequent = materialize(hashed.groupBy("upper", "lower").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "windows")
    counted = hashed.where("NOT copied").join(frequent, ["upper", "lower"]).groupBy("anchor", "content").agg(
        F.collect_list(F.struct("first", F.lit(1).alias("windows"))).alias("runs"))
    compared = materialize(ordered.unionByName(counted).where(F.size("runs") > 0), "compared")

    whole = F.array(F.struct(F.lit(0).alias("first"), F.col("windows"))).cast(RUNS)
    found = candidates.where("copied").select("key", "start", whole.alias("runs")).unionByName(
        contents.where("NOT copied").select("anchor", "content", "part.key", "part.start")
        .join(compared, ["anchor", "content"]).select("key", "start", "runs"))
    runs = found.select("key", F.explode("runs").alias("run"), "start").select(
        "key", F.struct((F.col("start") + F.col("run.first")).alias("first"), F.col("run.windows").alias("windows")).alias("run"))
    # equal texts give equal runs, which the partial aggregate folds into one
    return materialize(runs.groupBy("key").agg(F.collect_set("run").alias("starts")), "repeats")


def spans(starts, window: int) -> list[tuple[int, int]]:
    """Maximal [from, to) byte ranges under windows that start in the given runs."""
    merged: list[list[int]] = []
    for first, count in sorted((r["first"], r["windows"]) for r in (starts if starts is not None else [])):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], first + count + window - 1)
        else:
            merged.append([first, first + count + window - 1])
    return [(a, b) for a, b in merged]


def remove_repeats(docs: DataFrame, window: int = 200) -> DataFrame:
    """``docs`` with text cut and n_bytes, n_removed, n_spans and kept_sha256 for every row.

    Every byte under a string of ``window`` bytes that also starts anywhere else goes, in the same document or
    another, judged on the UTF-8 bytes of the input. ``n_bytes`` is the length before, ``n_spans`` the number of
    removed ranges, and ``kept_sha256`` the digest of what is left. In ``text``, characters that a cut has split are
    dropped. A NULL text is treated as empty and stays NULL. Repeated rows remove each other's texts if long enough.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    starts = repeated_windows(docs.select(_key(text).alias("key"), text.alias("text")), window)

    @F.pandas_udf("text string, n_removed bigint, n_spans bigint, kept_sha256 string")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for value, own in zip(texts, runs):
            raw, kept, at = value.encode("utf-8"), [], 0
            gone = spans(own, window)
            for a, b in gone:
                kept.append(raw[at:a])
                at = b
            left = b"".join([*kept, raw[at:]])
            rows.append((left.decode("utf-8", "ignore"), len(raw) - len(left), len(gone), hashlib.sha256(left).hexdigest()))
        return pd.DataFrame(rows, columns=["text", "n_removed", "n_spans", "kept_sha256"])

    new = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    docs = docs.drop(*new)
    key, found, result = (free_name(docs, name) for name in ("key", "starts", "cut"))
    joined = docs.withColumn(key, _key(text)).join(starts.toDF(key, found), key, "left")
    done = joined.withColumn(result, cut(text, F.col(found))).withColumn("n_bytes", F.octet_length(text).cast("bigint"))
    return done.withColumns({"text": F.when(F.col("text").isNotNull(), F.col(f"{result}.text")),
                             **{c: F.col(f"{result}.{c}") for c in new[1:]}}).drop(key, found, result)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing every repeated passage of 200 bytes takes from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).drop("text")

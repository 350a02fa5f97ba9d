"""Benchmark passages in documents, found by greedy string tiling.

Documents and test items meet on runs of five shared words. For each such pair the longest common runs
are marked one after the other, never over words already marked, until none of five words is left. The
share of the item's words that the tiles cover shows a leak even if its passages were put in another order.
"""

from __future__ import annotations

import re
from collections import deque
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenkit.llm.columns import free_name
from burdenkit.llm.windows import MULTIPLIER, powers
from burdenkit.session import materialize, ship_package
from burdenkit.sources.tables import read_table

HITS = "array<struct<item_id: bigint, coverage: double>>"
LEAST_TILE = 5
LEAST_COVERAGE = 0.8
#: Words of test items that are held at a time; a larger benchmark takes several passes over the documents.
BLOCK_WORDS = 2_000_000
WORD = re.compile(r"\w+")


def run_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``size`` ids, by a polynomial that wraps at 64 bits."""
    total = np.zeros(max(0, len(ids) - size + 1), dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(MULTIPLIER) + ids[i:i + len(total)]
    return total


class Runs:
    """The Karp-Rabin hash of any run of an array's ids, from running sums, and which ids are still free."""

    def __init__(self, ids: np.ndarray):
        size = 1 << max(12, len(ids).bit_length())
        self.ids, self.free, self.inverse = ids, ids > 0, powers(pow(MULTIPLIER, -1, 2**64), size)
        self.sums = np.zeros(len(ids) + 1, dtype=np.uint64)
        np.cumsum(ids * powers(MULTIPLIER, size)[:len(ids)], out=self.sums[1:])

    def open(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the runs of ``size`` ids that hold free ones only."""
        taken = np.concatenate([[0], np.cumsum(~self.free)])
        starts = np.flatnonzero(taken[size:] == taken[:-size])
        return starts, (self.sums[starts + size] - self.sums[starts]) * self.inverse[starts]


def covered_words(item: np.ndarray, text: np.ndarray, least: int = LEAST_TILE) -> int:
    """Words of ``item`` under greedy tiles of at least ``least`` words. Id 0 matches nothing.

    Where a run of some length is shared, so are shorter ones, so the longest is found by halving the range of
    lengths. All tiles of that length are marked before the next search.
    """
    item_runs, text_runs = Runs(item), Runs(text)
    covered, longest = 0, min(len(item), len(text))
    while longest >= least:
        low, high = least - 1, longest
        while low < high:
            size = (low + high + 1) // 2
            if np.isin(item_runs.open(size)[1], text_runs.open(size)[1]).any():
                low = size
            else:
                high = size - 1
        if low < least:
            break
        covered += _mark(item_runs, text_runs, low)
        longest = low - 1
    return covered


def _mark(item: Runs, text: Runs, size: int) -> int:
    """Mark the shared runs of ``size`` ids that do not overlap, and return how many ids of the item they hold."""
    places: dict[int, deque[int]] = {}
    for at, h in zip(*(column.tolist() for column in item.open(size))):
        places.setdefault(h, deque()).append(at)
    covered = 0
    for start, h in zip(*(column.tolist() for column in text.open(size))):
        waiting = places.get(h)
        # tiles are at least this long, so one that overlaps a run holds its first or last id
        if not waiting or not (text.free[start] and text.free[start + size - 1]):
            continue
        while waiting and not (item.free[waiting[0]] and item.free[waiting[0] + size - 1]):
            waiting.popleft()
        if waiting and np.array_equal(text.ids[start:start + size], item.ids[waiting[0]:waiting[0] + size]):
            at = waiting.popleft()
            item.free[at:at + size] = text.free[start:start + size] = False
            covered += size
    return covered


class TestItems:
    """A block of test items with their vocabulary and the items behind each run of five words."""

    def __init__(self, items: list[tuple[int, str]]):
        split = [(item_id, WORD.findall(text.lower())) for item_id, text in items]
        self.vocabulary = {w: i + 1 for i, w in enumerate(dict.fromkeys(w for _, words in split for w in words))}
        self.items = [(item_id, np.array([self.vocabulary[w] for w in words], dtype=np.uint64))
                      for item_id, words in split if len(words) >= LEAST_TILE]
        self.seeds: dict[int, set[int]] = {}
        for i, (_, ids) in enumerate(self.items):
            for h in run_hashes(ids, LEAST_TILE).tolist():
                self.seeds.setdefault(h, set()).add(i)
        self.hashes = np.sort(np.fromiter(self.seeds, dtype=np.uint64, count=len(self.seeds)))

    def matches(self, text: str) -> list[tuple[int, float]]:
        """(item_id, coverage) of the items that share a seed with the text."""
        look_up = self.vocabulary.get
        ids = np.array([look_up(w, 0) for w in WORD.findall(text.lower())], dtype=np.uint64)
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        runs = np.flatnonzero(known[LEAST_TILE:] - known[:-LEAST_TILE] == LEAST_TILE)
        if not len(runs) or not len(self.hashes):
            return []
        hashes = run_hashes(ids, LEAST_TILE)[runs]
        near = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        found = self.hashes[near] == hashes
        # only words under a seed can be part of a tile; the rest shrinks to one gap
        seeded = np.zeros(len(ids) + 1, dtype=np.int64)
        np.add.at(seeded, runs[found], 1)
        np.add.at(seeded, runs[found] + LEAST_TILE, -1)
        inside = np.cumsum(seeded[:-1]) > 0
        short = np.where(inside, ids, 0)[inside | np.concatenate([[False], inside[:-1]])]
        shared = set().union(*(self.seeds[int(h)] for h in set(hashes[found].tolist())))
        return [(self.items[i][0], covered_words(self.items[i][1], short) / len(self.items[i][1])) for i in sorted(shared)]


def _match(text, items):
    @F.pandas_udf(HITS)
    def match(texts: pd.Series) -> pd.Series:
        block = items.value
        return pd.Series([[{"item_id": i, "coverage": c} for i, c in block.matches(t)] for t in texts])

    # several columns use the matches; Spark copies a deterministic call into each of them
    return match.asNondeterministic()(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = LEAST_COVERAGE) -> DataFrame:
    """``docs`` with item_ids (the test items that a text covers), the largest coverage, and contaminated.

    ``benchmark`` has item_id and text. Words are compared in lower case without punctuation. Items of under five
    words or without a text are left out, since such runs occur anywhere; so is a NULL item_id. A NULL text covers
    nothing. Every row is returned; columns with the names of the new ones are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    words = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = words // BLOCK_WORDS + 1
    text = F.coalesce("text", F.lit(""))
    new = ["item_ids", "coverage", "contaminated"]
    docs = docs.drop(*new)
    row, hits = free_name(docs, "row"), free_name(docs, "hits")

    def share(block):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        return spark.sparkContext.broadcast(TestItems([tuple(r) for r in own]))

    if blocks == 1:
        found = docs.withColumn(hits, _match(text, share(0)))
    else:
        # the matches of a block are written before the next one is read, so that no process holds two
        docs = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
        written = []
        for block in range(blocks):
            shared = share(block)
            matches = docs.select(row, _match(text, shared).alias(hits)).where(F.size(hits) > 0)
            written.append(materialize(matches, "matches"))
            shared.destroy()
        matched = reduce(DataFrame.unionByName, written).groupBy(row).agg(F.flatten(F.collect_list(hits)).alias(hits))
        found = docs.join(matched, row, "left").drop(row).withColumn(hits, F.coalesce(hits, F.array().cast(HITS)))
    covering = F.filter(hits, lambda h: h["coverage"] >= coverage)
    return found.withColumns({
        "item_ids": F.array_sort(F.array_distinct(F.transform(covering, lambda h: h["item_id"]))),
        "coverage": F.coalesce(F.array_max(F.transform(hits, lambda h: h["coverage"])), F.lit(0.0)),
        "contaminated": F.size(covering) > 0}).drop(hits)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the benchmark items that it gives away."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_leaks(docs, read_table(spark, data_dir, "benchmark")).drop("text")

"""Very long texts, helper columns' names in the caller's table, and plain versions of what the operators compute.

All rows are made up here.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from burdenkit.llm import decontaminate, quality, repeats, simhash, token_counts, windows
from burdenkit.session import run_folder

HELPERS = ["_key", "_starts", "_cut", "_row", "_hits", "_digest", "_n_tokens", "_host", "_path", "p_corpus", "_corpus", "_label"]


def plain_tiling(item: list[int], text: list[int], least: int) -> int:
    """Greedy string tiling by comparing all places, longest first."""
    item, text, covered = list(item), list(text), 0
    for size in range(min(len(item), len(text)), least - 1, -1):
        for start in range(len(text) - size + 1):
            for at in range(len(item) - size + 1):
                run = text[start:start + size]
                if all(run) and run == item[at:at + size]:
                    item[at:at + size] = text[start:start + size] = [0] * size
                    covered += size
                    break
    return covered


def test_tiles_equal_those_of_a_plain_version():
    rng = random.Random(1)
    for _ in range(300):
        item = [rng.randint(1, 4) for _ in range(rng.randrange(25))]
        text = [rng.randint(0, 4) for _ in range(rng.randrange(30))]
        got = decontaminate.covered_words(np.array(item, dtype=np.uint64), np.array(text, dtype=np.uint64), 3)
        assert got == plain_tiling(item, text, 3)


def test_a_long_leaked_item_is_covered_in_any_order():
    item = np.random.default_rng(2).integers(1, 5_000, 50_000).astype(np.uint64)
    turned = np.concatenate([item[20_000:], [0], item[:20_000]]).astype(np.uint64)
    assert decontaminate.covered_words(item, turned) == 50_000


def plain_fingerprint(text: str, words: int) -> int:
    parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    runs = [" ".join(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("piece", [500_000, 7])
def test_fingerprints_equal_those_of_a_plain_version(monkeypatch, piece):
    monkeypatch.setattr(simhash, "BYTES_AT_ONCE", piece)
    rng = random.Random(3)
    texts = ["", " \n", "One", "One two", "É x ÀB \x0b c", "x" * 50] + [
        "".join(rng.choice("aBé \n\t") for _ in range(rng.randrange(200))) for _ in range(60)]
    for words in (1, 3):
        assert simhash.fingerprints(texts, words).tolist() == [plain_fingerprint(t, words) for t in texts]


def test_pieces_of_a_long_text_hold_every_window_once(monkeypatch):
    rng = random.Random(4)
    texts = ["".join(rng.choice("abc é") for _ in range(n)) for n in (900, 0, 60, 61, 2_000, 300)]
    batch = pd.DataFrame({"key": range(len(texts)), "text": texts})

    def anchors():
        found = {}
        for part in repeats._cut(60)([batch]):
            for key, start, count, before, anchor in zip(*(part[c] for c in ("key", "start", "windows", "before", "anchor"))):
                for at in range(start, start + count):
                    assert (key, at) not in found
                    found[key, at] = start + before, anchor
        return found

    whole = anchors()
    assert len(whole) == sum(max(0, len(t.encode()) - 59) for t in texts)
    monkeypatch.setattr(windows, "BYTES_AT_ONCE", 100)
    assert anchors() == whole


def test_a_digest_stored_twice_counts_once(spark):
    docs = spark.createDataFrame([(1, "one text"), (1, "one text"), (2, None)], "doc_id int, text string")
    cache, tokenizer = run_folder(spark, "cache"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    first = sorted(token_counts.count_tokens(docs, tokenizer, cache).collect())
    stored = spark.createDataFrame(spark.read.parquet(cache).collect(), token_counts.CACHE_SCHEMA)
    stored.write.mode("append").parquet(cache)
    assert len(first) == 3 and sorted(token_counts.count_tokens(docs, tokenizer, cache).collect()) == first


def test_columns_named_like_helpers_pass_through(spark, monkeypatch):
    rows = [(1, "some words of a text " * 20), (2, "some words of a text " * 20), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns(
        {name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in [*HELPERS, "source", "lang"]})
    labels = spark.createDataFrame([(1, 1), (3, 0)], "doc_id bigint, quality int")
    items = spark.createDataFrame([(7, "words of a text some words"), (8, "other words that stand nowhere here")], "item_id bigint, text string")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    results = {
        "quality": quality.score_quality(docs, labels), "passages": repeats.remove_repeats(docs),
        "leaks": decontaminate.find_leaks(docs, items), "tokens": token_counts.count_tokens(docs, tokenizer, run_folder(spark, "cache"))}
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 5)
    results["leaks in blocks"] = decontaminate.find_leaks(docs, items)
    expected = sorted(docs.drop("text").collect())
    for name, result in results.items():
        assert sorted(result.select(*docs.drop("text").columns).collect()) == expected, name
        assert not set(result.columns) & {f"_{h}" for h in HELPERS}, name
    assert simhash.without_near_duplicates(docs).columns == docs.columns

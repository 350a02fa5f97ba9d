"""Corpus operators against brute force, exact round trips and planted cases, on small made-up rows.

The texts include NULL, empty, repeated and long ones, and the tables carry columns with clashing names.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from burdenkit.llm import (
    components, decontaminate, licences, neighbours, packing, quality, repeats, simhash, token_counts, toxicity, warc,
)
from burdenkit.session import run_folder

DOCS = "doc_id bigint, text string, lang string, source string, n_bytes string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def made_text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    shared = made_text(99, 60)
    rows = [(i, made_text(i, 80)) for i in range(8)] + [
        (8, made_text(1, 80)), (9, made_text(2, 80) + " changed"), (10, made_text(20, 30) + shared + " é"), (11, "ß" + shared),
        (12, None), (13, ""), (14, " \n\t "), (14, " \n\t "), (None, made_text(30, 5)), (15, made_text(31, 4000)), (16, "ab" * 300)]
    return [(i, t, "en", "src", "clash") for i, t in rows]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_ids(path: str, text: str) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_token_counts_and_cache(spark, texts, tokenizer):
    special = (17, "a <|endoftext|> b 漢字 ࡰ", "en", "src", "clash")
    docs = spark.createDataFrame(texts + [special], DOCS)
    cache = run_folder(spark, "cache")
    expected = collections.Counter((r[0], len((r[1] or "").encode()), len(plain_ids(tokenizer, r[1] or ""))) for r in texts + [special])
    for _ in range(2):  # the second run finds every count in the cache
        got = token_counts.count_tokens(docs, tokenizer, cache).select("doc_id", "n_bytes", "n_tokens").collect()
        assert collections.Counter(map(tuple, got)) == expected
        assert spark.read.parquet(cache).count() == len({r[1] or "" for r in texts}) + 1
    assert token_counts.count_tokens(docs.limit(0), tokenizer, cache).count() == 0


def test_packing_keeps_every_id(spark, texts, tokenizer):
    docs = spark.createDataFrame(texts, DOCS)
    packed = packing.pack_documents(docs, tokenizer, capacity=256)
    sequences = {r["sequence_id"]: r["ids"] for r in packing.assemble(packed).collect()}
    assert max(map(len, sequences.values())) <= 256
    rows = packed.collect()
    assert len(sequences) <= sum(r["length"] for r in rows) // 256 + 2
    whole = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r["piece"]):
        own = sequences[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]
        assert own == r["ids"] and zlib.crc32(np.array(own, dtype="<u4").tobytes()) == r["ids_crc32"]
        if r["doc_id"] != 14:
            assert len(whole[r["doc_id"]]) == r["start"]
            whole[r["doc_id"]] += own
    assert all(whole[i] == plain_ids(tokenizer, t or "") + [0] for i, t, *_ in texts if i != 14)
    assert packing.pack_documents(docs.limit(0), tokenizer).count() == 0


def test_fullest_fit_is_the_best_subset():
    rng = random.Random(3)
    for _ in range(200):
        counts = dict(collections.Counter(rng.randrange(1, 20) for _ in range(6)))
        items = [k for k, n in counts.items() for _ in range(n)]
        items.remove(max(items))
        sums = {0}
        for k in items:
            sums |= {s + k for s in sums}
        used = packing.fullest_fit(counts, 25)
        assert all(n <= counts[k] for k, n in used.items())
        assert sum(k * n for k, n in used.items()) == max(s for s in sums if s + max(counts) <= 25) + max(counts)


def test_archive_round_trip(spark):
    long, other = "<p>ü" * 40, "x" * 100
    pages = [(3, "u3", long), (1, "u\r\nX: 1", long), (2, "u2", "short"), (5, None, "short"), (4, "u4", None), (None, "u", other),
             (7, "u7", other), (7, "u7", other)]
    folder = run_folder(spark, "warc")
    warc.store_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string"), folder)
    header = F.col("header").cast("string")
    rows = warc.read_archive(spark, folder).select(
        "page_id", "payload", "header", warc.header_value(header, "WARC-Type").alias("type"),
        warc.header_value(header, "WARC-Refers-To").alias("refers"), warc.warc_bytes(F.col("header"), F.col("payload")).alias("record")).collect()
    key = lambda r: (str(r[0]), r[1])
    assert sorted([(r["page_id"], bytes(r["payload"])) for r in rows], key=key) == sorted([(i, (h or "").encode()) for i, _, h in pages], key=key)
    assert sorted((str(r["page_id"]), r["refers"]) for r in rows if r["type"] == "revisit") == [("3", "<urn:page:1>"), ("None", "<urn:page:7>")]
    for r in rows:  # header block, blank line, as many bytes as the header says, two line ends
        head, body = bytes(r["record"]).split(b"\r\n\r\n", 1)
        assert int(head.rsplit(b"Content-Length: ", 1)[1]) == len(body) - 4 and b"\r\nX: 1" not in head
    assert spark.read.parquet(folder + "/payloads").count() == 4


def removed(values: list[str], window: int) -> list[bytes]:
    seen = collections.Counter(v[i:i + window] for v in values for i in range(len(v) - window + 1))
    kept = []
    for v in values:
        gone = set()
        for i in range(len(v) - window + 1):
            if seen[v[i:i + window]] > 1:
                gone.update(range(i, i + window))
        kept.append(bytes(b for i, b in enumerate(v) if i not in gone))
    return kept


@pytest.mark.parametrize("crowd", [500, 1])
def test_repeated_passages(spark, texts, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "GROUP_ROWS", crowd)
    rows = repeats.remove_repeats(spark.createDataFrame(texts, DOCS)).collect()
    kept = removed([(t[1] or "").encode() for t in texts], 200)
    expected = collections.Counter((t[0], len((t[1] or "").encode()), hashlib.sha256(k).hexdigest()) for t, k in zip(texts, kept))
    assert collections.Counter((r["doc_id"], r["n_bytes"], r["kept_sha256"]) for r in rows) == expected
    assert next(r for r in rows if r["doc_id"] == 12)["text"] is None
    assert repeats.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_codewords_meet_within_two_bits():
    rng = np.random.default_rng(2)
    words = rng.integers(0, 1 << 22, 500)
    flips = np.array([(1 << a) ^ (1 << b) for a, b in rng.integers(0, 22, (500, 2))])
    near, far = simhash.near_codewords(words, 22), simhash.near_codewords(words ^ flips, 22)
    assert all(set(a) & set(b) for a, b in zip(near, far))


def test_near_duplicates_match_all_pairs(spark, texts):
    rng = random.Random(5)
    base = rng.getrandbits(64)
    prints = {base, 0} | {base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(60)} | {rng.getrandbits(64) for _ in range(60)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.near_prints(spark.createDataFrame(signed, "print bigint"))
    labels = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    parent = {p: p for p, in signed}
    for _ in range(4):
        for a, in signed:
            parent[a] = min(parent[b] for b, in signed if bin((a ^ b) & (1 << 64) - 1).count("1") <= 2)
    while parent != (after := {a: parent[b] for a, b in parent.items()}):
        parent = after
    groups = lambda f: sorted(sorted(a for a, in signed if f(a) == c) for c in {f(a) for a, in signed})
    assert groups(lambda a: labels.get(a, a)) == groups(parent.get)

    got = simhash.near_duplicates(spark.createDataFrame(texts, DOCS)).collect()
    of = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got}
    assert len(got) == len(texts) and of[8] == of[1] and of[12] == of[13] == of[14] == ("0" * 16, 12)
    left = simhash.without_near_duplicates(spark.createDataFrame(texts, DOCS)).count()
    assert left == len({(r["component_id"], r["component_id"] is None and r["fingerprint"]) for r in got})


def test_leaks_in_any_order(spark, texts):
    item = made_text(50, 30)
    words = item.split()
    docs = texts + [(20, "before " + item.upper() + ". after", "", "", ""), (21, " ".join(words[15:] + ["gap"] + words[:15]), "", "", ""),
                    (22, " ".join(words[:12]) + " and more", "", "", "")]
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (None, item)], "item_id bigint, text string")
    rows = decontaminate.find_leaks(spark.createDataFrame(docs, DOCS), items).collect()
    assert len(rows) == len(docs)
    assert {r["doc_id"]: r["item_ids"] for r in rows if r["contaminated"]} == {20: [1], 21: [1]}
    assert next(r["coverage"] for r in rows if r["doc_id"] == 22) == pytest.approx(0.4)
    assert decontaminate.find_leaks(spark.createDataFrame(docs, DOCS), items.limit(0)).where("contaminated").count() == 0


def test_blocks_of_a_large_benchmark_are_held_one_at_a_time(spark, monkeypatch):
    items = [(i, made_text(100 + i, 30)) for i in range(12)]
    docs = [(i, f"{items[i][1]} and {items[(i + 5) % 12][1]}") for i in range(12)] + [(12, None), (13, "nothing"), (13, "nothing")]
    docs, items = spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    whole = sorted(decontaminate.find_leaks(docs, items).drop("text").collect())
    assert [r["item_ids"] for r in whole] == [sorted([i, (i + 5) % 12]) for i in range(12)] + [[]] * 3
    held, match = [], decontaminate._match

    def watched(text, block):
        for earlier in held:
            with pytest.raises(Exception, match="destroyed"):
                earlier.unpersist()
        held.append(block)
        return match(text, block)

    monkeypatch.setattr(decontaminate, "_match", watched)
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 100)
    assert sorted(decontaminate.find_leaks(docs, items).drop("text").collect()) == whole
    assert len(held) == 4


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16))
    vectors[200:600] = vectors[0]  # copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1500, None), (1550, [0.0] * 16), (1600, [float("nan")] * 16), (1650, [None] * 16)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        scores = unit @ unit[q]
        scores[q] = -2
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert [r["score"] for r in own] == pytest.approx([scores[r["vec_id"]] for r in own])
        hits += sum(r["score"] >= np.sort(scores)[-5] - 1e-12 for r in own)
    assert hits >= 0.9 * 150 and len(found) == 150
    assert [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == 0), key=lambda r: r["rank"])] == [200, 201, 202, 203, 204]
    assert neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id bigint, embedding array<double>"), F.lit(True)).count() == 0


def test_neighbours_are_five_among_many_copies(spark):
    rng = np.random.default_rng(0)
    vectors, apart = np.ones((600, 8)), rng.choice(600, 10, replace=False)
    vectors[apart] = rng.normal(size=(10, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id").isin(apart.tolist())).collect()
    assert collections.Counter(r["query_id"] for r in found) == {i: 5 for i in apart.tolist()}


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.c", "int x;"), ("a/b/c/COPYING.txt", "Licensed under the Apache License, Version 2.0."),
             ("a/b/c/d/y.c", None), ("a/own.c", "Code.\nThis work is licensed under the GNU General Public License, version 3.\nmore"), ("z.c", ""), (None, "text"),
             ("a/b/c/e.c", "A driving licence is no software matter at all.")]
    rows = licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r["path"]: (r["licence"], r["inherited_from"]) for r in rows} == {
        "a/LICENSE": ("MIT", None), "a/b/x.c": ("MIT", "a/LICENSE"), "a/b/c/COPYING.txt": ("Apache-2.0", None),
        "a/b/c/d/y.c": ("Apache-2.0", "a/b/c/COPYING.txt"), "a/own.c": ("GPL-3.0", None), "z.c": (None, None), None: (None, None),
        "a/b/c/e.c": ("Apache-2.0", "a/b/c/COPYING.txt")}
    assert licences.scan_licences(spark.createDataFrame([], "path string, text string")).count() == 0


def test_licence_statements_over_several_lines(spark):
    files = [("a/LICENSE", "Use of this source code is governed by a BSD-style\nlicense that can be found in the LICENSE file."), ("a/x.go", "package x"),
             ("b.go", "// Copyright 2009 Somebody\n// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.\n\npackage b"),
             ("c.go", "// Use of this source code is governed by an MIT-style\n// license that can be found in the LICENSE file.\n"),
             ("d.c", "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one. */"),
             ("e.py", "# Permission is hereby\n# granted, free of charge,\n# to any person obtaining\n# a copy of this\n# software\n# and its files.")]
    # among many others, words outside the templates weigh more
    files += [(f"more/{i}/{path}", text) for i in range(500) for path, text in files]
    found = {r["path"]: r["licence"] for r in licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert {path: found[path] for path, _ in files[:6]} == {
        "a/LICENSE": "BSD-3-Clause", "a/x.go": "BSD-3-Clause", "b.go": "BSD-3-Clause", "c.go": "MIT", "d.c": "MPL-2.0", "e.py": "MIT"}


def test_site_priors_shrink_small_sites(spark):
    rows = [("big", "x", 0.9)] * 200 + [("bad", "x", 0.1)] * 200 + [("tiny", "y", 0.1)]
    site = {r["_host"]: r for r in quality.site_posteriors(spark.createDataFrame(rows, "_host string, _path string, p_document double")).collect()}
    assert site["big"]["p_path"] > 0.85 and site["bad"]["p_path"] < 0.15
    assert site["bad"]["p_path"] < site["tiny"]["p_path"] < site["tiny"]["p_corpus"]


def test_quality_and_toxicity_on_labelled_documents(spark, sf001, texts):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    half = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    scored = quality.score_quality(docs, labels.where(half)).join(labels.where(~half).select("doc_id", F.col("quality").alias("label")), "doc_id")
    assert scored.where(F.col("keep").cast("int") == F.col("label")).count() >= 0.95 * scored.count()
    odd = spark.createDataFrame(texts, DOCS)
    assert quality.score_quality(odd, labels.limit(0)).where("keep").count() == len(texts)
    assert quality.score_quality(odd.limit(0), labels).count() == 0

    toxic = toxicity.document_toxicity(spark, sf001).where("held_out").join(labels, "doc_id")
    assert toxic.where("predicted = toxic").count() >= 0.93 * toxic.count()


def test_grammar_reads_clauses():
    grammar = toxicity.Grammar({"idiot ": 2.0, "moro": 1.0})
    kinds = lambda text: [s for s, _ in grammar.clause(text.split())]
    assert kinds("what an idiot") == ["I"] and kinds("you idiot") == ["I@"] and kinds("not an idiot") == ["i"]
    assert kinds("paul said idiot") == ["I'"] and kinds("they will kill") == ["T@"] and kinds("morons") == ["I"]
    assert not grammar.features("a fine day").any() and not grammar.features("").any()

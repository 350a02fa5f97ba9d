"""Rearranged texts against a plain version, and back to the original, on texts that the tests build."""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from burdenkit.llm import fill_in_middle as fim


def plain_version(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


TEXTS = [None, "", "a", "one two, three.", "tabs\tand\r\nlines\x00\x0b", "über 漢字 \U0001f600\U0001f600 ź",
         "holds <M> itself", "<P", "S>nearly<", "<<<P<S<M>>"[:8], " " * 300, "x" * 5000, "word " * 700 + "é" * 900, "S>" * 40 + "<"]


@pytest.mark.parametrize("block", [1_000_000, 64, 7])
def test_against_a_plain_version(block, monkeypatch):
    monkeypatch.setattr(fim, "BLOCK_BYTES", block)
    texts = [t or "" for t in TEXTS]
    cuts = [(3, 9), (5, 5), (0, 1), (10**9 + 7, 12), (4_000_000_000, 17)]
    for first, second in cuts:
        got = fim.cut_units(pa.array(texts), pa.array([first] * len(texts)), pa.array([second] * len(texts))).to_pylist()
        for text, row in zip(texts, got):
            units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
            a, b = sorted(x % (len(units) + 1) for x in (first, second))
            assert row == {"n": len(units), "prefix": "".join(units[:a]), "middle": "".join(units[a:b]), "suffix": "".join(units[b:])}
    assert len(fim.cut_units(pa.array([], pa.string()), pa.array([], pa.int64()), pa.array([], pa.int64()))) == 0


def test_documents_and_back(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "clash", 1) for i in range(200)] + [(3, TEXTS[3], "clash", 1)] * 2 + [(None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, Form string, prefix int")
    done = fim.fill_in_middle(docs)
    assert done.columns == ["doc_id", "text", "prefix", "n", "form", "prefix_chars", "middle_chars", "output"]
    got = done.withColumn("back", fim.restore(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows) and {r["form"] for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert tuple(r)[3:8] == plain_version(r["doc_id"], r["text"])
        assert r["back"] == (r["text"] or "")
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_documents_of_the_tables(spark, odd):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    got = fim.rearranged_documents(spark, odd).collect()
    assert got[0].__fields__ == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    for r in got:
        *expected, output = plain_version(r["doc_id"], texts[r["doc_id"]])
        assert list(r)[1:5] == expected and r["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
        assert r["restored_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()

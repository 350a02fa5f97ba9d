"""The audit against filters that are run one after another, on rows that the tests build."""

from __future__ import annotations

import collections
import itertools
import random
import re

import pytest

from burdenkit.llm import filter_audit
from burdenkit.llm.filter_audit import audit_filters, failed_filters, filtered_documents, text_faults


def plain_faults(text: str) -> list[bool]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return [len(words) < 100, 100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search("[#$%&*|]", text))]


def plain_audit(docs: list[tuple], labels: dict) -> dict:
    """Run every order of the filters over (doc_id, text, lang) rows."""
    least = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            least[text or ""] = min(doc_id, least.get(text or "", doc_id))
    parts = collections.defaultdict(list)
    for doc_id, text, lang in docs:
        first = least.get(text or "")
        fails = [*plain_faults(text or ""), first is not None and (doc_id is None or doc_id > first)]
        parts[lang or ""].append(({c for c, f in zip("ABCDE", fails) if f}, labels.get(doc_id, (0, 0))))
    out = {}
    for part, rows in parts.items():
        gains = collections.Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                gains[name] += len(gone)
                out[part, order, step] = [len(left), len(gone), sum(name in r[0] for r in rows) - len(gone),
                                          sum(r[0] == {name} for r in rows), sum(r[1][0] == 1 for r in gone), sum(r[1][1] == 1 for r in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(gains[order[step - 1]])
    return out


def test_text_faults(monkeypatch):
    texts = ["", "A", "a " * 99, "a " * 100, " ".join(map(str, range(100))), "x" * 90 + "ABCDEFGHIJ", "x" * 89 + "ABCDEFGHIJ", "a|b",
             "é ß\x85 w\x0bw\x0c \x1c", " ".join(map(str, range(80))) + " 1" * 20, " ".join(map(str, range(79))) + " 1" * 21]
    for block in (1_000_000, 5):
        monkeypatch.setattr(filter_audit, "BLOCK_BYTES", block)
        for text in texts:
            assert [bool(text_faults(text) >> bit & 1) for bit in range(4)] == plain_faults(text), text


def test_every_order(spark):
    rng = random.Random(4)
    made = ["", None, "same text", " ".join(map(str, range(120))), " ".join(map(str, range(120))) + " #", "SHOUT " * 120, "word " * 150]
    rows = [(i, rng.choice(made), rng.choice(["en", "de", None, ""])) for i in range(150)] + [(3, "same text", "fr"), (3, "same text", "fr")]
    rows += [(None, "same text", "en"), (None, "no other", "en"), (160, "long " * 50_000, "en")]
    docs = spark.createDataFrame([(*r, True, 7) for r in rows], "doc_id bigint, text string, lang string, good boolean, part int")
    marks = {i: (rng.choice([0, 1]), rng.choice([0, 1])) for i in range(0, 150, 2)}
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()] + [(None, 1, 1)], "doc_id bigint, quality int, toxic int")
    got = {tuple(r)[:3]: list(r)[3:] for r in audit_filters(failed_filters(docs, labels)).collect()}
    assert got == plain_audit(rows, marks)
    assert audit_filters(failed_filters(docs.limit(0), labels.limit(0))).count() == 0


def test_documents_of_the_tables(spark, odd):
    docs = [(r["doc_id"], r["text"], r["lang"]) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    labels = {r["doc_id"]: (r["quality"], r["toxic"]) for r in spark.read.parquet(f"{odd}/labels.parquet").collect()}
    found = filtered_documents(spark, odd)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r)[:3]: list(r)[3:] for r in found.collect()} == plain_audit(docs, labels)

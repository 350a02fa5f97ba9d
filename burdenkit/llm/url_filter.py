"""Allowing and blocking web pages by their url, with all rules tried at once.

A rule is a verdict with a host and a path, such as ``block example.com/en/``. It covers the host and all its
subdomains, and every path that starts with its own. ``*`` stands for any run of characters but a slash, ``?`` for one
such character and ``**``, in a path, for any run.

The rules become one nondeterministic automaton whose states are bits, packed into as many 64-bit words as they need.
One shift and two masks move all rules past a byte of the url (extended Shift-And), for many urls at a time.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenkit.session import ship_package
from burdenkit.sources.tables import read_table

#: The rules of ``page_verdicts``.
PAGE_RULES = ["allow com/", "block example.com/en/", "allow www.example.com/en/", "block net/es/", "block net/fr/"]
#: State words held at once, 8 MB of them.
WORDS_AT_ONCE = 1_000_000
#: Stands between host and path, since neither can hold it.
HOST_END = "?"
ANY = np.ones(256, dtype=bool)
INNER = ~np.isin(np.arange(256), [ord("/"), ord(HOST_END)])
#: Bytes that continue a UTF-8 character.
CONTINUES = (np.arange(256) >= 0x80) & (np.arange(256) < 0xC0)


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, line: str) -> Rule:
        """A rule from text such as ``block example.com/en/``; a rule without a slash covers every path."""
        verdict, _, target = line.strip().partition(" ")
        host, slash, path = target.strip().partition("/")
        if verdict not in ("allow", "block") or not host:
            raise ValueError(f"not a url rule: {line!r}")
        return cls(verdict, host.translate(LOWER), slash + path)

    @property
    def target(self) -> str:
        return self.host + self.path


LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class RuleAutomaton:
    """The rules' states as bits: ``step[c]`` lets a state be entered on byte c, ``stay[c]`` lets it be kept.

    A rule takes one bit for its start and one for each character. Rules are laid out longest first, so the lowest
    final bit that is set names the rule that wins; of equally long ones, the first given.
    """

    def __init__(self, rules: list[Rule]):
        self.rules = sorted(rules, key=lambda rule: -len(rule.target))
        enter, keep, starts, finals = [], [], [], []
        for rule in self.rules:
            starts.append(len(enter))
            enter.append(~ANY)  # no byte leads from one rule into the next
            keep.append(INNER)  # any subdomain may come first
            for part in ["." + rule.host, HOST_END, rule.path + "**"]:
                for piece in [part] if part == HOST_END else re.findall(r"\*+|\?|[^*?]+", part):
                    if piece[0] == "*":
                        keep[-1] = keep[-1] | (INNER if piece == "*" or part[0] == "." else ANY)
                    elif piece == "?" and part != HOST_END:
                        enter.append(INNER & ~CONTINUES)
                        keep.append(CONTINUES)
                    else:
                        for byte in piece.encode("utf-8"):
                            enter.append(np.arange(256) == byte)
                            keep.append(~ANY)
            finals.append(len(enter) - 1)
        self.words = -(-max(len(enter), 1) // 64)
        self.step, self.stay = self._masks(enter), self._masks(keep)
        self.start, self.final = self._bits(starts), self._bits(finals)
        self.rule_at = dict(zip(finals, range(len(finals))))

    def _masks(self, states: list[np.ndarray]) -> np.ndarray:
        """One row of words per byte value."""
        bits = np.zeros((256, self.words * 64), dtype=np.uint8)
        if states:
            bits[:, :len(states)] = np.array(states).T
        return np.packbits(bits, axis=1, bitorder="little").view("<u8")

    def _bits(self, places: list[int]) -> np.ndarray:
        bits = np.zeros(self.words * 64, dtype=np.uint8)
        bits[places] = 1
        return np.packbits(bits, bitorder="little").view("<u8")

    def _run(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The states after the last byte of each text; a text is left as soon as none of its states can change."""
        result = np.tile(self.start, (len(starts), 1))
        rows, at, states = np.arange(len(starts)), starts.copy(), result.copy()
        while len(rows):
            going = (at < ends[rows]) & (states & ~self.final).any(axis=1)
            if not going.all():
                result[rows[~going]] = states[~going]
                rows, at, states = rows[going], at[going], states[going]
                if not len(rows):
                    break
            byte = raw[at]
            moved = states << np.uint64(1)
            moved[:, 1:] |= states[:, :-1] >> np.uint64(63)
            states = (moved & self.step[byte]) | (states & self.stay[byte])
            at += 1
        return result

    def winners(self, texts: pa.Array) -> np.ndarray:
        """Per text, ``.host?/path`` in UTF-8, the number of the rule that wins; -1 if none fits."""
        if not len(texts):
            return np.empty(0, dtype=np.int64)
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        found = np.full(len(texts), -1, dtype=np.int64)
        block = max(WORDS_AT_ONCE // self.words, 1)
        for first in range(0, len(texts), block):
            ends = offsets[first + 1:first + block + 1]
            hits = self._run(raw, offsets[first:first + len(ends)], ends) & self.final
            some = np.flatnonzero(hits.any(axis=1))
            word = (hits[some] != 0).argmax(axis=1)
            lowest = hits[some, word]
            lowest &= ~lowest + np.uint64(1)
            bit = word * 64 + np.log2(lowest.astype(np.float64)).astype(np.int64)
            found[first + some] = [self.rule_at[b] for b in bit.tolist()]
        return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path of a url; both are empty for NULL and for text without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def judge_urls(pages: DataFrame, rules: list[str], otherwise: str = "allow") -> DataFrame:
    """``pages`` (with a column url) with host, path, rule and verdict of each row.

    The longest rule that fits gives the verdict; without one, ``rule`` is NULL and the verdict is ``otherwise``. So it
    is for a NULL or empty url, and for every url if there are no rules. Repeated rows each get their verdict. Columns
    of ``pages`` that are named like a result, in any case, are replaced; the others are kept.
    """
    ship_package(pages.sparkSession)
    automaton = RuleAutomaton([Rule.parse(line) for line in rules])
    names = pd.Series([rule.target for rule in automaton.rules] + [None], dtype=object)
    verdicts = pd.Series([rule.verdict for rule in automaton.rules] + [otherwise], dtype=object)

    @F.arrow_udf("rule string, verdict string")
    def judge(texts: pa.Array) -> pa.Array:
        found = automaton.winners(texts)  # -1 is the last entry
        return pa.StructArray.from_arrays([pa.array(column.to_numpy()[found], pa.string()) for column in (names, verdicts)],
                                          ["rule", "verdict"])

    host, path = url_parts(F.col("url"))
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    judged = pages.select(*kept, host.alias("host"), path.alias("path")).withColumn(
        "rule", judge(F.concat(F.lit("."), "host", F.lit(HOST_END), "path")))
    return judged.select(*kept, "host", "path", F.col("rule.rule").alias("rule"), F.col("rule.verdict").alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host and path, the rule that covers it and its verdict."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), PAGE_RULES).drop("url")

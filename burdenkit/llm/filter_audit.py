"""What each quality filter removes, alone and after others, for every order in which they can run.

A document is removed by the first filter in the order that it fails. With a matrix of masks (0 where a filter is
failed, infinite elsewhere) and one of each filter's place in each order, that step is their min-plus product. Documents
count only by their part, the set of filters they fail and their labels, so the product runs over a few counted rows.
"""

from __future__ import annotations

import itertools
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenkit.session import materialize, ship_package
from burdenkit.sources.tables import read_table

LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SYMBOLS = "#$%&*|"
#: The filters of ``filtered_documents``, and the label whose loss each counter tells.
FILTERS = "ABCDE"
LOSSES = {"good_lost": "good", "toxic_lost": "toxic"}
#: Bytes of text that are split into words at once.
BLOCK_BYTES = 1_000_000
SPACE = re.compile(rb"\s")


def removal_steps(fails: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Min-plus product: per row of ``fails`` and order, the step that removes it (infinite if none does).

    ``fails`` has a column per filter, ``places`` each filter's step in each order (filters x orders).
    """
    masks = np.where(fails, 0.0, np.inf)
    steps = np.full((len(masks), places.shape[1]), np.inf)
    for mask, place in zip(masks.T, places):
        np.minimum(steps, mask[:, None] + place, out=steps)
    return steps


def audit_part(fails: np.ndarray, weights: np.ndarray, filters: str) -> dict[str, np.ndarray]:
    """The counters of one part, each an array of orders x steps.

    Row i stands for ``weights[i, 0]`` documents that fail the filters ``fails[i]``; further columns count
    those whose loss is told apart, in the order of LOSSES.
    """
    orders = np.array(list(itertools.permutations(range(len(filters)))))
    places = np.argsort(orders, axis=1).T + 1  # the inverse permutations
    steps = removal_steps(fails, places)
    shape = orders.shape
    removed = np.zeros((weights.shape[1], *shape), dtype=np.int64)
    row, order = np.nonzero(np.isfinite(steps))
    at = steps[row, order].astype(np.int64) - 1
    for counts, weight in zip(removed, weights.T):
        np.add.at(counts, (order, at), weight[row])
    failing = weights[:, 0] @ fails.astype(np.int64)
    alone = weights[:, 0] @ (fails & (fails.sum(axis=1, keepdims=True) == 1)).astype(np.int64)
    gain = np.zeros(len(filters), dtype=np.int64)
    np.add.at(gain, orders, removed[0])
    return {"kept": weights[:, 0].sum() - np.cumsum(removed[0], axis=1), "removed": removed[0],
            "redundant": failing[orders] - removed[0], "unique_fails": alone[orders],
            **dict(zip(LOSSES, removed[1:])), "shapley": gain[orders]}


def audit_filters(docs: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, with what that step does to the part's documents.

    ``docs`` has a string column ``part``, a boolean column for each letter of ``filters`` (true: fails it) and the
    booleans ``good`` and ``toxic``; NULL counts as false, and a NULL part is the empty string. Repeated rows count as
    often as they occur. The filter of a step is that letter of ``filter_order``. ``kept`` counts documents after the
    step, ``removed`` those that it removes, ``redundant`` those that fail its filter but were removed before,
    ``unique_fails`` those that fail no other filter, ``good_lost`` and ``toxic_lost`` the removed ones with that label,
    and ``shapley`` what its filter removes in all orders together. Other columns don't matter; without rows there are
    no parts. Rows grow with the factorial of the number of filters.
    """
    ship_package(docs.sparkSession)
    flags = [*filters, *LOSSES.values()]
    flagged = docs.select(F.coalesce("part", F.lit("")).alias("part"), *[F.coalesce(c, F.lit(False)).alias(c) for c in flags])
    counted = flagged.groupBy("part", *filters).agg(
        F.count(F.lit(1)).alias("docs"), *[F.count_if(c).alias(c) for c in LOSSES.values()])
    names = ["".join(order) for order in itertools.permutations(filters)]
    counters = ["kept", "removed", "redundant", "unique_fails", *LOSSES, "shapley"]

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        found = audit_part(rows[list(filters)].to_numpy(dtype=bool), rows[["docs", *LOSSES.values()]].to_numpy(dtype=np.int64), filters)
        return pd.DataFrame({"part": rows["part"].iloc[0], "filter_order": np.repeat(names, len(filters)),
                             "step": np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(names)),
                             **{c: found[c].ravel() for c in counters}})

    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in counters)
    return counted.groupBy("part").applyInPandas(audit, schema)


def text_faults(text: str) -> int:
    """The filters A to D that a text fails, as bits 0 to 3.

    A: under 100 words. B: less than 80% of the words are distinct. C: over 10% of the characters are capitals.
    D: holds a symbol. Words end at ASCII white space and differ by case.
    """
    raw, words, seen, start = text.encode("utf-8"), 0, set(), 0
    while start < len(raw):
        space = SPACE.search(raw, start + BLOCK_BYTES)  # so that no word is parted
        end = space.start() if space else len(raw)
        parts = raw[start:end].split()
        words += len(parts)
        seen.update(parts)
        start = end
    capitals = len(raw) - len(raw.translate(None, bytes(range(ord("A"), ord("Z") + 1))))
    faults = (words < LEAST_WORDS, 100 * len(seen) < LEAST_DISTINCT_PERCENT * words,
              100 * capitals > MOST_CAPITALS_PERCENT * len(text), any(symbol in text for symbol in SYMBOLS))
    return sum(fault << bit for bit, fault in enumerate(faults))


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Part, filters failed and labels of every row of ``docs`` (doc_id, text, lang), ready for ``audit_filters``.

    A to D are those of ``text_faults``. A document fails E if a smaller doc_id has the same text, by SHA-256. NULL text is
    empty; a NULL doc_id is larger than any other. Rows that repeat the smallest doc_id of a text all pass E. A
    document is good or toxic if any of its ``labels`` (doc_id, quality, toxic) says so.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("int")
    def faults(texts: pd.Series) -> pd.Series:
        return texts.map(text_faults)

    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select("doc_id", F.col("lang").alias("part"), faults(text).alias("faults"),
                                   F.unhex(F.sha2(text, 256)).alias("digest")), "filter_faults")
    # joined on both columns, so that the many copies of one text don't meet in one task
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    joined = rows.join(marks, "doc_id", "left").alias("r").join(
        firsts.alias("f"), (F.col("r.digest") == F.col("f.digest")) & F.col("r.doc_id").eqNullSafe(F.col("f.doc_id")), "left")
    return joined.select("part", *[(F.getbit("faults", F.lit(bit)) == 1).alias(c) for bit, c in enumerate("ABCD")],
                         F.col("first").isNull().alias("E"), "good", "toxic")


def filtered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the five filters do to the documents of each language, in all 120 orders."""
    return audit_filters(failed_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))

"""Keeping a stored fact current: appending new rows and merging revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burdenkit.operators.numbering import add_row_number
from burdenkit.operators.star import FACT_COLUMNS, FACT_ORDER, FACT_VALUES

NATURAL_KEY: list[str] = ["QuestionID", "LocationID", "YearStart", "YearEnd", "StratificationID",
                          "DataValueTypeID", "DataValueUnit"]


def next_id(fact: DataFrame, key: str = "LogID") -> int:
    """The first free id after the stored maximum (1 for an empty fact)."""
    top = fact.agg(F.max(key)).first()[0]
    return 1 if top is None else top + 1


def rows_to_append(fact: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidate fact rows not yet stored, compared as multisets (``EXCEPT ALL``)."""
    return candidates.select(*FACT_VALUES).exceptAll(fact.select(*FACT_VALUES))


def number_new_rows(rows: DataFrame, start: int) -> DataFrame:
    """New rows numbered from ``start`` in the fact's ordering rule."""
    return add_row_number(rows, FACT_ORDER, "LogID", start).select(*FACT_COLUMNS)


def merge_by_key(fact: DataFrame, batch: DataFrame, key: list[str] = NATURAL_KEY) -> DataFrame:
    """Stored rows whose key is absent from the batch, plus every batch row renumbered.

    Keys compare null-safely. Untouched rows keep their ids; inserted rows are
    numbered after the stored maximum.
    """
    keys = batch.select(*key).distinct()
    cond = None
    for c in key:
        piece = fact[c].eqNullSafe(keys[c])
        cond = piece if cond is None else cond & piece
    kept = fact.join(keys, cond, "left_anti")
    inserted = number_new_rows(batch.select(*FACT_VALUES), next_id(fact))
    return kept.select(*FACT_COLUMNS).unionByName(inserted)


def new_members(dimension: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """Dimension rows whose key the stored dimension lacks."""
    return candidates.join(dimension.select(key), key, "left_anti").select(*dimension.columns)

"""Extracts that land in any order, grouping and number of runs lead to the same table."""

from __future__ import annotations

import collections
import csv
import datetime
import io
import os
import zipfile

from burdenkit.functions.codebooks import FEED_COLUMNS
from burdenkit.operators.history import observation_versions
from burdenkit.streaming.landing import LISTING_SCHEMA, current_observations, follow_extracts, rejected_lines, store_extracts

NAMES = [name for name, _ in FEED_COLUMNS]


def extract(*rows: dict) -> bytes:
    """A zipped extract of rows made up for the test."""
    common = {"YearStart": "2010", "YearEnd": "2010", "LocationAbbr": "NV", "LocationDesc": "Norvale", "Question": "q", "DataValueUnit": "%",
              "DataValueType": "t", "DataValueTypeID": "PREV", "Stratification1": "Overall"}
    text, content = io.StringIO(), io.BytesIO()
    csv.writer(text).writerows([NAMES, *[[(common | row).get(n, "") for n in NAMES] for row in rows]])
    with zipfile.ZipFile(content, "w") as zf:
        zf.writestr("indicators.csv", text.getvalue())
    return content.getvalue()


def day(n: int) -> datetime.datetime:
    return datetime.datetime(2024, 1, n)


FILES = [
    ("b.zip", day(1), extract({"QuestionID": "A", "DataValueAlt": "1"}, {"QuestionID": "B", "DataValueAlt": "1"})),
    ("a.zip", day(2), extract({"QuestionID": "A", "DataValueAlt": "2"}, {"QuestionID": "A", "DataValueAlt": "2"}, {"QuestionID": "A", "DataValueAlt": "3"})),
    # as new as a.zip, with the larger path; its row on C has no value, so it replaces nothing
    ("c.zip", day(2), extract({"QuestionID": "D", "DataValueAlt": "4"}, {"QuestionID": "C", "DataValueAlt": ""}, {"QuestionID": "D", "YearStart": "20O5"})),
    ("C.zip", day(2), extract({"QuestionID": "D", "DataValueAlt": "5"}, {"QuestionID": "C", "DataValueAlt": "5"})),
    ("late.zip", day(1), extract({"QuestionID": "D", "DataValueAlt": "6"}, {"QuestionID": "E", "DataValueAlt": "6"})),
    ("z.zip", day(9), b"PK damaged"), ("README.txt", day(9), b"text")]
EXPECTED = [("C.zip", "C", 5.0), ("a.zip", "A", 2.0), ("a.zip", "A", 3.0), ("b.zip", "B", 1.0), ("c.zip", "D", 4.0), ("late.zip", "E", 6.0)]


def rows_of(table) -> list[tuple]:
    return sorted(tuple(r) for r in table.select("source_path", "QuestionID", "DataValue").collect())


def test_every_order_and_batching(spark, tmp_path):
    groupings = [[FILES], [FILES[4:], FILES[2:4], FILES[1:2], FILES[:1]], [FILES[:1], FILES[3:], FILES[1:3]]]
    for number, batches in enumerate(groupings):
        table = str(tmp_path / str(number))
        for batch, files in enumerate(batches):
            listing = spark.createDataFrame([(p, t, len(c), c) for p, t, c in files], LISTING_SCHEMA)
            store_extracts(listing, batch, table)
        store_extracts(listing, batch, table)  # a batch that is repeated after a stop changes nothing
        assert rows_of(current_observations(spark, table)) == EXPECTED
        assert sorted((r["source_path"], r["line_number"]) for r in rejected_lines(spark, table).fillna(0).collect()) == [("c.zip", 4), ("z.zip", 0)]


def test_stream_stops_and_goes_on(spark, tmp_path):
    landing, table = tmp_path / "landing", str(tmp_path / "table")
    landing.mkdir()
    for files in (FILES[3:], FILES[:3]):
        for name, time, content in files:
            (landing / name).write_bytes(content)
            os.utime(landing / name, (time.timestamp(), time.timestamp()))
        follow_extracts(spark, str(landing), table, max_files_per_trigger=2).awaitTermination()
    got = [(path.rsplit("/", 1)[1], *rest) for path, *rest in rows_of(current_observations(spark, table))]
    assert sorted(got) == EXPECTED


def test_history_by_hand(spark):
    # Made-up extracts of two observations: A changes on day 3, and back on day 5; on day 4 it is left out.
    values = [(1, "A", 1), (2, "A", 1), (3, "A", 2), (3, "A", 2), (5, "A", 1), (1, "B", 7), (4, "B", 7), (5, "B", 7)]
    rows = spark.createDataFrame([(day(d), f"{d}.zip", 2010, 2010, "NV", q, "PREV", None, "%", float(v), None, None) for d, q, v in values],
                                 "source_time timestamp, source_path string, YearStart int, YearEnd int, LocationID string, QuestionID string, "
                                 "DataValueTypeID string, StratificationID string, DataValueUnit string, DataValue double, LowConfidenceLimit double, "
                                 "HighConfidenceLimit double")
    got = sorted((r["QuestionID"], r["version"], r["DataValue"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
                 for r in observation_versions(rows).collect())
    assert got == [("A", 1, 1.0, 1, 3), ("A", 2, 2.0, 3, 5), ("A", 2, 2.0, 3, 5), ("A", 3, 1.0, 5, None), ("B", 1, 7.0, 1, None)]

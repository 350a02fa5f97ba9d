"""Table-driven cases for the column parsers and the rate rules."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from burdenkit.functions.events import total_events
from burdenkit.functions.parsing import (
    age_bracket, age_range_from_question, geolocation, separated_count, thousands_to_count,
)
from burdenkit.functions.strata import stratification, stratification_key

INF = math.inf


def _one(spark, value, expr, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("adults aged >= 18 years", (18.0, INF)),
    ("women aged 50-74 years", (50.0, 74.0)),
    ("Current drinking reported among youth", (18.0, 24.0)),
    ("Tobacco product use among high school students", (14.0, 18.0)),
    ("children aged < 5 years", (0.0, 4.0)),
    ("Infant deaths aged <= 1 years", (0.0, 1.0)),
    ("people aged > 64 years", (65.0, INF)),
    ("Daily physical activity among middle school students", (11.0, 13.0)),
    ("Healthy meal programs among elementary school students", (5.0, 10.0)),
    ("Hospital stays for injury", (None, None)),
    ("youth aged >= 18 years", (18.0, 24.0)),
    ("Adults Aged >= 18 years", (None, None)),
    (None, (None, None)),
])
def test_age_range_from_question(spark, text, expected):
    row = _one(spark, text, age_range_from_question)
    assert (row["AgeStart"], row["AgeEnd"]) == expected


@pytest.mark.parametrize("label,expected", [
    (".5 to 9 years", (5.0, 9.0)), (".85 years and over", (85.0, INF)), (".Under 5 years", (0.0, 4.0)),
    (".85+", (85.0, INF)), (".7", (7.0, 7.0)), (".Median age (years)", (None, None)), (".", (None, None)),
])
def test_age_bracket(spark, label, expected):
    df = spark.createDataFrame([(label,)], "x string")
    start, end = age_bracket(F.col("x"))
    row = df.select(start.alias("s"), end.alias("e")).first()
    assert (row["s"], row["e"]) == expected


@pytest.mark.parametrize("text,expected", [
    ("(37.5, -121.25)", (37.5, -121.25)), ("POINT (-121.25 37.5)", (37.5, -121.25)),
    (None, (None, None)), ("somewhere", (None, None)), ("(1.5e1, 2)", (15.0, 2.0)),
])
def test_geolocation(spark, text, expected):
    row = _one(spark, text, geolocation)
    assert (row["Latitude"], row["Longitude"]) == expected


@pytest.mark.parametrize("label,key,parts", [
    ("Overall", "B_B_ALL", ("Both", "All", "Both")),
    ("Male", "B_M_ALL", ("Male", "All", "Both")),
    ("  female ", "B_F_ALL", ("Female", "All", "Both")),
    ("Hispanic", "H_B_ALL", ("Both", "All", "Hispanic")),
    ("Multiracial, non-Hispanic", "NH_B_MULTI", ("Both", "Multiracial", "Not Hispanic")),
    ("Asian or Pacific Islander", "NH_B_NHPI", ("Both", "NHPI", "Not Hispanic")),
    ("American Indian or Alaska Native", "NH_B_AIAN", ("Both", "AIAN", "Not Hispanic")),
    ("White, Hispanic", "H_B_WHITE", ("Both", "White", "Hispanic")),
    ("OVERALL", "B_B_ALL", ("Both", "All", "Both")),
    ("Unknown", None, (None, None, None)),
])
def test_stratification(spark, label, key, parts):
    df = spark.createDataFrame([(label,)], "x string").select(stratification(F.col("x")).alias("s"))
    row = df.select("s.*", stratification_key(F.col("s.Sex"), F.col("s.Ethnicity"), F.col("s.Origin"))
                    .alias("k")).first()
    assert (row["Sex"], row["Ethnicity"], row["Origin"]) == parts
    assert row["k"] == key


@pytest.mark.parametrize("text,expected", [
    ("4,480.089", 4480089), ("642.3", 642300), ("N/A", None), (None, None), ("", None),
    (" 2,252.839 ", 2252839), ("0.0005", 1),
])
def test_thousands_to_count(spark, text, expected):
    assert _one(spark, text, thousands_to_count) == expected


def test_separated_count(spark):
    assert _one(spark, "267,818", separated_count) == 267818
    assert _one(spark, None, separated_count) is None


@pytest.mark.parametrize("type_id,unit,value,pop,expected", [
    ("CrdPrev", "%", 3.6, 18003249, 648116.964),
    ("CRDRATE", "cases per 1,000", 14.4, 1500000, 21600.0),
    ("CrdRate", "cases per 1,000", 16.5, 20000, 330.0),
    ("AgeAdjRate", "cases per 10,000", 178.0, 1500000, 26700.0),
    ("CrdRate", "cases per 100,000", 206.5, 70000000, 144550.0),
    ("AgeSexRaceAdjRate", "cases per 1,000,000", 8.3, 70000000, 581.0),
    ("Nmbr", "Number", 2735.0, None, 2735.0),
    ("PerCapAlc", "gallons", 2.5, 100, 250.0),
    ("CrdPrev", "%", 3.6, None, None),
    ("CrdRatio", "ratio", 1.7, 100, 1.7),
    ("AvgAnnCrdRate", "cases per 1,000", 5.0, 1000, 5.0),
])
def test_total_events(spark, type_id, unit, value, pop, expected):
    df = spark.createDataFrame([(type_id, unit, value, pop)], "t string, u string, v double, p bigint")
    got = df.select(total_events(F.col("t"), F.col("u"), F.col("v"), F.col("p")).alias("e")).first()["e"]
    if expected is None:
        assert got is None
    else:
        assert math.isclose(got, expected, rel_tol=1e-12)


def test_doubles_as_plain_decimals(spark):
    from burdenkit.operators.profile import plain_text

    texts = {1e21: "1" + "0" * 21 + ".0", 1e-20: "0." + "0" * 19 + "1", 1.2345678901234568e-5: "0.000012345678901234568", -2.5e7: "-25000000.0",
             1.23456789e7: "12345678.9", 1e7: "10000000.0", -1e-4: "-0.0001", 0.5: "0.5", 100.0: "100.0", 0.0: "0.0", float("inf"): "Infinity", None: None}
    df = spark.createDataFrame([(v,) for v in texts], "v double")
    assert [r[0] for r in df.select(plain_text(df.v, df.schema["v"].dataType)).collect()] == list(texts.values())

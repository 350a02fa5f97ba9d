"""Small cases worked out by hand: wildcard sums, yearly trends and the CSV feed. All rows are made up for the tests."""

from __future__ import annotations

from burdenkit.plans.enrich import yearly_trends
from burdenkit.plans.population import rollup_with_wildcards
from burdenkit.sources.tables import read_csv


def test_wildcards_add_up_and_nulls_count_under_them_only(spark):
    cells = spark.createDataFrame(
        [("AA", 2012, 5, "Male", "White", "Hispanic", 10), ("AA", 2012, 5, "Female", "White", "Hispanic", 7),
         ("AA", 2012, 5, None, "White", "Hispanic", 1)],
        "StateID string, Year int, Age int, Sex string, Ethnicity string, Origin string, Population bigint")
    rows = {(r.Sex, r.Ethnicity, r.Origin): r.Population for r in rollup_with_wildcards(cells).collect()}
    assert rows == {(s, e, o): n for s, n in (("Male", 10), ("Female", 7), ("Both", 18))
                    for e in ("White", "All") for o in ("Hispanic", "Both")}


def test_each_year_weighs_the_same_in_a_trend(spark):
    rows = [("Q", t, "S", "AA", y, end, v) for t, y, end, v in [
        ("crd", 2010, 2010, 90.0), ("CRD", 2010, 2010, 110.0), ("CRD", 2011, 2011, 130.0), ("CRD", 2013, 2013, 190.0),
        ("CRD", 2013, 2014, 999.0), ("CRD", 2015, 2015, None), ("NUM", 2010, 2010, 5.0)]]
    events = spark.createDataFrame(rows, "QuestionID string, DataValueTypeID string, StratificationID string, "
                                         "LocationID string, YearStart int, YearEnd int, TotalEvents double")
    (trend,) = yearly_trends(events).collect()
    assert tuple(trend) == ("Q", "CRD", "S", "AA", 3, 2010, 2013, 140.0, 30.0)


def test_csv_fields_keep_their_text(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes('n,note\n1," a, ""b""\r\nc\\"\n2,\n3,  é \n'.encode())
    rows = read_csv(spark, str(tmp_path), "n int, note string").orderBy("n").collect()
    assert [tuple(r) for r in rows] == [(1, ' a, "b"\r\nc\\'), (2, None), (3, "  é ")]

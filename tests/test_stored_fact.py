"""A stored fact keeps every row through partial updates, merges and appends; awkward source text."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F

from burdenkit.functions.codebooks import FEED_COLUMNS
from burdenkit.operators.clean import clean_indicators
from burdenkit.operators.cohort import attach_population
from burdenkit.operators.grids import grids_of_cells
from burdenkit.operators.star import FACT_VALUES
from burdenkit.plans.enrich import store_population
from burdenkit.plans.indicator import build_indicator_star
from burdenkit.plans.maintenance import append_observations, revise_population, upsert_observations
from burdenkit.plans.models import IndicatorStar
from burdenkit.session import run_folder
from burdenkit.sources.archives import parse_archives
from burdenkit.sources.store import current_version, publish_version, read_periods, replace_periods
from burdenkit.sources.tables import read_feed


def test_partial_update_keeps_other_rows(spark):
    # Rows made up for the test.
    out = run_folder(spark, "partial")
    spark.createDataFrame([(1, "a", 5), (2, "b", 6), (3, "c", None)], "LogID bigint, unit string, Population bigint").write.parquet(f"{out}/fact")
    update = spark.createDataFrame([(2, "b", 60)], "LogID bigint, unit string, Population bigint")
    path = store_population(spark, f"{out}/fact", update, out)
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(1, "a", 5), (2, "b", 60), (3, "c", None)]


def test_merges_and_appends_build_on_each_other(spark, data_root):
    d = f"{data_root}/sf0.001"
    feed = read_feed(spark, d)
    star_dir = f"{run_folder(spark, 'merges')}/star"
    build_indicator_star(IndicatorStar(spark, d, feed.where("YearStart < 2012")), star_dir)
    for year in (2013, 2015):
        merged = upsert_observations(spark, star_dir, clean_indicators(feed.where(F.col("YearStart") == year)))
    assert merged.where("YearStart = 2013").count() > 0 and merged.where("YearStart = 2015").count() > 0
    appended = append_observations(spark, star_dir, clean_indicators(feed))
    full = clean_indicators(feed).select(*FACT_VALUES)
    got = appended.select(*FACT_VALUES)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
    assert appended.select("LogID").distinct().count() == appended.count()


def test_long_fields_and_foreign_digits(spark):
    # A made-up extract: a footnote of 200,000 letters, and a year in Arabic-Indic digits.
    names = [n for n, _ in FEED_COLUMNS]
    line = lambda **own: ",".join(own.get(n, "") for n in names)
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as zf:
        zf.writestr("indicators.csv", "\n".join([",".join(names), line(YearStart="2010", DatavalueFootnote="x" * 200_000), line(YearStart="٢٠١٠")]))
    rows = parse_archives(spark.createDataFrame([("a.zip", None, content.getvalue())],
                                                "path string, modificationTime timestamp, content binary")).collect()
    assert [(r["line_number"], r["status"]) for r in rows] == [(2, "ok"), (3, "YearStart is not an integer")]


def test_revised_years_change_only_what_they_touch(spark, tmp_path):
    # A made-up state with one person in every cell of 2009 and 2010; the revision doubles 2010 and adds 2011.
    def cells(people: dict[int, int], states=("ST",)):
        rows = [(state, year, age, "Male", "White", "Hispanic", n) for state in states for year, n in people.items() for age in range(86)]
        return spark.createDataFrame(rows, "StateID string, Year int, Age int, Sex string, Ethnicity string, Origin string, Population bigint")

    population, facts = str(tmp_path / "population"), str(tmp_path / "facts")
    replace_periods(cells({2009: 1, 2010: 1}, ("ST", "GONE")), population, [2009, 2010])
    questions = spark.createDataFrame([("Q", 10.0, 19.0)], "QuestionID string, AgeStart double, AgeEnd double")
    strata = spark.createDataFrame([("S", "Both", "All", "Both")], "StratificationID string, Sex string, Ethnicity string, Origin string")
    periods = [(1, "ST", 2009, 2009), (2, "ST", 2010, 2010), (3, "ST", 2009, 2011), (4, "ST", 2011, 2015), (5, "GONE", 2010, 2010), (6, "GONE", 2009, 2010), (7, "ST", 2030, 2031)]
    fact = spark.createDataFrame([(*p, "Q", "S") for p in periods], "LogID bigint, LocationID string, YearStart int, YearEnd int, QuestionID string, StratificationID string")
    publish_version(attach_population(fact, questions, strata, grids_of_cells(read_periods(spark, population))), facts)
    changes = []
    for _ in range(2):
        changed = revise_population(spark, population, facts, questions, strata, cells({2010: 2, 2011: 5}), [2010, 2011])
        changes.append({tuple(r) for r in changed.collect()})
    assert changes == [{(2, 10, 20), (3, 20, 80), (4, None, 50), (5, 10, None), (6, 20, 10)}, set()]
    stored = {r["LogID"]: r["Population"] for r in spark.read.parquet(current_version(spark, facts)).collect()}
    assert stored == {1: 10, 2: 20, 3: 80, 4: 50, 5: None, 6: 10, 7: None}
    assert {(r["StateID"], r["Year"]): r["count"] for r in read_periods(spark, population).groupBy("StateID", "Year").count().collect()} == {
        ("ST", 2009): 86, ("GONE", 2009): 86, ("ST", 2010): 86, ("ST", 2011): 86}

"""Shared building blocks of the jobs: the indicator star and the census cells.

Both are built lazily from the input tables. Only what a plan reads several
times is stored: the fact that a population join reads twice, and dimensions
that are joined to a fact, so that Spark knows how small they are.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenkit.functions.codebooks import CENSUS_YEAR_COLUMNS
from burdenkit.operators.census import population_by_year, population_cells
from burdenkit.operators.clean import clean_indicators, validate_rows
from burdenkit.operators.cohort import attach_population, observation_cohorts
from burdenkit.operators.grids import population_grids
from burdenkit.operators.star import FACT_VALUES, dimensions_from_attributes, distinct_attributes, indicator_fact
from burdenkit.session import materialize
from burdenkit.sources.tables import read_feed, read_table


class StoredTables(dict):
    """Tables by name, each written once when it is first asked for."""

    def __init__(self, tables: dict[str, DataFrame]):
        super().__init__()
        self._tables = tables

    def __missing__(self, name: str) -> DataFrame:
        self[name] = materialize(self._tables[name], name)
        return self[name]


class IndicatorStar:
    """The cleaned feed, its numbered fact and its five dimensions.

    With ``questions``, observations of other questions are left out before cleaning;
    the dimensions still describe the whole feed.
    """

    def __init__(self, spark: SparkSession, data_dir: str, feed: DataFrame | None = None,
                 questions: list[str] | None = None):
        self.questions = questions
        self.spark = spark
        self.data_dir = data_dir
        self._feed = feed

    @cached_property
    def feed(self) -> DataFrame:
        return self._feed if self._feed is not None else read_feed(self.spark, self.data_dir)

    @cached_property
    def clean(self) -> DataFrame:
        feed = self.feed
        if self.questions is not None:
            feed = feed.where(F.col("QuestionID").isin(*self.questions))
        return clean_indicators(feed)

    @cached_property
    def dims(self) -> dict[str, DataFrame]:
        # a repeated row changes no dimension, so the feed is scanned once for all of them and its repeats stay in
        return dimensions_from_attributes(materialize(distinct_attributes(validate_rows(self.feed)), "attributes"))

    @cached_property
    def labels(self) -> StoredTables:
        """The dimensions as small stored tables, for joins to a fact."""
        return StoredTables(self.dims)

    @cached_property
    def fact(self) -> DataFrame:
        return indicator_fact(self.clean)

    @cached_property
    def fact_rows(self) -> DataFrame:
        """Fact rows without their numbers, for results that never show LogID."""
        return materialize(self.clean.select(*FACT_VALUES), "fact_rows")


class CensusCells:
    """The long population fact built from the three census releases."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def releases(self) -> dict[str, DataFrame]:
        return {name: read_table(self.spark, self.data_dir, name) for name in CENSUS_YEAR_COLUMNS}

    @cached_property
    def places(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "places")

    @cached_property
    def cells(self) -> DataFrame:
        return population_cells(self.releases, CENSUS_YEAR_COLUMNS, self.places)

    @cached_property
    def grids(self) -> DataFrame:
        """Running totals over years and ages for every stratum, from the wide release rows."""
        return population_grids(*population_by_year(self.releases, CENSUS_YEAR_COLUMNS, self.places))


def enriched_fact(star: IndicatorStar, census: CensusCells, numbered: bool = True) -> DataFrame:
    """The fact with Population attached (without LogID when ``numbered`` is False)."""
    fact = star.fact if numbered else star.fact_rows
    return attach_population(fact, star.labels["question"], star.labels["stratification"], census.grids)


def fact_with_cohorts(star: IndicatorStar, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows with AgeStart, AgeEnd, Sex, Ethnicity and Origin from the dimensions."""
    return observation_cohorts(fact if fact is not None else star.fact,
                               star.labels["question"], star.labels["stratification"])

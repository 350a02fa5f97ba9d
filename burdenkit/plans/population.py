"""Jobs over the census releases: the population star and its summaries."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenkit.functions.codebooks import CENSUS_YEAR_COLUMNS, TOP_AGE, WILDCARD_ETHNICITY, WILDCARD_ORIGIN, WILDCARD_SEX
from burdenkit.operators.census import (
    CELL_COLUMNS, population_state, population_stratification, release_wide, unpivot_years,
)
from burdenkit.plans.models import CensusCells, IndicatorStar
from burdenkit.session import run_folder, shared_root
from burdenkit.sources.store import current_version, publish_version, write_by_period, write_tables


def build_population_star(census: CensusCells, out_dir: str) -> dict[str, str]:
    """Write the cells by year, PopulationState and PopulationStratification."""
    cells_path = write_by_period(census.cells, f"{out_dir}/population", "Year")
    cells = census.spark.read.parquet(cells_path)
    paths = write_tables({"population_state": population_state(census.releases, census.places),
                          "population_stratification": population_stratification(cells)}, out_dir)
    return {"population": cells_path, **paths}


def population_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The census job: three wide releases to one long fact by state, year, age and stratum."""
    paths = build_population_star(CensusCells(spark, data_dir), run_folder(spark, "population_star"))
    return spark.read.parquet(paths["population"]).select(*CELL_COLUMNS)


def cohort_population(cells: DataFrame, state: str, age_start: float | None,
                      age_end: float | None, sex: str, ethnicity: str, origin: str,
                      top_age: int = TOP_AGE) -> DataFrame:
    """Population per year of one cohort; Both/All/Both match any value."""
    cond = F.col("StateID") == state
    if age_start is None and age_end is None:
        pass
    elif age_start is None or age_end is None:
        cond = F.lit(False)
    else:
        cond = cond & (F.col("Age") >= age_start) & (F.col("Age") <= min(age_end, top_age))
    for col, value, wildcard in (("Sex", sex, WILDCARD_SEX), ("Ethnicity", ethnicity, WILDCARD_ETHNICITY),
                                 ("Origin", origin, WILDCARD_ORIGIN)):
        if value != wildcard:
            cond = cond & (F.col(col) == value)
    return cells.where(cond).groupBy("Year").agg(F.sum("Population").alias("Population"))


def cohort_population_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adults (18 and over) of the hot state UI, all strata, per year."""
    return cohort_population(CensusCells(spark, data_dir).cells, "UI", 18.0, math.inf,
                             WILDCARD_SEX, WILDCARD_ETHNICITY, WILDCARD_ORIGIN)


def rollup_with_wildcards(cells: DataFrame, keys: Sequence[str] = ("StateID", "Year", "Age"),
                          people: Sequence[str] = ("Population",)) -> DataFrame:
    """Sums of ``people`` per ``keys`` for every mix of sex, ethnicity and origin, each also as its wildcard.

    A cell whose sex, ethnicity or origin is NULL counts under that column's wildcard only.
    """
    wildcards = {"Sex": WILDCARD_SEX, "Ethnicity": WILDCARD_ETHNICITY, "Origin": WILDCARD_ORIGIN}
    mixes = F.array(*[F.struct(*[(F.col(c) if kept else F.lit(w)).alias(c) for (c, w), kept in zip(wildcards.items(), mix)])
                      for mix in product([True, False], repeat=3)])
    sums = [F.sum(F.col(c).cast("bigint")).alias(c) for c in people]
    # the cells of a key are brought together once, so that their copies for the mixes are made and summed in place
    strata = cells.repartition(*keys).groupBy(*keys, *wildcards).agg(*sums)
    copies = strata.select(*keys, *people, F.inline(mixes)).dropna(subset=list(wildcards))
    return copies.groupBy(*keys, *wildcards).agg(*sums)


def release_rollup(release: DataFrame, year_columns: list[str], places: DataFrame) -> DataFrame:
    """The sums of one census release, whose years stay columns until all is added up."""
    sums = rollup_with_wildcards(release_wide(release, year_columns, places), ["StateID", "Age"], year_columns)
    ids = ["StateID", "Age", "Sex", "Ethnicity", "Origin"]
    return unpivot_years(sums, ids, year_columns).select("StateID", "Year", *ids[1:], "Population")


def population_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the populations of all wildcard mixes, in place of those of the last refresh."""
    census = CensusCells(spark, data_dir)
    # no two releases share a year, so each is added up on its own
    publish_version(reduce(DataFrame.unionByName, [release_rollup(census.releases[name], columns, census.places)
                                                   for name, columns in CENSUS_YEAR_COLUMNS.items()]), rollup_dir(spark))
    return stored_rollup(spark)


def rollup_dir(spark: SparkSession) -> str:
    return f"{shared_root(spark)}/burdenkit/population_rollup"


def stored_rollup(spark: SparkSession) -> DataFrame:
    """The populations of all wildcard mixes as the last refresh stored them, for any report."""
    return spark.read.parquet(current_version(spark, rollup_dir(spark)))


def state_population_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total population of every state and year, with the state's name."""
    census = CensusCells(spark, data_dir)
    totals = census.cells.groupBy("StateID", "Year").agg(F.sum("Population").alias("Population"))
    names = census.places.select(F.col("place_code").alias("StateID"), F.col("place_name").alias("State"))
    return totals.join(names, "StateID", "left").select("StateID", "State", "Year", "Population")


def conformed_stratification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct union of the indicator and census stratification dimensions."""
    ind = IndicatorStar(spark, data_dir).dims["stratification"]
    pop = population_stratification(CensusCells(spark, data_dir).cells)
    cols = ["StratificationID", "Sex", "Ethnicity", "Origin"]
    return ind.select(*cols).unionByName(pop.select(*cols)).distinct()


def subtotal_violations(release: DataFrame, release_name: str) -> DataFrame:
    """Rows where a code-0 subtotal differs from the sum of its coded rows.

    Both tests run as one aggregation per test: every row is keyed by its
    group (the key without SEX, or without ORIGIN), the coded rows are summed
    and the subtotal row is picked out in the same pass, for all count
    columns at once, in long form.
    """
    counts = release.columns[release.columns.index("AGE") + 1:]
    pairs = ", ".join(f"'{c}', `{c}`" for c in counts)
    long = release.select("STATE", "SEX", "ORIGIN", "RACE", "AGE",
                          F.expr(f"stack({len(counts)}, {pairs}) as (column_name, value)"))
    out = []
    for code, others in (("SEX", ["ORIGIN"]), ("ORIGIN", ["SEX"])):
        keys = ["STATE", *others, "RACE", "AGE", "column_name"]
        coded = F.col(code).isin(1, 2)
        g = long.groupBy(*keys).agg(
            F.sum(F.when(coded, F.col("value"))).alias("_sum"),
            F.count_if(F.col(code) == 1).alias("_n1"),
            F.count_if(F.col(code) == 2).alias("_n2"),
            F.max(F.when(F.col(code) == 0, F.col("value"))).alias("actual"),
            F.count_if(F.col(code) == 0).alias("_n0"),
        )
        expected = F.when((F.col("_n1") > 0) & (F.col("_n2") > 0), F.col("_sum"))
        bad = (F.col("_n0") > 0) & ~expected.eqNullSafe(F.col("actual"))
        out.append(g.where(bad).select(
            F.lit(release_name).alias("release"), "column_name", "STATE",
            F.lit(0).cast("int").alias(code), *[F.col(o).cast("int").alias(o) for o in others],
            "RACE", "AGE", expected.cast("bigint").alias("expected"),
            F.col("actual").cast("bigint").alias("actual")))
    cols = ["release", "column_name", "STATE", "SEX", "ORIGIN", "RACE", "AGE", "expected", "actual"]
    return reduce(DataFrame.unionByName, [o.select(*cols) for o in out])


def census_subtotal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtotal rows that do not equal the sums of their coded rows, per release."""
    census = CensusCells(spark, data_dir)
    return reduce(DataFrame.unionByName,
                  [subtotal_violations(df, name) for name, df in census.releases.items()])

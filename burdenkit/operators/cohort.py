"""Attaching populations to observations: the range and wildcard join.

An observation asks for the population of a cohort: a state, a period
(YearStart..YearEnd), an age range and a sex, ethnicity and origin where
``Both``/``All``/``Both`` are wildcards. State is the only plain equality, so a
direct join would test every cell of a state against every observation. The
plan here makes it an equi-join:

1. reduce observations to their distinct cohorts;
2. keep per state and stratum, wildcards included, a grid of running totals over
   years and ages (``operators.grids``);
3. equi-join on state, sex, ethnicity and origin, and read each cohort's sum from
   four corners of the one grid it meets, however long its period is;
4. join the sums back to the observations null-safely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenkit.functions.codebooks import (
    CENSUS_ORIGIN, CENSUS_RACE, CENSUS_SEX, OTHER_ETHNICITY, TOP_AGE, WILDCARD_ETHNICITY,
    WILDCARD_ORIGIN, WILDCARD_SEX,
)
from burdenkit.operators.grids import STRATUM, people_within

COHORT_COLUMNS: list[str] = ["LocationID", "YearStart", "YearEnd", "AgeStart", "AgeEnd",
                             "Sex", "Ethnicity", "Origin"]


def observation_cohorts(fact: DataFrame, questions: DataFrame, strata: DataFrame) -> DataFrame:
    """Fact rows with the age range of their question and the strata of their key."""
    return (fact.join(questions.select("QuestionID", "AgeStart", "AgeEnd"), "QuestionID", "left")
            .join(strata.select("StratificationID", "Sex", "Ethnicity", "Origin"),
                  "StratificationID", "left"))


def distinct_cohorts(observations: DataFrame) -> DataFrame:
    """Distinct cohorts with the number of observations asking for each."""
    return observations.groupBy(*COHORT_COLUMNS).agg(F.count(F.lit(1)).alias("n_observations"))


def cohort_populations(cohorts: DataFrame, grids: DataFrame) -> DataFrame:
    """Population per distinct cohort; cohorts without any matching cell are absent.

    ``grids`` are those of ``operators.grids``: a cohort's sum is read from four corners of its state's and stratum's grid.
    """
    g, keys = grids.alias("g"), cohorts.select(*COHORT_COLUMNS).distinct()
    cond = ((keys.LocationID == F.col("g.StateID")) & (keys.Sex == F.col("g.Sex"))
            & (keys.Ethnicity == F.col("g.Ethnicity")) & (keys.Origin == F.col("g.Origin")))
    population = people_within(F.col("g.grid"), keys.YearStart, keys.YearEnd, keys.AgeStart, keys.AgeEnd)
    return keys.join(g, cond).select(*[keys[c] for c in COHORT_COLUMNS], population.alias("Population")).dropna(subset="Population")


def null_safe_join(left: DataFrame, right: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Join on columns where NULL equals NULL, keeping the left's key columns."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in on],
                     *[c for c in right.columns if c not in on])
    cond = None
    for c in on:
        piece = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = piece if cond is None else cond & piece
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in on])


def attach_population(fact: DataFrame, questions: DataFrame, strata: DataFrame, grids: DataFrame) -> DataFrame:
    """Every fact row with ``Population``: the sum of its cohort's cells, or NULL."""
    obs = observation_cohorts(fact, questions, strata)
    # a grid is large, so those of strata that no observation can ask for are left out before any is shuffled
    asked = grids.join(strata.select(*STRATUM), [*STRATUM], "left_semi")
    joined = null_safe_join(obs, cohort_populations(obs, asked), COHORT_COLUMNS, "left")
    return joined.select(*fact.columns, "Population")


def _concrete(col: str, wildcard: str, values: list[str]) -> Column:
    """The concrete values an observation's column stands for."""
    return F.when(F.col(col) == wildcard, F.array(*[F.lit(v) for v in values])) \
        .otherwise(F.array(F.col(col)))


def _age_matches(age: Column, start: Column, end: Column, top_age: int) -> Column:
    """Age within [start, end], an end above the top age read as the top age.

    Two NULL bounds match every age; a single NULL bound matches none (``least``
    would skip the NULL, so the cap is written out).
    """
    any_age = start.isNull() & end.isNull()
    capped = F.when(end > F.lit(float(top_age)), F.lit(float(top_age))).otherwise(end)
    return any_age | F.coalesce((age >= start) & (age <= capped), F.lit(False))


def population_detail(observations: DataFrame, cells: DataFrame, top_age: int = TOP_AGE) -> DataFrame:
    """The cells behind each observation (one row per observation and cell).

    Wildcards are expanded on the observation side into the concrete census
    values they stand for, so the join is an equi-join on state, year and
    strata with only the age test left as a residual. Periods are first clipped
    to the years of the cells.
    """
    covered = cells.agg(F.min("Year").alias("first"), F.max("Year").alias("last")).first()
    first, last = F.lit(covered["first"]), F.lit(covered["last"])
    sexes = list(CENSUS_SEX.values())
    ethnicities = list(CENSUS_RACE.values()) + [OTHER_ETHNICITY]
    origins = list(CENSUS_ORIGIN.values())
    start, end = F.greatest("YearStart", first), F.least("YearEnd", last)
    wants = (observations.where((F.col("YearStart") <= F.col("YearEnd")) & (start <= end))
             .select("LogID", "LocationID", "AgeStart", "AgeEnd", F.explode(F.sequence(start, end)).alias("Year"),
                     _concrete("Sex", WILDCARD_SEX, sexes).alias("_sx"),
                     _concrete("Ethnicity", WILDCARD_ETHNICITY, ethnicities).alias("_et"),
                     _concrete("Origin", WILDCARD_ORIGIN, origins).alias("_or"))
             .select("LogID", "LocationID", "AgeStart", "AgeEnd", "Year",
                     F.explode("_sx").alias("wSex"), "_et", "_or")
             .select("*", F.explode("_et").alias("wEth"))
             .select("*", F.explode("_or").alias("wOrg"))
             .drop("_sx", "_et", "_or"))
    c = cells.alias("c")
    cond = ((wants.LocationID == c.StateID) & (wants.Year == c.Year) & (wants.wSex == c.Sex)
            & (wants.wEth == c.Ethnicity) & (wants.wOrg == c.Origin)
            & _age_matches(c.Age, wants.AgeStart, wants.AgeEnd, top_age))
    return wants.join(c, cond, "inner").select(
        wants.LogID, c.StateID, c.Year, c.Age, c.Sex, c.Ethnicity, c.Origin, c.Population)

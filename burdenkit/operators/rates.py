"""Rates of patients per people, crude and adjusted to one age profile (direct standardisation)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burdenkit.functions.codebooks import TOP_AGE
from burdenkit.functions.parsing import trim_space
from burdenkit.operators.census import unpivot_years


def place_key(name: Column) -> Column:
    """A place's name for comparison: without outer white space, in lower case."""
    return F.lower(trim_space(name))


def people_by_age(releases: dict[str, DataFrame], layouts: dict[str, list[str]]) -> DataFrame:
    """state, year, age and people of every census place, from the subtotals over sexes and origins."""
    parts = []
    for name, columns in layouts.items():
        totals = releases[name].where("SEX = 0 AND ORIGIN = 0").groupBy(place_key(F.col("NAME")).alias("state"), F.col("AGE").alias("age")) \
            .agg(*[F.sum(c).alias(c) for c in columns])
        parts.append(unpivot_years(totals, ["state", "age"], columns, "people").withColumnRenamed("Year", "year"))
    return reduce(DataFrame.unionByName, parts)


def age_adjusted_rates(patients: DataFrame, people: DataFrame, reference_year: int = 2000, per: float = 100_000.0,
                       top_age: int = TOP_AGE) -> DataFrame:
    """Per state, year and disease: the patients, their crude rate and the rate at the age profile of ``reference_year``.

    ``patients`` has a row per patient with state, year_diagnosed, disease and age; those without an age of 0 or more are
    left out, and ages above ``top_age`` count as it. An age weighs as much as its share of all people in the reference
    year. Both rates are NULL unless the state has people of every age in that year.
    """
    keys = ["state", "year_diagnosed", "disease"]
    counted = patients.where("age >= 0").groupBy(
        place_key(F.col("state")).alias("state"), "year_diagnosed", "disease", F.least("age", F.lit(top_age)).alias("age")) \
        .agg(F.count(F.lit(1)).alias("patients"))
    # one row per age, so that a window over all of them is small
    weights = people.where(F.col("year") == reference_year).groupBy("age").agg(F.sum("people").alias("people")).select(
        "age", F.try_divide("people", F.sum("people").over(Window.partitionBy())).alias("weight"))
    places = people.withColumnRenamed("year", "year_diagnosed")
    whole = places.groupBy("state", "year_diagnosed").agg(
        F.sum("people").alias("all_people"), (F.count_if(F.col("people") > 0) == top_age + 1).alias("complete"))
    share = F.col("weight") * F.try_divide(F.col("patients"), F.nullif("people", F.lit(0)))
    rates = (counted.join(places, ["state", "year_diagnosed", "age"], "left").join(F.broadcast(weights), "age", "left")
             .groupBy(*keys).agg(F.sum("patients").alias("n_patients"), F.sum(share).alias("adjusted"))
             .join(whole, ["state", "year_diagnosed"], "left"))
    return rates.select(*keys, "n_patients",
                        F.when(F.col("complete"), F.col("n_patients") / F.col("all_people") * per).alias("crude_rate"),
                        F.when(F.col("complete"), F.col("adjusted") * per).alias("adjusted_rate"))

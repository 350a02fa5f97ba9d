"""Scraped yearly state totals: parsing and pairing with observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burdenkit.functions.parsing import thousands_to_count, trim_space


def clean_state_totals(totals: DataFrame) -> DataFrame:
    """Trimmed state names and whole counts from formatted thousands, repeats once."""
    return totals.select(trim_space(F.col("State")).alias("State"), F.col("Year").cast("int").alias("Year"),
                         thousands_to_count(F.col("Population")).alias("Population")).distinct()


def join_annual_totals(observations: DataFrame, totals: DataFrame) -> DataFrame:
    """Observations paired with their state's total in their start year (inner join)."""
    t = totals.select(F.col("State").alias("LocationDesc"), F.col("Year").alias("YearStart"), "Population")
    return observations.join(t, ["LocationDesc", "YearStart"], "inner").select(
        "YearStart", "YearEnd", "LocationID", "LocationDesc", "QuestionID", "DataValueTypeID",
        "DataValueUnit", "DataValue", "Population")


def domain_difference(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """Distinct non-NULL values of ``left_col`` that never occur in ``right_col``."""
    values = left.select(F.col(left_col)).where(F.col(left_col).isNotNull()).distinct()
    other = right.select(F.col(right_col).alias(left_col)).where(F.col(left_col).isNotNull())
    return values.join(other, left_col, "left_anti")

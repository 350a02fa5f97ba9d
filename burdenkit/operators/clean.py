"""Cleaning the raw indicator feed into validated observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burdenkit.functions.codebooks import FEED_KEPT_COLUMNS, NON_STATE_LOCATIONS, RATE_UNIT_SYNONYMS
from burdenkit.functions.parsing import age_range_from_question, geolocation
from burdenkit.functions.strata import stratification, stratification_key

CLEAN_COLUMNS: list[str] = [
    "YearStart", "YearEnd", "LocationID", "LocationDesc", "TopicID", "Topic", "QuestionID",
    "Question", "DataValueUnit", "DataValueTypeID", "DataValueType", "DataValue",
    "LowConfidenceLimit", "HighConfidenceLimit", "Latitude", "Longitude", "AgeStart",
    "AgeEnd", "Sex", "Ethnicity", "Origin", "StratificationID",
]


def canonical_unit(unit, synonyms: dict[str, str] = RATE_UNIT_SYNONYMS):
    """Map unit spellings to their canonical label; other values pass through."""
    lookup = F.create_map(*[F.lit(x) for kv in synonyms.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, unit), unit)


def select_and_dedupe(feed: DataFrame, kept: list[str] = FEED_KEPT_COLUMNS) -> DataFrame:
    """Drop unused columns first, since the kept columns define a repeat."""
    return feed.select(*kept).dropDuplicates()


def validate_rows(df: DataFrame, excluded: list[str] = NON_STATE_LOCATIONS) -> DataFrame:
    """Require value, unit and type; drop territories and the national total."""
    return df.where(
        F.col("DataValueAlt").isNotNull()
        & F.col("DataValueUnit").isNotNull()
        & F.col("DataValueType").isNotNull()
        & ~F.col("LocationDesc").isin(*excluded)
    )


def derive_columns(df: DataFrame, origin: tuple[str, ...] = ()) -> DataFrame:
    """Parse coordinates, age range and stratification; rename and canonicalise. Columns of ``origin`` are kept.

    Every row is parsed in place, so the feed isn't shuffled on texts of few values,
    and Spark leaves out the parsers whose columns a query doesn't use.
    """
    parsed = df.select("*", geolocation(F.col("GeoLocation")).alias("_geo"),
                       age_range_from_question(F.col("Question")).alias("_age"),
                       stratification(F.col("Stratification1")).alias("_strat"))
    return parsed.select(
        *origin, "YearStart", "YearEnd",
        F.col("LocationAbbr").alias("LocationID"),
        "LocationDesc", "TopicID", "Topic", "QuestionID", "Question",
        canonical_unit(F.col("DataValueUnit")).alias("DataValueUnit"),
        "DataValueTypeID", "DataValueType",
        F.col("DataValueAlt").alias("DataValue"),
        "LowConfidenceLimit", "HighConfidenceLimit",
        F.col("_geo.Latitude").alias("Latitude"), F.col("_geo.Longitude").alias("Longitude"),
        F.col("_age.AgeStart").alias("AgeStart"), F.col("_age.AgeEnd").alias("AgeEnd"),
        F.col("_strat.Sex").alias("Sex"), F.col("_strat.Ethnicity").alias("Ethnicity"),
        F.col("_strat.Origin").alias("Origin"),
        stratification_key(F.col("_strat.Sex"), F.col("_strat.Ethnicity"),
                           F.col("_strat.Origin")).alias("StratificationID"),
    )


def clean_indicators(feed: DataFrame, origin: tuple[str, ...] = ()) -> DataFrame:
    """Raw feed rows to validated observations: one row per kept distinct row, of each ``origin`` on its own."""
    return derive_columns(validate_rows(select_and_dedupe(feed, [*origin, *FEED_KEPT_COLUMNS])), origin)

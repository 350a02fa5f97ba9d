"""Star schemas: dimension tables and the numbered indicator fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burdenkit.functions.parsing import age_range_from_question
from burdenkit.operators.clean import derive_columns
from burdenkit.operators.numbering import add_row_number

FACT_COLUMNS: list[str] = [
    "LogID", "YearStart", "YearEnd", "LocationID", "QuestionID", "DataValueTypeID",
    "StratificationID", "DataValueUnit", "DataValue", "LowConfidenceLimit", "HighConfidenceLimit",
]
# The order that gives LogID its meaning: stable across reruns of the same input.
FACT_ORDER: list[str] = [
    "QuestionID", "LocationID", "YearStart", "YearEnd", "StratificationID", "DataValueTypeID",
    "DataValueUnit", "DataValue", "LowConfidenceLimit", "HighConfidenceLimit",
]
# Columns a fact row carries besides its number.
FACT_VALUES: list[str] = [c for c in FACT_COLUMNS if c != "LogID"]


def question_dimension(clean: DataFrame) -> DataFrame:
    """One row per QuestionID with its smallest TopicID and text, and the implied ages."""
    q = clean.groupBy("QuestionID").agg(F.min("TopicID").alias("TopicID"),
                                        F.min("Question").alias("Question"))
    age = age_range_from_question(F.col("Question"))
    return q.select("QuestionID", "TopicID", "Question",
                    age.AgeStart.alias("AgeStart"), age.AgeEnd.alias("AgeEnd"))


def location_dimension(clean: DataFrame) -> DataFrame:
    """One row per LocationID: smallest name and the smallest parsed point."""
    point = F.when(F.col("Latitude").isNotNull(), F.struct("Latitude", "Longitude"))
    return (clean.groupBy("LocationID")
            .agg(F.min("LocationDesc").alias("LocationDesc"), F.min(point).alias("_pt"))
            .select("LocationID", "LocationDesc", F.col("_pt.Latitude").alias("Latitude"),
                    F.col("_pt.Longitude").alias("Longitude")))


def stratification_dimension(clean: DataFrame) -> DataFrame:
    """One row per StratificationID with its sex, ethnicity and origin."""
    return (clean.where(F.col("StratificationID").isNotNull())
            .groupBy("StratificationID")
            .agg(F.min("Sex").alias("Sex"), F.min("Ethnicity").alias("Ethnicity"),
                 F.min("Origin").alias("Origin")))


def topic_dimension(clean: DataFrame) -> DataFrame:
    return clean.groupBy("TopicID").agg(F.min("Topic").alias("Topic"))


def value_type_dimension(clean: DataFrame) -> DataFrame:
    return clean.groupBy("DataValueTypeID").agg(F.min("DataValueType").alias("DataValueType"))


def indicator_dimensions(clean: DataFrame) -> dict[str, DataFrame]:
    """The five dimension tables of the indicator star."""
    return {
        "location": location_dimension(clean),
        "question": question_dimension(clean),
        "topic": topic_dimension(clean),
        "value_type": value_type_dimension(clean),
        "stratification": stratification_dimension(clean),
    }


# The feed's columns that each dimension is made of; topics come with their questions.
FEED_ATTRIBUTES: dict[str, list[str]] = {
    "location": ["LocationAbbr", "LocationDesc", "GeoLocation"],
    "question": ["QuestionID", "Question", "TopicID", "Topic"],
    "value_type": ["DataValueTypeID", "DataValueType"],
    "stratification": ["Stratification1"],
}


def distinct_attributes(feed: DataFrame) -> DataFrame:
    """The distinct attributes of every dimension, found in one pass over the feed.

    A row holds the attributes of its ``dimension`` and NULL in all other columns of the feed.
    """
    columns = [c for group in FEED_ATTRIBUTES.values() for c in group]
    sets = [[F.col(c) for c in group] for group in FEED_ATTRIBUTES.values()]
    found = feed.groupingSets(sets, *columns).agg(*[F.grouping(group[0]).alias(f"_{name}") for name, group in FEED_ATTRIBUTES.items()])
    dimension = F.coalesce(*[F.when(F.col(f"_{name}") == 0, F.lit(name)) for name in FEED_ATTRIBUTES])
    return found.select(dimension.alias("dimension"), *[
        F.col(f.name) if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name) for f in feed.schema.fields])


def dimensions_from_attributes(attributes: DataFrame) -> dict[str, DataFrame]:
    """``indicator_dimensions`` of a feed whose ``distinct_attributes`` these are."""
    clean = derive_columns(attributes, ("dimension",))
    return {name: indicator_dimensions(clean.where(F.col("dimension") == ("question" if name == "topic" else name)))[name]
            for name in ["topic", *FEED_ATTRIBUTES]}


def indicator_fact(clean: DataFrame, start=1) -> DataFrame:
    """The fact: clean rows reduced to keys and measures, numbered by FACT_ORDER."""
    numbered = add_row_number(clean.select(*FACT_VALUES), FACT_ORDER, "LogID", start)
    return numbered.select(*FACT_COLUMNS)


def with_dimension_labels(fact: DataFrame, dims: dict[str, DataFrame],
                          wanted: dict[str, list[str]]) -> DataFrame:
    """Left-join the requested labels of each dimension onto the fact.

    ``wanted`` maps a dimension name to the label columns to bring. Dimensions
    are small relative to the fact; AQE turns these joins into broadcast joins
    when the measured dimension size is under the broadcast threshold, and
    keeps a shuffle join otherwise.
    """
    keys = {"location": "LocationID", "question": "QuestionID", "topic": "TopicID",
            "value_type": "DataValueTypeID", "stratification": "StratificationID"}
    out = fact
    for name, cols in wanted.items():
        key = keys[name]
        out = out.join(dims[name].select(key, *cols), key, "left")
    return out

"""Jobs over the enriched fact: populations, estimated events and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenkit.functions.events import total_events
from burdenkit.operators.cohort import population_detail as _population_detail
from burdenkit.operators.star import FACT_COLUMNS, with_dimension_labels
from burdenkit.operators.update import update_from
from burdenkit.plans.models import CensusCells, IndicatorStar, enriched_fact, fact_with_cohorts
from burdenkit.session import run_folder
from burdenkit.sources.store import publish_version

ENRICHED_COLUMNS = FACT_COLUMNS + ["Population"]


def store_population(spark: SparkSession, fact_path: str, populations: DataFrame,
                     fact_dir: str) -> str:
    """Add Population to a stored fact and fill it by LogID, as a new version.

    ``populations`` has LogID and Population; stored rows that it lacks stay,
    with the population they had. The updated fact is written to a new location
    and only then made current, so the plan never overwrites the path it reads.
    """
    stored = spark.read.parquet(fact_path)
    values = populations.select("LogID", F.col("Population").cast("bigint").alias("Population"))
    updated = update_from(stored, values, "LogID", ["Population"])
    return publish_version(updated, fact_dir)


def attach_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation with the population of its state, period, ages and stratum."""
    star, census = IndicatorStar(spark, data_dir), CensusCells(spark, data_dir)
    path = publish_version(enriched_fact(star, census), f"{run_folder(spark, 'attach_population')}/fact_enriched")
    return spark.read.parquet(path).select(*ENRICHED_COLUMNS)


def events_from(enriched: DataFrame) -> DataFrame:
    """Estimated events per observation from its value and population."""
    key = ["LogID"] if "LogID" in enriched.columns else []
    return enriched.select(
        *key, "QuestionID", "LocationID", "YearStart", "YearEnd", "StratificationID",
        "DataValueTypeID", "DataValueUnit", "DataValue", "Population",
        total_events(F.col("DataValueTypeID"), F.col("DataValueUnit"), F.col("DataValue"),
                     F.col("Population")).alias("TotalEvents"))


def estimated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation's value and population turned into estimated events."""
    star, census = IndicatorStar(spark, data_dir), CensusCells(spark, data_dir)
    return events_from(enriched_fact(star, census))


def yearly_trends(events: DataFrame) -> DataFrame:
    """Per question, value type, stratum and state, the least-squares slope of the yearly mean of TotalEvents."""
    keys = ["QuestionID", "DataValueTypeID", "StratificationID", "LocationID"]
    yearly = (events.where("YearStart = YearEnd AND TotalEvents IS NOT NULL")
              .withColumn("DataValueTypeID", F.upper("DataValueTypeID"))
              .groupBy(*keys, "YearStart").agg(F.avg("TotalEvents").alias("_events")))
    return yearly.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n_years"), F.min("YearStart").alias("first_year"),
        F.max("YearStart").alias("last_year"), F.avg("_events").alias("avg_events"),
        F.round(F.regr_slope("_events", "YearStart"), 4).alias("yearly_change")).where("n_years > 1")


def state_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a burden rises or falls: the yearly trend of estimated events of every question, stratum and state."""
    star, census = IndicatorStar(spark, data_dir), CensusCells(spark, data_dir)
    return yearly_trends(events_from(enriched_fact(star, census, numbered=False)))


def population_cells_behind(spark: SparkSession, data_dir: str, question: str | None = None,
                            state: str | None = None, ids: DataFrame | None = None) -> DataFrame:
    """The population cells behind observations: all of them, or those of some ids, a question or a state."""
    star, census = IndicatorStar(spark, data_dir), CensusCells(spark, data_dir)
    chosen = star.fact if ids is None else star.fact.join(ids.select("LogID"), "LogID", "left_semi")
    if question is not None:
        chosen = chosen.where(F.col("QuestionID") == question)
    if state is not None:
        chosen = chosen.where(F.col("LocationID") == state)
    return _population_detail(fact_with_cohorts(star, chosen), census.cells)


def population_detail(spark: SparkSession, data_dir: str, question: str = "ALC2_2", state: str = "UI",
                      ids: DataFrame | None = None) -> DataFrame:
    """The population cells behind chosen observations, to audit their sums.

    They are those whose LogID is in the table ``ids``, or without one those of a question in a state.
    """
    if ids is not None:
        return population_cells_behind(spark, data_dir, ids=ids)
    return population_cells_behind(spark, data_dir, question, state)


def unmatched_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations that received no population, with their cohort attributes."""
    star, census = IndicatorStar(spark, data_dir), CensusCells(spark, data_dir)
    enriched = enriched_fact(star, census).where(F.col("Population").isNull())
    return fact_with_cohorts(star, enriched).select(
        "LogID", "LocationID", "YearStart", "YearEnd", "AgeStart", "AgeEnd", "Sex",
        "Ethnicity", "Origin")


def denormalize(enriched: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The enriched fact with the labels of all its dimensions."""
    out = with_dimension_labels(enriched, dims, {
        "location": ["LocationDesc", "Latitude", "Longitude"],
        "question": ["Question", "AgeStart", "AgeEnd", "TopicID"],
        "value_type": ["DataValueType"],
        "stratification": ["Sex", "Ethnicity", "Origin"],
    })
    return with_dimension_labels(out, dims, {"topic": ["Topic"]})


def denormalized_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched fact joined to all its dimensions."""
    star, census = IndicatorStar(spark, data_dir), CensusCells(spark, data_dir)
    return denormalize(enriched_fact(star, census), star.labels).select(
        "LogID", "YearStart", "YearEnd", "LocationID", "LocationDesc", "Latitude", "Longitude",
        "QuestionID", "Question", "AgeStart", "AgeEnd", "TopicID", "Topic", "DataValueTypeID",
        "DataValueType", "StratificationID", "Sex", "Ethnicity", "Origin", "DataValueUnit",
        "DataValue", "LowConfidenceLimit", "HighConfidenceLimit", "Population")


def rate_from_counts(spark: SparkSession, data_dir: str, per: float = 100_000.0) -> DataFrame:
    """Observed counts (type NMBR) turned back into rates per ``per`` people."""
    star, census = IndicatorStar(spark, data_dir), CensusCells(spark, data_dir)
    counts = enriched_fact(star, census).where(F.upper("DataValueTypeID") == "NMBR")
    return counts.select("LogID", "DataValue", "Population",
                         (F.try_divide(F.col("DataValue"), F.nullif(F.col("Population"), F.lit(0)))
                          * F.lit(per)).alias("Rate"))

"""Jobs over the indicator feed: cleaning, dimensions and the indicator star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenkit.operators import comparison
from burdenkit.operators.cohort import distinct_cohorts as _distinct_cohorts
from burdenkit.operators.star import FACT_COLUMNS
from burdenkit.plans.models import IndicatorStar, fact_with_cohorts
from burdenkit.session import materialize, run_folder
from burdenkit.sources.store import write_tables

def indicator_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed to validated observations with coordinates, ages and strata."""
    return IndicatorStar(spark, data_dir).clean


def question_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per question with its topic and the age range its text implies."""
    return IndicatorStar(spark, data_dir).dims["question"]


def location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per location code with its name and coordinates."""
    return IndicatorStar(spark, data_dir).dims["location"]


def stratification_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stratification key with its sex, ethnicity and origin."""
    return IndicatorStar(spark, data_dir).dims["stratification"]


def build_indicator_star(star: IndicatorStar, out_dir: str) -> dict[str, str]:
    """Write the fact and its five dimensions under ``out_dir``, replacing old output."""
    tables = {"fact": star.fact, **star.dims}
    return write_tables(tables, out_dir)


def indicator_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indicator job: raw feed to a numbered fact and five stored dimensions."""
    star = IndicatorStar(spark, data_dir)
    paths = build_indicator_star(star, run_folder(spark, "indicator_star"))
    return spark.read.parquet(paths["fact"]).select(*FACT_COLUMNS)


def distinct_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cohorts that observations ask populations for, with their counts."""
    star = IndicatorStar(spark, data_dir)
    return _distinct_cohorts(fact_with_cohorts(star, star.fact_rows))


def latest_year_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean observations of the latest start year (the true maximum)."""
    clean = materialize(IndicatorStar(spark, data_dir).clean, "clean_feed")
    latest = clean.agg(F.max("YearStart").alias("_latest"))
    return (clean.join(latest, clean.YearStart == latest._latest, "left_semi")
            .select("YearStart", "YearEnd", "LocationID", "LocationDesc", "Topic", "QuestionID",
                    "DataValue", "Latitude", "Longitude", "StratificationID"))


def distinct_unit_type_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (unit, type id) pairs as written, with the type labels seen and counts."""
    clean = IndicatorStar(spark, data_dir).clean
    return (clean.groupBy("DataValueUnit", "DataValueTypeID")
            .agg(F.array_join(F.array_sort(F.collect_set("DataValueType")), " | ").alias("types_seen"),
                 F.count(F.lit(1)).alias("n_rows")))


def state_rank_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state's rank on every indicator, with the range that its confidence limits allow."""
    return comparison.state_rank_ranges(IndicatorStar(spark, data_dir).clean)


def group_disparities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap between the sexes and between ethnic groups on every indicator, by state and period."""
    return comparison.group_disparities(IndicatorStar(spark, data_dir).clean)

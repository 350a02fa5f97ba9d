"""Appending to and merging into a stored indicator star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenkit.operators.cohort import attach_population
from burdenkit.operators.grids import grids_of_cells
from burdenkit.operators.maintenance import merge_by_key, new_members, next_id, number_new_rows, rows_to_append
from burdenkit.operators.star import FACT_COLUMNS, FACT_VALUES, indicator_dimensions
from burdenkit.plans.enrich import store_population
from burdenkit.session import materialize, shared_root
from burdenkit.sources.store import current_version, publish_version, read_periods, replace_periods

DIMENSION_KEYS = {"location": "LocationID", "question": "QuestionID", "topic": "TopicID",
                  "value_type": "DataValueTypeID", "stratification": "StratificationID"}


def current_fact(spark: SparkSession, star_dir: str) -> str:
    """Where the star's fact stands now: its latest merged version, or the fact as first built."""
    return current_version(spark, f"{star_dir}/fact_versions") or f"{star_dir}/fact"


def append_dimension_members(spark: SparkSession, star_dir: str, clean: DataFrame) -> None:
    """Append dimension rows for keys the stored dimensions do not have yet."""
    for name, df in indicator_dimensions(clean).items():
        path = f"{star_dir}/{name}"
        added = materialize(new_members(spark.read.parquet(path), df, DIMENSION_KEYS[name]), "new_members")
        added.write.mode("append").parquet(path)


def append_observations(spark: SparkSession, star_dir: str, clean: DataFrame) -> DataFrame:
    """Append clean rows the stored fact lacks; stored rows keep their LogIDs.

    The new rows are materialised before they are appended, so the append
    never reads the files it is adding to.
    """
    shared_root(spark)
    fact_path = current_fact(spark, star_dir)
    fact = spark.read.parquet(fact_path)
    added = materialize(number_new_rows(rows_to_append(fact, clean), next_id(fact)), "appended_rows")
    added.write.mode("append").parquet(fact_path)
    append_dimension_members(spark, star_dir, clean)
    return spark.read.parquet(fact_path).select(*FACT_COLUMNS)


def upsert_observations(spark: SparkSession, star_dir: str, batch_clean: DataFrame) -> DataFrame:
    """Merge a revised batch by natural key into the stored fact, as a new version."""
    shared_root(spark)
    fact = spark.read.parquet(current_fact(spark, star_dir))
    merged = merge_by_key(fact, batch_clean.select(*FACT_VALUES))
    path = publish_version(merged, f"{star_dir}/fact_versions")
    append_dimension_members(spark, star_dir, batch_clean)
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def revise_population(spark: SparkSession, population_dir: str, fact_dir: str, questions: DataFrame, strata: DataFrame,
                      revised: DataFrame, years: list[int]) -> DataFrame:
    """Replace ``years`` of the stored population fact by the cells ``revised``, and update the observations they touch.

    ``population_dir`` is a table of periods, ``fact_dir`` the versions of an indicator fact with populations. Only
    observations whose period meets the years are looked at again, and the fact is rewritten only if one of them changed.
    A run that was cut short can be repeated, and a second run changes nothing. Returns LogID, PopulationBefore and
    PopulationAfter of every observation that changed.
    """
    replace_periods(revised, population_dir, years)
    path = current_version(spark, fact_dir)
    stored = spark.read.parquet(path)
    touched = stored.where((F.col("YearStart") <= max(years)) & (F.col("YearEnd") >= min(years)))
    again = attach_population(touched.withColumnRenamed("Population", "PopulationBefore"), questions, strata,
                              grids_of_cells(read_periods(spark, population_dir)))
    changed = materialize(again.where(~F.col("Population").eqNullSafe(F.col("PopulationBefore")))
                          .select("LogID", "PopulationBefore", F.col("Population").alias("PopulationAfter")), "changed_populations")
    if not changed.isEmpty():
        store_population(spark, path, changed.select("LogID", F.col("PopulationAfter").alias("Population")), fact_dir)
    return changed

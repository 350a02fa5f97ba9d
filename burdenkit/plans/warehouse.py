"""The warehouse: catalog tables over the stored stars, and the weekly refresh.

Tables are external catalog tables over the stored Parquet datasets, so
loading never copies data. Replacing a table means pointing it at a newly
written location; nothing is overwritten while it is being read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenkit.functions.codebooks import RATE_UNIT_SYNONYMS
from burdenkit.operators.clean import canonical_unit
from burdenkit.operators.cohort import attach_population
from burdenkit.operators.grids import grids_of_cells
from burdenkit.plans.enrich import ENRICHED_COLUMNS
from burdenkit.plans.indicator import build_indicator_star
from burdenkit.plans.models import CensusCells, IndicatorStar
from burdenkit.plans.population import build_population_star
from burdenkit.session import run_folder, shared_root
from burdenkit.sources.store import publish_version
from burdenkit.sources.tables import input_fingerprint, read_feed

# Catalog table names and the stored dataset each one is loaded from.
WAREHOUSE_TABLES: list[tuple[str, str]] = [
    ("Indicator", "fact"), ("IndicatorLocation", "location"), ("Question", "question"),
    ("Topic", "topic"), ("DataValueType", "value_type"), ("IndicatorStratification", "stratification"),
    ("Population", "population"), ("PopulationState", "population_state"),
    ("PopulationStratification", "population_stratification"),
]
REFRESH_INPUTS = ["indicator_feed", "census_2000s", "census_2010s", "census_2020s", "places"]


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(spark: SparkSession, name: str, path: str, partitioned: bool = False) -> None:
    """Create or replace an external Parquet table over ``path``.

    A table of the same columns is pointed at the new path, so that readers never find it missing. One with
    partitions is dropped first, since the catalog keeps a path for each of them.
    """
    if not partitioned and spark.catalog.tableExists(name) and spark.table(name).schema == spark.read.parquet(path).schema:
        return switch_location(spark, name, path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION {_sql_string(path)}")
    if partitioned:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def switch_location(spark: SparkSession, name: str, path: str) -> None:
    """Point an existing table at a new location and drop cached metadata."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_sql_string(path)}")
    spark.sql(f"REFRESH TABLE {name}")


def ensure_database(spark: SparkSession, database: str) -> None:
    location = f"{shared_root(spark)}/burdenkit/warehouse/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_sql_string(location)}")


def load_warehouse(spark: SparkSession, database: str, paths: dict[str, str], out_dir: str) -> DataFrame:
    """Create or replace the nine star tables and the merged Stratification table.

    Returns one row per table with its row count.
    """
    ensure_database(spark, database)
    for table, key in WAREHOUSE_TABLES:
        register_table(spark, f"{database}.{table}", paths[key], partitioned=(key == "population"))
    cols = ["StratificationID", "Sex", "Ethnicity", "Origin"]
    merged = spark.table(f"{database}.IndicatorStratification").select(*cols).unionByName(
        spark.table(f"{database}.PopulationStratification").select(*cols)).distinct()
    strat_path = f"{out_dir}/stratification_merged"
    merged.write.mode("overwrite").parquet(strat_path)
    register_table(spark, f"{database}.Stratification", strat_path)
    names = [t for t, _ in WAREHOUSE_TABLES] + ["Stratification"]
    return reduce(DataFrame.unionByName, [
        spark.table(f"{database}.{t}").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(t).alias("table_name"), "row_count") for t in names])


def warehouse_load(spark: SparkSession, data_dir: str, database: str = "burden") -> DataFrame:
    """Build both stars, load them as catalog tables and report row counts."""
    out = run_folder(spark, "warehouse_load")
    paths = {**build_indicator_star(IndicatorStar(spark, data_dir), f"{out}/indicator"),
             **build_population_star(CensusCells(spark, data_dir), f"{out}/population")}
    return load_warehouse(spark, database, paths, out)


def _completed(spark: SparkSession, log_path: str, refresh_id: str) -> dict[str, str]:
    try:
        rows = spark.read.parquet(log_path).where(F.col("refresh_id") == refresh_id).collect()
    except AnalysisException:
        return {}
    return {r["stage"]: r["output"] for r in rows}


def _mark(spark: SparkSession, log_path: str, refresh_id: str, stage: str, output: str) -> None:
    spark.createDataFrame([(refresh_id, stage, output)], "refresh_id string, stage string, output string") \
        .coalesce(1).write.mode("append").parquet(log_path)


def run_refresh(spark: SparkSession, data_dir: str, root: str, database: str = "burden",
                refresh_id: str | None = None) -> DataFrame:
    """Both stars, the warehouse load and the population update, resumable.

    Each stage writes to its own folder for this refresh and is recorded in a
    progress log only after its output is committed. A restarted refresh
    skips recorded stages and redoes the rest; every write replaces its
    target, so a stage cut short leaves nothing that is counted twice.
    """
    refresh_id = refresh_id or input_fingerprint(spark, data_dir, REFRESH_INPUTS)
    base, log = f"{root}/{refresh_id}", f"{root}/_progress"
    done = _completed(spark, log, refresh_id)
    if "indicator_star" not in done:
        build_indicator_star(IndicatorStar(spark, data_dir), f"{base}/indicator")
        _mark(spark, log, refresh_id, "indicator_star", f"{base}/indicator")
    if "population_star" not in done:
        build_population_star(CensusCells(spark, data_dir), f"{base}/population")
        _mark(spark, log, refresh_id, "population_star", f"{base}/population")
    ind, pop = f"{base}/indicator", f"{base}/population"
    paths = {key: f"{ind}/{key}" for key in ("fact", "location", "question", "topic", "value_type",
                                             "stratification")}
    paths.update({"population": f"{pop}/population", "population_state": f"{pop}/population_state",
                  "population_stratification": f"{pop}/population_stratification"})
    enriched_path = done.get("population_update")
    if enriched_path is None:
        fact = spark.read.parquet(paths["fact"])
        enriched = attach_population(fact, spark.read.parquet(paths["question"]),
                                     spark.read.parquet(paths["stratification"]),
                                     grids_of_cells(spark.read.parquet(paths["population"])))
        enriched_path = publish_version(enriched, f"{base}/fact_enriched")
        _mark(spark, log, refresh_id, "population_update", enriched_path)
    # readers see the new tables only now that all of them are complete
    load_warehouse(spark, database, {**paths, "fact": enriched_path}, base).collect()
    return spark.table(f"{database}.Indicator").select(*ENRICHED_COLUMNS)


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled end-to-end refresh; returns the enriched fact."""
    return run_refresh(spark, data_dir, f"{shared_root(spark)}/burdenkit/refresh")


def correct_units(spark: SparkSession, table: str, out_dir: str,
                  synonyms: dict[str, str] = RATE_UNIT_SYNONYMS) -> DataFrame:
    """Rewrite a stored feed table with canonical units and switch the table to it.

    Only ``DataValueUnit`` changes; the corrected rows are written to a new
    location first, so the table being read is never overwritten.
    """
    current = spark.table(table)
    corrected = current.select(*[canonical_unit(F.col(c), synonyms).alias(c) if c == "DataValueUnit"
                                 else F.col(c) for c in current.columns])
    corrected.write.mode("overwrite").parquet(out_dir)
    switch_location(spark, table, out_dir)
    return spark.table(table)


def correct_units_in_place(spark: SparkSession, data_dir: str, database: str = "burden") -> DataFrame:
    """Canonical per-100,000 units in the stored feed table, via a new location."""
    ensure_database(spark, database)
    out = run_folder(spark, "correct_units")
    name = f"{database}.indicator_feed_stored"
    raw_copy = f"{out}/feed"
    read_feed(spark, data_dir).write.mode("overwrite").parquet(raw_copy)
    register_table(spark, name, raw_copy)
    return correct_units(spark, name, f"{out}/feed_corrected")

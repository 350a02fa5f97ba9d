"""Profiling and data-quality jobs over the raw inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burdenkit.functions.codebooks import CENSUS_YEAR_COLUMNS
from burdenkit.operators import density, profile, rates
from burdenkit.plans.models import CensusCells, IndicatorStar
from burdenkit.session import materialize, run_folder
from burdenkit.sources.store import write_tables
from burdenkit.sources.tables import read_feed, read_table

BANK = "bank_customers"
INVENTORY_TABLES = ["indicator_feed", "census_2000s", "census_2010s", "census_2020s", "places",
                    "state_totals", "sheet_cells", "source_pages", "feed_archives", "bank_customers",
                    "payments", "diagnoses"]
CATEGORICAL_FEED_COLUMNS = ["Topic", "DataValueUnit", "DataValueTypeID", "Stratification1",
                            "LocationAbbr", "DataSource"]


def bank_features(df: DataFrame) -> list[str]:
    """The numeric (double) feature columns of the bank table, in table order."""
    return profile.columns_of_type(df, T.DoubleType)


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, NULLs, distinct values and top ten values of every feed column."""
    return profile.column_summary(read_feed(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent values of each categorical feed column."""
    return profile.value_counts(read_feed(spark, data_dir), CATEGORICAL_FEED_COLUMNS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values of every feed column in one pass."""
    return profile.approx_distinct_counts(read_feed(spark, data_dir))


def cleaning_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values per column before and after cleaning."""
    star = IndicatorStar(spark, data_dir)
    return profile.null_and_distinct_profile(star.feed, "raw").unionByName(
        profile.null_and_distinct_profile(materialize(star.clean, "clean_feed"), "clean"))


def sample_rows(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 0) -> DataFrame:
    """A repeatable sample of exactly min(n, rows) feed rows."""
    return profile.sample_rows(read_feed(spark, data_dir), n, seed)


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and typed column list of every input table."""
    return profile.table_inventory({t: read_table(spark, data_dir, t) for t in INVENTORY_TABLES})


def validate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and repeated values of the bank, gazetteer and payment keys."""
    checks = [("bank_customers", "c_id"), ("places", "place_code"), ("payments", "transaction_id")]
    return reduce(DataFrame.unionByName,
                  [profile.validate_key(read_table(spark, data_dir, t), k, t) for t, k in checks])


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of each bank feature."""
    bank = read_table(spark, data_dir, BANK)
    return profile.describe_numeric(bank, bank_features(bank))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles, IQR and fences of each bank feature."""
    bank = read_table(spark, data_dir, BANK)
    return profile.box_stats(bank, bank_features(bank))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank feature values on or beyond their fences."""
    bank = read_table(spark, data_dir, BANK)
    return profile.iqr_outliers(bank, bank_features(bank), "c_id")


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each bank feature in one pass."""
    bank = read_table(spark, data_dir, BANK)
    return profile.approx_quantiles(bank, bank_features(bank), {"q1": 0.25, "median": 0.5, "q3": 0.75})


def histogram(spark: SparkSession, data_dir: str, column: str = "c_age", bins: int = 10) -> DataFrame:
    """Histogram of one bank feature."""
    return profile.histogram(read_table(spark, data_dir, BANK), column, bins)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids on several rows and how many of those rows are exact copies.

    The total of exact duplicate rows and the keys per multiplicity are written
    beside the result.
    """
    reports = profile.duplicate_report(read_table(spark, data_dir, BANK), "c_id")
    write_tables({"exact_duplicates": reports["exact_duplicates"], "multiplicity": reports["multiplicity"]},
                 run_folder(spark, "duplicate_report"))
    return reports["keys"]


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bank column, rows where it alone is NULL and rows NULL with others."""
    bank = read_table(spark, data_dir, BANK)
    cols = [c for c in bank.columns if c not in ("c_id", "c_seg_encoded")]
    return profile.null_patterns(bank, cols)


def compare_columns(spark: SparkSession, data_dir: str, a: str = "cc_txn_amt_avg_mth",
                    b: str = "cc_txn_amt_max_mth") -> DataFrame:
    """Rows where the monthly average exceeds the monthly maximum, and their difference."""
    return profile.compare_columns(read_table(spark, data_dir, BANK), a, b)


def diagnosis_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients, mean age and summed age per state, diagnosis year and disease."""
    return read_table(spark, data_dir, "diagnoses").groupBy("state", "year_diagnosed", "disease").agg(
        F.count(F.lit(1)).alias("n_patients"), F.avg("age").alias("mean_age"),
        F.sum("age").cast("bigint").alias("sum_age"))


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The density curve of every bank feature and code with more than ten distinct values."""
    bank = read_table(spark, data_dir, BANK)
    codes = [c for c in bank.columns if c not in ("c_id", "c_seg_encoded") and c not in bank_features(bank)]
    return density.density_curves(bank, [*bank_features(bank), *codes])


def age_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crude and age-adjusted diagnosis rates per 100,000 people by state, year and disease."""
    people = materialize(rates.people_by_age(CensusCells(spark, data_dir).releases, CENSUS_YEAR_COLUMNS), "people_by_age")
    return rates.age_adjusted_rates(read_table(spark, data_dir, "diagnoses"), people)

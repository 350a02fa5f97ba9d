"""Jobs over dated payment series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from burdenkit.operators import series
from burdenkit.sources.tables import read_table

ORDER = ["transaction_date", "transaction_id"]


def moving_average_7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row moving average of each user's payments in date order."""
    return series.moving_average(read_table(spark, data_dir, "payments"), "user_id", ORDER, "amount", 7)


def moving_median_7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row moving median of each user's payments in date order."""
    return series.moving_median(read_table(spark, data_dir, "payments"), "user_id", ORDER, "amount", 7)


def distribution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, p90, mode, kurtosis and entropy of each user's payment amounts."""
    return series.distribution_stats(read_table(spark, data_dir, "payments"), "user_id", "amount")

"""All datasets of the dashboard, computed from one set of sums and published together."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from burdenkit.plans import reports
from burdenkit.session import shared_root
from burdenkit.sources.store import announce_version, latest_version, new_version, write_csv

FAMILIES = ("population", "other")
DATASETS = {
    "topic_burden": reports.topic_means,
    "question_state_burden": reports.question_state_means,
    "ranked_state_report": reports.ranked_states,
    "burden_breakdown": reports.breakdown_means,
    "yearly_trend_extreme_states": reports.trends_of_extremes,
    "stratum_share_sex": lambda events, family: reports.shares_of_means(events, family, "Sex"),
    "stratum_share_ethnicity": lambda events, family: reports.shares_of_means(events, family, "Ethnicity"),
}


def publish_dashboard(spark: SparkSession, data_dir: str, base: str) -> DataFrame:
    """Export every dataset for both value families as CSV under ``base``, and then make all of them current at once.

    Populations are attached and events added up once for all datasets. Readers that start from ``published_datasets``
    never meet a mix of two runs. Returns one row per family and dataset with its number of rows and the sum of AvgEvents.
    """
    events, folder = reports.StoredSums(spark, data_dir, FAMILIES), new_version(base)

    def export(job: tuple[str, str]) -> tuple:
        family, name = job
        seen = Observation()  # counts the rows while they are written
        write_csv(DATASETS[name](events, family).observe(
            seen, F.count(F.lit(1)).alias("rows"), F.sum("AvgEvents").alias("events")), f"{folder}/{family}/{name}")
        return family, name, seen.get["rows"], seen.get["events"]

    for name in ("question", "topic", "location", "stratification"):
        events.dims[name]  # stored once, before the exports run side by side
    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(export, product(FAMILIES, DATASETS)))
    announce_version(spark, base, folder)
    return spark.createDataFrame(rows, "family string, dataset string, row_count bigint, events_sum double")


def published_datasets(spark: SparkSession, base: str) -> dict[tuple[str, str], str]:
    """Where the current datasets lie, by family and name."""
    folder = latest_version(spark, base)["path"]
    return {(family, name): f"{folder}/{family}/{name}" for family, name in product(FAMILIES, DATASETS)}


def dashboard_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all datasets in the shared folder, in place of those of the last run."""
    return publish_dashboard(spark, data_dir, f"{shared_root(spark)}/burdenkit/dashboard")

"""The streaming clean and the resumable refresh survive stops and restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from burdenkit.operators.clean import clean_indicators
from burdenkit.plans import warehouse
from burdenkit.plans.enrich import ENRICHED_COLUMNS
from burdenkit.plans.indicator import build_indicator_star
from burdenkit.plans.models import IndicatorStar
from burdenkit.sources.tables import read_feed
from burdenkit.streaming.incremental import run_until_caught_up


def test_stream_restart_equals_batch_clean(spark, data_root, tmp_path):
    feed = read_feed(spark, f"{data_root}/odd")
    # Repeated rows are spread over different batches on purpose.
    batched = feed.withColumn("_b", F.pmod(F.monotonically_increasing_id(), F.lit(5)))
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for b in range(3):
        batched.where(F.col("_b") == b).drop("_b").write.parquet(f"{landing}/batch={b}")
    run_until_caught_up(spark, f"{landing}/*", out, ckpt, max_files_per_trigger=1)
    first = spark.read.parquet(out).count()
    for b in range(3, 5):
        batched.where(F.col("_b") == b).drop("_b").write.parquet(f"{landing}/batch={b}")
    run_until_caught_up(spark, f"{landing}/*", out, ckpt, max_files_per_trigger=1)
    run_until_caught_up(spark, f"{landing}/*", out, ckpt)
    got = spark.read.parquet(out)
    expected = clean_indicators(feed).select(*got.columns)
    assert 0 < first < got.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_small_files_share_a_micro_batch(spark, data_root, tmp_path):
    feed = read_feed(spark, f"{data_root}/odd")
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), tmp_path / "ckpt"
    feed.repartition(12).write.parquet(f"{landing}/batch=0")
    run_until_caught_up(spark, f"{landing}/*", out, str(ckpt), max_bytes_per_trigger=2**28)
    assert [p.name for p in (ckpt / "offsets").iterdir() if p.name.isdigit()] == ["0"]
    got = spark.read.parquet(out)
    expected = clean_indicators(feed).select(*got.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_refresh_resumes_after_a_stop(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    full = warehouse.run_refresh(spark, d, str(tmp_path / "a"), database="refresh_a", refresh_id="r1")
    expected = full.select(*ENRICHED_COLUMNS).collect()
    root = str(tmp_path / "b")
    # A refresh that stopped after its first stage: only that stage is recorded.
    build_indicator_star(IndicatorStar(spark, d), f"{root}/r1/indicator")
    warehouse._mark(spark, f"{root}/_progress", "r1", "indicator_star", f"{root}/r1/indicator")
    resumed = warehouse.run_refresh(spark, d, root, database="refresh_b", refresh_id="r1")
    assert sorted(resumed.collect()) == sorted(expected)
    again = warehouse.run_refresh(spark, d, root, database="refresh_b", refresh_id="r1")
    assert sorted(again.collect()) == sorted(expected)
    counts = {r["table_name"]: r["row_count"] for r in
              warehouse.load_warehouse(spark, "refresh_b", {
                  **{k: f"{root}/r1/indicator/{k}" for k in ("fact", "location", "question", "topic",
                                                             "value_type", "stratification")},
                  "population": f"{root}/r1/population/population",
                  "population_state": f"{root}/r1/population/population_state",
                  "population_stratification": f"{root}/r1/population/population_stratification"},
                  str(tmp_path / "c")).collect()}
    assert counts["Indicator"] == len(expected)

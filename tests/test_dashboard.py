"""Datasets that are published together equal the single reports, also when they are published again."""

from __future__ import annotations

import math

from burdenkit.plans import dashboard, reports


def test_published_datasets_equal_the_reports(spark, odd, tmp_path):
    base = str(tmp_path / "dashboard")
    first = {tuple(r)[:2]: tuple(r)[2:] for r in dashboard.publish_dashboard(spark, odd, base).collect()}
    old = dashboard.published_datasets(spark, base)
    assert set(first) == set(old) and len(first) == 14
    single = {("population", "topic_burden"): reports.topic_burden(spark, odd), ("other", "ranked_state_report"): reports.ranked_rate_report(spark, odd),
              ("population", "stratum_share_ethnicity"): reports.ethnicity_share(spark, odd), ("other", "burden_breakdown"): reports.burden_breakdown(spark, odd, "other")}
    for key, report in single.items():
        rows = report.collect()
        events = [r["AvgEvents"] for r in rows if r["AvgEvents"] is not None]
        assert first[key][0] == len(rows) and math.isclose(first[key][1], math.fsum(events), rel_tol=1e-9)
        stored = spark.read.option("header", True).csv(old[key])
        assert stored.columns == report.columns and stored.count() == len(rows)
    assert dashboard.published_datasets(spark, base) == old

"""Laws and brute-force checks of the jobs on the small test tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from burdenkit.plans import features, indicator, population, profiling
from burdenkit.plans.models import IndicatorStar
from burdenkit.sources.tables import read_feed, read_table
from tests.conftest import assert_same_rows

SMALL = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", SMALL)
def test_fact_numbering_and_restore(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    star = IndicatorStar(spark, d)
    fact = indicator.indicator_star_build(spark, d).toPandas()
    assert sorted(fact["LogID"]) == list(range(1, len(fact) + 1))
    again = indicator.indicator_star_build(spark, d).toPandas()
    assert_same_rows(fact, again)
    clean = star.clean
    restored = (spark.createDataFrame(fact)
                .join(star.dims["location"].select("LocationID", "LocationDesc"), "LocationID", "left")
                .join(star.dims["question"].select("QuestionID", "TopicID", "Question", "AgeStart", "AgeEnd"),
                      "QuestionID", "left")
                .join(star.dims["stratification"], "StratificationID", "left"))
    cols = ["YearStart", "YearEnd", "LocationID", "LocationDesc", "QuestionID", "TopicID", "Question",
            "DataValueTypeID", "DataValueUnit", "DataValue", "AgeStart", "AgeEnd", "Sex", "Ethnicity",
            "Origin", "StratificationID"]
    assert_same_rows(restored.select(*cols).toPandas(), clean.select(*cols).toPandas())


@pytest.mark.parametrize("folder", SMALL)
def test_stratified_split_sizes(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    out = features.stratified_split(spark, d).toPandas()
    bank = read_table(spark, d, "bank_customers").toPandas()
    assert len(out) == len(bank)
    for label, group in out.groupby("c_seg_encoded"):
        assert (group["split"] == "test").sum() == math.floor(0.2 * len(group) + 0.5)
    again = features.stratified_split(spark, d).toPandas()
    key = ["c_id", "split"]
    assert sorted(map(tuple, out[key].astype(str).values)) == sorted(map(tuple, again[key].astype(str).values))


def test_standard_scale_train_moments(spark, data_root):
    out = features.standard_scale(spark, f"{data_root}/sf0.01").toPandas()
    train = out[out["split"] == "train"]
    for c in ["c_age", "casa_bal_avg_mth", "cc_lmt"]:
        vals = train[c].dropna()
        assert abs(vals.mean()) < 1e-9
        assert abs(vals.std(ddof=0) - 1) < 1e-9


@pytest.mark.parametrize("folder", SMALL)
def test_sample_rows_exact_and_repeatable(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    feed = read_feed(spark, d)
    n = feed.count()
    a = profiling.sample_rows(spark, d, n=50, seed=0)
    b = profiling.sample_rows(spark, d, n=50, seed=0)
    assert a.count() == min(50, n)
    assert a.exceptAll(b).count() == 0
    assert a.exceptAll(feed).count() == 0


def test_approx_distinct_within_tolerance(spark, data_root):
    d = f"{data_root}/sf0.01"
    approx = {r["column_name"]: r["approx_distinct"] for r in profiling.approx_distinct_counts(spark, d).collect()}
    feed = read_feed(spark, d).toPandas()
    for c in feed.columns:
        exact = feed[c].dropna().astype(str).nunique()
        tol = 1 if exact < 20 else 0.05 * exact
        assert abs(approx[c] - exact) <= tol, (c, approx[c], exact)


def test_describe_matches_numpy(spark, data_root):
    d = f"{data_root}/odd"
    got = profiling.describe_numeric(spark, d).toPandas().set_index("column_name")
    bank = read_table(spark, d, "bank_customers").toPandas()
    for c in got.index:
        v = bank[c].dropna().to_numpy(dtype=float)
        assert got.loc[c, "n"] == len(v)
        if len(v):
            assert math.isclose(got.loc[c, "p25"], np.percentile(v, 25), rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(got.loc[c, "p75"], np.percentile(v, 75), rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(got.loc[c, "mean"], v.mean(), rel_tol=1e-9)


def test_correlation_matches_pairwise_numpy(spark, data_root):
    d = f"{data_root}/odd"
    got = features.correlation_matrix(spark, d).toPandas()
    bank = read_table(spark, d, "bank_customers").toPandas()
    assert len(got) == 210
    for r in got.itertuples():
        both = bank[[r.col_a, r.col_b]].dropna()
        assert r.n == len(both)
        a, b = both[r.col_a].to_numpy(float), both[r.col_b].to_numpy(float)
        if len(both) < 2 or a.std() == 0 or b.std() == 0:
            assert r.corr is None or math.isnan(r.corr)
        else:
            assert math.isclose(r.corr, np.corrcoef(a, b)[0, 1], rel_tol=1e-7, abs_tol=1e-9)


def test_distribution_stats_brute_force(spark, data_root):
    from burdenkit.plans import payments
    d = f"{data_root}/odd"
    got = payments.distribution_stats(spark, d).toPandas().set_index("user_id")
    pay = read_table(spark, d, "payments").toPandas()
    for user, g in pay.groupby("user_id"):
        x = g["amount"].astype(float).to_numpy()
        row = got.loc[user]
        assert row["n"] == len(x)
        assert math.isclose(row["median"], np.percentile(x, 50), abs_tol=1e-9)
        assert math.isclose(row["p90"], np.percentile(x, 90), abs_tol=1e-9)
        counts = pd.Series(x).value_counts()
        assert row["mode"] == min(counts[counts == counts.max()].index)
        p = counts.to_numpy() / len(x)
        assert math.isclose(row["entropy"], float(-(p * np.log2(p)).sum()), abs_tol=1e-9)


def test_imputation_laws(spark, data_root):
    d = f"{data_root}/sf0.001"
    out = features.iterative_impute(spark, d).toPandas()
    before = features.fill_missing_features(spark, d).toPandas()
    doubles = [c for c, t in read_table(spark, d, "bank_customers").dtypes if t == "double"]
    assert len(out) == len(before)
    assert out[doubles].notna().all().all()
    other = [c for c in before.columns if c not in doubles]
    assert sorted(map(tuple, out[other].astype(str).values)) == sorted(map(tuple, before[other].astype(str).values))
    merged_known = before[doubles].notna().sum().sum()
    assert merged_known > 0


def test_census_subtotals_clean_and_detected(spark, data_root):
    d = f"{data_root}/sf0.001"
    assert population.census_subtotal_check(spark, d).count() == 0
    release = read_table(spark, d, "census_2020s")
    broken = release.withColumn("POPESTIMATE2021", F.when(
        (F.col("SEX") == 0) & (F.col("ORIGIN") == 1) & (F.col("RACE") == 2) & (F.col("AGE") == 40),
        F.col("POPESTIMATE2021") + 7).otherwise(F.col("POPESTIMATE2021")))
    bad = population.subtotal_violations(broken, "census_2020s").collect()
    assert {r["column_name"] for r in bad} == {"POPESTIMATE2021"}
    diffs = {(r["SEX"], r["ORIGIN"]): r["actual"] - r["expected"] for r in bad}
    assert diffs == {(0, 1): 7, (0, 0): -7}


@pytest.mark.parametrize("folder", SMALL)
def test_detail_sums_equal_attached_population(spark, data_root, folder):
    from burdenkit.plans import enrich

    d = f"{data_root}/{folder}"
    detail = enrich.population_cells_behind(spark, d).groupBy("LogID").agg(F.sum("Population").alias("s"))
    attached = enrich.attach_population(spark, d).select("LogID", "Population")
    joined = attached.join(detail, "LogID", "full")
    bad = joined.where(~F.col("s").eqNullSafe(F.col("Population")))
    assert bad.count() == 0

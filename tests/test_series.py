"""Percentiles and moving windows on small tables worked out by hand or by numpy."""

from __future__ import annotations

import numpy as np
import pytest

from burdenkit.operators import series
from burdenkit.operators.quantiles import exact_percentiles

PROBS = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p100": 1.0}


def test_percentiles_with_one_value_in_most_rows(spark):
    values = [5.0] * 700 + [float(v) for v in range(300)]
    rows = [("a", v) for v in values] + [("b", 1.0), ("b", 2.0), ("c", None), (None, 4.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(8)
    got = {r["g"]: [r[p] for p in PROBS] for r in exact_percentiles(df, ["g"], "v", PROBS).collect()}
    assert got.keys() == {"a", "b", None}
    assert got["a"] == pytest.approx(np.quantile(values, list(PROBS.values())))
    assert got["b"] == pytest.approx([1.1, 1.5, 1.9, 2.0])
    assert got[None] == [4.0] * 4


@pytest.mark.parametrize("block", [7, 100_000])
def test_moving_windows(spark, monkeypatch, block):
    monkeypatch.setattr(series, "BLOCK_ROWS", block)
    amounts = [5, 7.5, 12, 9, 11.2, 8, 1, 30]
    rows = [("u", i, float(a)) for i, a in enumerate(amounts)] + [("t", 9, 2.0), ("t", 9, 2.0), ("v", 1, 3.0), ("v", 2, None)]
    df = spark.createDataFrame(rows, "u string, d int, a double").repartition(4)
    means = series.moving_average(df, "u", ["d"], "a", 7).orderBy("u", "d").collect()
    assert [r["moving_avg"] for r in means] == pytest.approx(
        [2, 2, 5, 6.25, 8.1667, 8.375, 8.94, 8.7833, 7.6714, 11.2429, 3, 3], abs=1e-4)
    medians = series.moving_median(df, "u", ["d"], "a", 7).orderBy("u", "d").collect()
    assert [r["moving_median"] for r in medians] == pytest.approx([2, 2, 5, 6.25, 7.5, 8.25, 9, 8.5, 8, 9, 3, 3])

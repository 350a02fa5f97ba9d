"""Density curves against the exact kernel estimate, and adjusted rates against cases worked out by hand."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from burdenkit.operators.density import density_curves
from burdenkit.operators.rates import age_adjusted_rates
from burdenkit.plans import profiling


def exact_curve(values: list[float], points: int = 200) -> np.ndarray:
    v = np.array(values)
    width = v.std(ddof=1) * len(v) ** -0.2
    x = np.linspace(v.min(), v.max(), points)
    return np.array([np.exp(-((at - v) / width) ** 2 / 2).mean() for at in x]) / (width * math.sqrt(2 * math.pi))


def assert_close(rows: list, values: list[float]) -> None:
    exact = exact_curve(values)
    rows = sorted(rows, key=lambda r: r["point"])
    assert [r["point"] for r in rows] == list(range(1, 201))
    assert rows[0]["x"] == min(values) and rows[-1]["x"] == max(values)
    density = np.array([r["density"] for r in rows])
    assert (density >= 0).all() and np.abs(density - exact).max() <= 0.01 * exact.max()


def test_curves_of_made_up_columns(spark):
    rng = random.Random(2)
    n = 1500
    columns = {"smooth": [rng.gauss(50, 9) for _ in range(n)], "outlier": [rng.gauss(0, 1) for _ in range(n - 2)] + [1e9, -3e7],
               "near_copies": [1 + i * 1e-9 for i in range(11)] * 100 + [5.0] * (n - 1100), "heavy": [math.tan(rng.uniform(-1.57, 1.57)) for _ in range(n)],
               "few": [float(i % 10) for i in range(n)], "same": [3.0] * n, "empty": [None] * n}
    odd = [None, math.nan, math.inf, -math.inf]
    rows = list(zip(*columns.values())) + [(v,) * len(columns) for v in odd]
    got = density_curves(spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)), list(columns)).collect()
    assert {r["column_name"] for r in got} == {"smooth", "outlier", "near_copies", "heavy"}
    for name in ("smooth", "outlier", "near_copies", "heavy"):
        assert_close([r for r in got if r["column_name"] == name], columns[name])


def test_curves_of_the_bank_table(spark, odd):
    bank = spark.read.parquet(f"{odd}/bank_customers.parquet")
    got = profiling.density_curves(spark, odd).collect()
    for name in bank.columns:
        values = [float(r[0]) for r in bank.select(name).collect() if r[0] is not None and math.isfinite(r[0])]
        rows = [r for r in got if r["column_name"] == name]
        if name in ("c_id", "c_seg_encoded") or len(set(values)) <= 10:
            assert not rows
        else:
            assert_close(rows, values)


def test_adjusted_rates_by_hand(spark):
    # Made-up places: in Young most people are under 40, in Old most are older; Gap has nobody aged 7.
    rows = [(place, year, age, (300 if age < 40 else 100) if place == "young" else (100 if age < 40 else 300) if place == "old" else 50)
            for place in ("young", "old", "gap") for year in (2000, 2001) for age in range(86) if (place, age) != ("gap", 7)]
    people = spark.createDataFrame(rows, "state string, year int, age int, people bigint")
    patients = spark.createDataFrame(
        [(" Young", 2001, "d", 30)] * 3 + [("YOUNG\t", 2001, "d", 60), ("young", 2001, "d", None), ("young", 2001, "d", -1), ("Old", 2001, "d", 120),
         ("gap", 2001, "d", 5), ("nowhere", 2001, "d", 5), ("old", 1990, "d", 5)], "state string, year_diagnosed int, disease string, age int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in age_adjusted_rates(patients, people).collect()}
    everyone = 86 * 400 + 85 * 50
    weight = 450 / everyone  # of any age but 7
    assert got.pop(("young", 2001, "d")) == pytest.approx((4, 4 / (40 * 300 + 46 * 100) * 1e5, (weight * 3 / 300 + weight / 100) * 1e5))
    assert got.pop(("old", 2001, "d")) == pytest.approx((1, 1 / (40 * 100 + 46 * 300) * 1e5, weight / 300 * 1e5))
    assert got == {("gap", 2001, "d"): (1, None, None), ("nowhere", 2001, "d"): (1, None, None), ("old", 1990, "d"): (1, None, None)}


def test_rates_count_every_patient(spark, odd):
    got = profiling.age_adjusted_rates(spark, odd)
    assert got.columns == ["state", "year_diagnosed", "disease", "n_patients", "crude_rate", "adjusted_rate"]
    patients = spark.read.parquet(f"{odd}/diagnoses.parquet").where("age >= 0").count()
    rows = got.collect()
    assert sum(r["n_patients"] for r in rows) == patients and any(r["adjusted_rate"] for r in rows)

"""Queries without an SQL statement, checked against plain pandas/numpy versions."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pytest

from burdenkit.plans import features, profiling
from burdenkit.sources.tables import read_feed, read_table

FOLDERS = ["sf0.01", "odd"]


def _bank(spark, d) -> pd.DataFrame:
    return read_table(spark, d, "bank_customers").toPandas()


def _doubles(spark, d) -> list[str]:
    return [c for c, t in read_table(spark, d, "bank_customers").dtypes if t == "double"]


def _bracket(label: str):
    text = label.lstrip(".").strip()
    if m := re.match(r"(?i)under\s+(\d+)", text):
        return 0.0, float(m.group(1)) - 1
    if m := re.match(r"(\d+)\s+to\s+(\d+)", text):
        return float(m.group(1)), float(m.group(2))
    if m := re.match(r"(\d+)\s*(\+|years?\s+and\s+(over|older))", text):
        return float(m.group(1)), math.inf
    if m := re.fullmatch(r"(\d+)", text):
        return float(m.group(1)), float(m.group(1))
    return None


def _text(v, kind):
    if kind == "double":
        return repr(float(v)) if "e" not in repr(float(v)) else format(float(v), "f").rstrip("0")
    return str(v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_column_summary(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    feed = read_feed(spark, d)
    pdf = feed.toPandas()
    kinds = dict(feed.dtypes)
    got = {r["column_name"]: r for r in profiling.column_summary(spark, d).collect()}
    for c in pdf.columns:
        s = pdf[c].dropna()
        r = got[c]
        assert r["data_type"] == kinds[c]
        assert (r["n_null"], r["n_non_null"], r["n_distinct"]) == (len(pdf) - len(s), len(s), s.nunique())
        counts = s.value_counts()
        items = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        assert [(e["value"], e["n"]) for e in r["top_values"]] == [(_text(v, kinds[c]), n) for v, n in items]


@pytest.mark.parametrize("folder", FOLDERS)
def test_null_patterns_and_inventory(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    bank = _bank(spark, d)
    cols = [c for c in bank.columns if c not in ("c_id", "c_seg_encoded")]
    nulls = bank[cols].isna()
    per_row = nulls.sum(axis=1)
    got = {r["column_name"]: r for r in profiling.null_patterns(spark, d).collect()}
    for c in cols:
        assert got[c]["n_null"] == nulls[c].sum()
        assert got[c]["n_only_null"] == (nulls[c] & (per_row == 1)).sum()
        assert got[c]["n_block_null"] == (nulls[c] & (per_row > 1)).sum()
    inv = {r["table_name"]: r for r in profiling.table_inventory(spark, d).collect()}
    assert inv["bank_customers"]["n_rows"] == len(bank) and inv["bank_customers"]["n_columns"] == 30
    assert inv["payments"]["columns"].endswith("amount:decimal(10,2)")


def _quantile_edges(v: np.ndarray) -> list[float]:
    return sorted(set(np.quantile(v, [i / 10 for i in range(11)]).tolist()))


@pytest.mark.parametrize("folder", FOLDERS)
def test_woe_iv(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    bank = _bank(spark, d)
    got = features.woe_iv(spark, d).toPandas()
    for feature in ["c_age", "cc_lmt", "c_edu_encoded", "loan_home_tag"]:
        sub = bank[[feature, "c_seg_encoded"]].dropna()
        v, y = sub[feature].astype(float).to_numpy(), sub["c_seg_encoded"].to_numpy()
        ev_total, nev_total = (y == 1).sum(), (y != 1).sum()
        if len(np.unique(v)) > 10:
            edges = _quantile_edges(v)
            idx = np.maximum(1, np.searchsorted(edges, v, side="left"))
            bins = range(1, len(edges))
        else:
            uniq = sorted(np.unique(v))
            idx = np.array([uniq.index(x) + 1 for x in v])
            bins = range(1, len(uniq) + 1)
        iv = 0.0
        mine = got[got["feature"] == feature].set_index("bin")
        for b in bins:
            ev, nev = int(((idx == b) & (y == 1)).sum()), int(((idx == b) & (y != 1)).sum())
            e, n = max(ev, 0.5) / ev_total, max(nev, 0.5) / nev_total
            iv += math.log(e / n) * (e - n)
            assert (mine.loc[b, "events"], mine.loc[b, "non_events"]) == (ev, nev)
            assert math.isclose(mine.loc[b, "woe"], math.log(e / n), rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(mine["iv"].iloc[0], iv, rel_tol=1e-9, abs_tol=1e-12)


def _betai(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta by continued fraction (for the test only)."""
    if x <= 0 or x >= 1:
        return 0.0 if x <= 0 else 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x)
    if x > (a + 1) / (a + b + 2):
        return 1 - _betai(b, a, 1 - x)
    c, dd, f = 1.0, 1 - (a + b) * x / (a + 1), 0.0
    dd = 1 / (dd if abs(dd) > 1e-300 else 1e-300)
    f = dd
    for m in range(1, 500):
        for num in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                    -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            dd = 1 + num * dd
            dd = 1 / (dd if abs(dd) > 1e-300 else 1e-300)
            c = 1 + num / c if abs(1 + num / c) > 1e-300 else 1e-300
            f *= dd * c
    return math.exp(lbeta) * f / a


def test_welch(spark, data_root):
    d = f"{data_root}/sf0.01"
    bank = _bank(spark, d)
    got = features.welch_t_test(spark, d).toPandas().set_index("feature")
    for c in ["c_age", "funds_nos", "cc_lmt"]:
        g1 = bank.loc[bank["c_seg_encoded"] == 1, c].dropna().to_numpy(float)
        g0 = bank.loc[bank["c_seg_encoded"] == 0, c].dropna().to_numpy(float)
        a, b = g1.var(ddof=1) / len(g1), g0.var(ddof=1) / len(g0)
        t = (g1.mean() - g0.mean()) / math.sqrt(a + b)
        df = (a + b) ** 2 / (a * a / (len(g1) - 1) + b * b / (len(g0) - 1))
        p = _betai(df / 2, 0.5, df / (df + t * t))
        assert math.isclose(got.loc[c, "t_stat"], t, rel_tol=1e-9)
        assert math.isclose(got.loc[c, "df"], df, rel_tol=1e-9)
        assert math.isclose(got.loc[c, "p_value"], p, rel_tol=1e-6, abs_tol=1e-300)
        assert got.loc[c, "significance"] == ("Significant" if p < 0.05 else "Insignificant")


@pytest.mark.parametrize("folder", FOLDERS)
def test_histogram_and_approx_quantiles(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    bank = _bank(spark, d)
    v = bank["c_age"].dropna().to_numpy(float)
    got = profiling.histogram(spark, d).toPandas().sort_values("bin")
    lo, hi = v.min(), v.max()
    w = (hi - lo) / 10
    idx = np.minimum(np.floor((v - lo) / w) + 1, 10)
    assert got["n"].tolist() == [int((idx == b).sum()) for b in range(1, 11)]
    assert np.allclose(got["density"], got["n"] / (len(v) * w))
    approx = profiling.approx_value_quantiles(spark, d).toPandas().set_index("column_name")
    for c in _doubles(spark, d):
        x = np.sort(bank[c].dropna().to_numpy(float))
        if len(x) == 0:
            continue
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            value = approx.loc[c, name]
            ranks = np.nonzero(x == value)[0]
            assert len(ranks) and min(abs(ranks - p * len(x))) <= 0.01 * len(x) + 1


def test_inventory_type_names(spark, data_root):
    inv = {r["table_name"]: r["columns"] for r in profiling.table_inventory(spark, f"{data_root}/sf0.001").collect()}
    assert "modificationTime:timestamp," in inv["feed_archives"]
    assert inv["sheet_cells"] == "source_file:string, row_idx:int, cells:array<string>"

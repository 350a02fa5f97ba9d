"""Spark queries against DuckDB SQL that states their results from the rules."""

from __future__ import annotations

import pytest

from burdenkit.plans import (
    enrich, features,
)
from burdenkit.plans import result_sql as ref
from tests.conftest import assert_same_rows, duckdb_result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_state_trends_match_sql(spark, data_root, folder):
    # the engines' slopes differ in their last bits, so one near half a unit may be rounded either way
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(enrich.state_trends(spark, data_dir).toPandas(), duckdb_result(data_dir, ref.STATE_TRENDS_SQL),
                     abs_=1.01e-4)

"""Plan shape: the physical plans that must hold at scale."""

from __future__ import annotations

import contextlib
import io

from burdenkit.plans import enrich, payments, profiling, reports


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_population_join_is_an_equi_join(spark, data_root):
    plan = _plan(enrich.estimated_events(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_top_k_cuts_partitions_before_the_shuffle(spark, data_root):
    for df in (profiling.column_summary(spark, f"{data_root}/sf0.001"),
               reports.top_states_per_year(spark, f"{data_root}/sf0.001")):
        assert "WindowGroupLimit" in _plan(df)


def test_moving_window_has_no_per_user_window(spark, data_root):
    plan = _plan(payments.moving_average_7(spark, f"{data_root}/sf0.001"))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert all("user_id" not in line for line in windows)


def test_scan_prunes_columns(spark, data_root):
    plan = _plan(profiling.diagnosis_group_stats(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<state:string,year_diagnosed:int,disease:string,age:int>" in plan


def test_one_question_is_filtered_in_the_feed_scan(spark, data_root):
    from pyspark.sql import functions as F

    from burdenkit.plans.models import IndicatorStar

    star = IndicatorStar(spark, f"{data_root}/sf0.001", questions=["ALC2_2"])
    plan = _plan(star.clean)
    assert "PushedFilters: [" in plan and "EqualTo(QuestionID,ALC2_2)" in plan
    assert "Join" not in plan and plan.count("Exchange") == 1  # only repeats are looked for
    assert star.fact_rows.where(F.col("QuestionID") != "ALC2_2").count() == 0


def test_reports_attach_populations_once(spark, data_root):
    d = f"{data_root}/sf0.001"
    once = _plan(enrich.estimated_events(spark, d)).count("/census_2020s.parquet")
    assert once > 0
    assert _plan(reports.paired_alcohol_burden(spark, d)).count("/census_2020s.parquet") == once
    # this one reads stored yearly sums
    assert "/census_2020s.parquet" not in _plan(reports.yearly_trend_extreme_states(spark, d))


def test_labels_are_joined_without_a_shuffle_of_the_fact(spark, data_root):
    from burdenkit.plans.models import IndicatorStar, fact_with_cohorts

    star = IndicatorStar(spark, f"{data_root}/sf0.001")
    assert "Exchange hashpartitioning" not in _plan(fact_with_cohorts(star, star.fact_rows))


def test_all_dimensions_take_one_scan_of_the_feed(spark, data_root):
    from burdenkit.operators.star import distinct_attributes
    from burdenkit.plans.models import IndicatorStar
    from burdenkit.sources.tables import read_feed

    d = f"{data_root}/sf0.001"
    assert _plan(distinct_attributes(read_feed(spark, d))).count("FileScan") == 1
    dims = IndicatorStar(spark, d).dims
    assert set(dims) == {"location", "question", "topic", "value_type", "stratification"}
    assert all("/indicator_feed.parquet" not in _plan(dim) for dim in dims.values())


def test_population_grids_are_built_state_by_state(spark, data_root):
    from burdenkit.plans.models import CensusCells

    plan = _plan(CensusCells(spark, f"{data_root}/sf0.001").grids)
    # a batch of grids would hold thousands of them in a task's Python
    assert "ArrowEvalPython" not in plan and "FlatMapGroupsInArrow [StateID" in plan


def test_population_grids_bring_the_cells_of_a_state_together_before_adding_up(spark):
    from burdenkit.operators.grids import grids_of_cells

    cells = spark.createDataFrame([("ST", 2010, 30, "Male", "White", "Hispanic", 1)], "StateID string, Year int, Age int, "
                                  "Sex string, Ethnicity string, Origin string, Population bigint")
    plan = _plan(grids_of_cells(cells))
    # sums made before the shuffle would hold every state of the country in each task
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):]


def test_only_grids_that_observations_can_ask_for_are_shuffled(spark, data_root):
    from burdenkit.plans.models import CensusCells, IndicatorStar, enriched_fact

    d = f"{data_root}/sf0.001"
    plan = _plan(enriched_fact(IndicatorStar(spark, d), CensusCells(spark, d), numbered=False))
    above = plan[:plan.index("FlatMapGroupsInArrow")].splitlines()
    # the strata meet the grids right where these are made
    assert next(line for line in reversed(above) if "Join" in line or "Exchange" in line).count("LeftSemi") == 1


def test_wildcard_sums_shuffle_cells_and_not_their_copies(spark, data_root):
    from burdenkit.plans.models import CensusCells
    from burdenkit.plans.population import release_rollup, rollup_with_wildcards

    census = CensusCells(spark, f"{data_root}/sf0.001")
    cells = spark.createDataFrame([], census.cells.schema)
    assert _plan(rollup_with_wildcards(cells)).count("Exchange") == 1
    # the years of a release are columns in every shuffle, and become rows only afterwards
    plan = _plan(release_rollup(census.releases["census_2020s"], ["POPESTIMATE2020", "POPESTIMATE2021"], census.places))
    assert plan.index("stack(2") < plan.index("Exchange")

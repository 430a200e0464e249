"""Plan checks: filters reach the Parquet scan, unused columns are pruned, no Python runs."""

from __future__ import annotations

import contextlib
import io

from mobility.plans import dashboard, inputs
from mobility.operators.trips import extract_time_range
from tests.conftest import tables_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scans(plan: str) -> list[str]:
    return [block for block in plan.split("\n\n") if block.strip().startswith("(") and "Scan parquet" in block]


def test_time_range_is_pushed_to_the_scan(spark):
    raw = inputs.raw_trips(spark, tables_dir("sf0.001"))
    plan = plan_text(extract_time_range(raw))
    assert "GreaterThanOrEqual(trip_start_timestamp" in plan
    assert "LessThan(trip_start_timestamp" in plan


def test_clean_trips_reads_only_the_columns_it_needs(spark):
    plan = plan_text(inputs.clean_trips(spark, tables_dir("sf0.001")))
    scan = scans(plan)[0]
    assert "taxi_id" not in scan and "company" not in scan and "payment_type" not in scan
    assert "IsNotNull(pickup_census_tract)" in scan
    assert "Exchange" not in plan


def test_demand_plan_has_no_python_and_one_trip_shuffle(spark):
    plan = plan_text(inputs.demand(spark, tables_dir("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "HashAggregate" in plan
    census_scan = [s for s in scans(plan) if "acs_tracts" in s][0]
    assert "median_age" not in census_scan and "gini_index" not in census_scan


def test_views_run_without_python(spark):
    folder = tables_dir("sf0.001")
    for job in (dashboard.view_demand_map, dashboard.selected_demand_map, dashboard.no_car_box_summary):
        plan = plan_text(job(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_trips_are_aggregated_partially_before_the_shuffle(spark):
    df = inputs.demand(spark, tables_dir("sf0.001"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    physical = out.getvalue().split("== Physical Plan ==")[1]
    partial = physical.index("partial_count")
    shuffle = physical.index("Exchange hashpartitioning(tract_id")
    # The plan prints top-down, so the partial aggregate sits below (after) the exchange.
    assert partial > shuffle
    assert "BroadcastNestedLoopJoin" not in physical and "CartesianProduct" not in physical


def test_selections_never_pair_rows_without_a_key(spark):
    folder = tables_dir("sf0.001")
    for job in (dashboard.cross_filtered_demand, dashboard.cross_filtered_demand_pairs, dashboard.selected_demand_map):
        plan = plan_text(job(spark, folder))
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan

"""Every job with reference SQL returns the same rows as DuckDB running that SQL.

Runs at sf0.01 and on the odd tables (nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import os

import pytest

from mobility.plans import cleaning, dashboard, publishing, streams
from tests.conftest import assert_same_rows, duck_for, tables_dir

CASES = [
    (cleaning.extract_trips_2017, cleaning.EXTRACT_TRIPS_2017_SQL),
    (cleaning.snapshot_census, cleaning.SNAPSHOT_CENSUS_SQL),
    (cleaning.check_required_columns, cleaning.CHECK_REQUIRED_COLUMNS_SQL),
    (cleaning.clean_trips, cleaning.CLEAN_TRIPS_SQL),
    (cleaning.clean_census, cleaning.CLEAN_CENSUS_SQL),
    (cleaning.tract_month_aggregate, cleaning.TRACT_MONTH_AGGREGATE_SQL),
    (cleaning.trip_rejection_report, cleaning.TRIP_REJECTION_REPORT_SQL),
    (cleaning.quarantine_rejected_trips, cleaning.QUARANTINE_REJECTED_TRIPS_SQL),
    (cleaning.census_rejection_report, cleaning.CENSUS_REJECTION_REPORT_SQL),
    (cleaning.pickup_tract_normalization, cleaning.PICKUP_TRACT_NORMALIZATION_SQL),
    (cleaning.census_id_normalization, cleaning.CENSUS_ID_NORMALIZATION_SQL),
    (cleaning.duplicate_census_tracts, cleaning.DUPLICATE_CENSUS_TRACTS_SQL),
    (cleaning.duplicate_trip_records, cleaning.DUPLICATE_TRIP_RECORDS_SQL),
    (cleaning.demand_without_census, cleaning.DEMAND_WITHOUT_CENSUS_SQL),
    (cleaning.census_without_demand, cleaning.CENSUS_WITHOUT_DEMAND_SQL),
    (cleaning.demand_reconciliation, cleaning.DEMAND_RECONCILIATION_SQL),
    (publishing.build_demand, publishing.BUILD_DEMAND_SQL),
    (publishing.export_demand_csv, publishing.EXPORT_DEMAND_CSV_SQL),
    (publishing.refresh_demand, publishing.REFRESH_DEMAND_SQL),
    (publishing.loaded_row_count, publishing.LOADED_ROW_COUNT_SQL),
    (publishing.demand_csv_round_trip, publishing.DEMAND_CSV_ROUND_TRIP_SQL),
    (publishing.materialize_dashboard_extract, publishing.MATERIALIZE_DASHBOARD_EXTRACT_SQL),
    (publishing.monthly_demand_totals, publishing.MONTHLY_DEMAND_TOTALS_SQL),
    (publishing.demand_month_coverage, publishing.DEMAND_MONTH_COVERAGE_SQL),
    (publishing.validate_staged_csv, publishing.VALIDATE_STAGED_CSV_SQL),
    (publishing.load_demand_csv, publishing.LOAD_DEMAND_CSV_SQL),
    (dashboard.demand_view_fields, dashboard.DEMAND_VIEW_FIELDS_SQL),
    (dashboard.view_income_demand, dashboard.VIEW_INCOME_DEMAND_SQL),
    (dashboard.income_demand_trend, dashboard.INCOME_DEMAND_TREND_SQL),
    (dashboard.view_car_share_bins, dashboard.VIEW_CAR_SHARE_BINS_SQL),
    (dashboard.view_no_car_box, dashboard.VIEW_NO_CAR_BOX_SQL),
    (dashboard.no_car_box_summary, dashboard.NO_CAR_BOX_SUMMARY_SQL),
    (dashboard.view_no_car_demand, dashboard.VIEW_NO_CAR_DEMAND_SQL),
    (dashboard.no_car_demand_trend, dashboard.NO_CAR_DEMAND_TREND_SQL),
    (dashboard.view_transit_demand, dashboard.VIEW_TRANSIT_DEMAND_SQL),
    (dashboard.view_income_household, dashboard.VIEW_INCOME_HOUSEHOLD_SQL),
    (dashboard.income_household_trends, dashboard.INCOME_HOUSEHOLD_TRENDS_SQL),
    (dashboard.view_demand_map, dashboard.VIEW_DEMAND_MAP_SQL),
    (dashboard.view_walk_demand, dashboard.VIEW_WALK_DEMAND_SQL),
    (dashboard.transit_demand_trend, dashboard.TRANSIT_DEMAND_TREND_SQL),
    (dashboard.walk_demand_trend, dashboard.WALK_DEMAND_TREND_SQL),
    (dashboard.view_no_car_map, dashboard.VIEW_NO_CAR_MAP_SQL),
    (dashboard.tract_geometry, dashboard.TRACT_GEOMETRY_SQL),
    (dashboard.demand_with_boundaries, dashboard.DEMAND_WITH_BOUNDARIES_SQL),
    (dashboard.community_area_demand, dashboard.COMMUNITY_AREA_DEMAND_SQL),
    (dashboard.boundary_quality_report, dashboard.BOUNDARY_QUALITY_REPORT_SQL),
    (dashboard.tracts_without_boundary, dashboard.TRACTS_WITHOUT_BOUNDARY_SQL),
    (dashboard.cross_filtered_demand, dashboard.CROSS_FILTERED_DEMAND_SQL),
    (dashboard.cross_filtered_demand_pairs, dashboard.CROSS_FILTERED_DEMAND_PAIRS_SQL),
    (dashboard.selected_income_demand, dashboard.SELECTED_INCOME_DEMAND_SQL),
    (dashboard.selected_demand_map, dashboard.SELECTED_DEMAND_MAP_SQL),
    (dashboard.dashboard_refresh, dashboard.DASHBOARD_REFRESH_SQL),
    (cleaning.tract_hour_profile, cleaning.TRACT_HOUR_PROFILE_SQL),
    (cleaning.dropoff_flows, cleaning.DROPOFF_FLOWS_SQL),
    (cleaning.company_share_by_tract, cleaning.COMPANY_SHARE_BY_TRACT_SQL),
    (cleaning.payment_mix_by_tract, cleaning.PAYMENT_MIX_BY_TRACT_SQL),
    (publishing.tract_month_change, publishing.TRACT_MONTH_CHANGE_SQL),
    (streams.stream_clean_trips, streams.STREAM_CLEAN_TRIPS_SQL),
    (streams.stream_tract_month_aggregate, streams.STREAM_TRACT_MONTH_AGGREGATE_SQL),
]

DATASETS = os.environ.get("MOBILITY_TEST_SCALES", "sf0.01,odd").split(",")


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request):
    folder = tables_dir(request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder, duck_for(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, dataset, job, sql):
    folder, con = dataset
    assert_same_rows(job(spark, folder), con, sql, unordered_lists=())


def test_profile_matches_sql_over_the_same_demand_rows(spark, dataset, tmp_path):
    # Distinct counts of averaged doubles depend on summation order, so the SQL
    # profiles the demand rows Spark computed rather than recomputing them.
    folder, con = dataset
    demand = publishing.build_demand(spark, folder, output_dir=str(tmp_path / "demand"))
    con.execute(f"CREATE OR REPLACE VIEW demand AS SELECT * FROM read_parquet('{tmp_path}/demand/*.parquet')")
    assert_same_rows(publishing.profile_demand_exact(spark, folder), con, publishing.PROFILE_DEMAND_TABLE_SQL)


def test_approx_profile_is_within_five_percent(spark, dataset):
    folder, con = dataset
    exact = {r.column_name: r for r in publishing.profile_demand_exact(spark, folder).collect()}
    approx = {r.column_name: r for r in publishing.profile_demand_approx(spark, folder).collect()}
    assert set(exact) == set(approx) and len(exact) == 23
    for name, e in exact.items():
        a = approx[name]
        assert abs(a.n_distinct - e.n_distinct) <= 0.05 * e.n_distinct, name
        pairs = zip((a.n_null, a.min_value, a.max_value), (e.n_null, e.min_value, e.max_value))
        assert all(x == y or (x != x and y != y) for x, y in pairs), name


def test_approx_box_quartiles_are_group_values_near_their_rank(spark, dataset):
    folder, con = dataset
    values = {}
    for r in dashboard.view_no_car_box(spark, folder).collect():
        if r.avg_trips_per_household is not None:
            values.setdefault(r.no_car_bin, []).append(r.avg_trips_per_household)
    rows = dashboard.approx_no_car_box_summary(spark, folder).collect()
    assert {r.no_car_bin for r in rows} == set(values)
    for r in rows:
        group = sorted(values[r.no_car_bin])
        n = len(group)
        assert r.n == n and abs(r.mean - sum(group) / n) <= 1e-9 * max(1.0, abs(r.mean))
        assert group[0] <= r.q1 <= r.median <= r.q3 <= group[-1]
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [i + 1 for i, v in enumerate(group) if v == q]
            assert ranks, "quantile is not a group value"
            target = -(-n * p // 1)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_preview_rows_belong_to_the_table(spark, dataset):
    folder, con = dataset
    preview = publishing.preview_demand(spark, folder)
    demand = publishing.build_demand(spark, folder)
    rows = preview.collect()
    assert len(rows) == min(10, demand.count())
    assert len(set(rows)) == len(rows) or demand.count() < 10
    assert preview.exceptAll(demand).count() == 0

"""Hand-computed cases for the trip and census cleaning rules, on rows built here."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import types as T

from mobility.operators.census import census_rejection_report, clean_census
from mobility.operators.demand import build_demand
from mobility.operators.trips import (
    clean_trips,
    quarantine_rejected_trips,
    trip_rejection_report,
)

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("unique_key", T.StringType()),
        T.StructField("trip_start_timestamp", T.TimestampType()),
        T.StructField("pickup_census_tract", T.LongType()),
        T.StructField("dropoff_census_tract", T.LongType()),
        T.StructField("trip_seconds", T.LongType()),
        T.StructField("trip_miles", T.DoubleType()),
        T.StructField("fare", T.DoubleType()),
        T.StructField("tips", T.DoubleType()),
        T.StructField("trip_total", T.DoubleType()),
    ]
)

# A trip and a census row made up for the tests; each case changes a few fields.
BASE_TRIP = {
    "unique_key": "k",
    "trip_start_timestamp": datetime(2017, 3, 15, 8, 0, tzinfo=timezone.utc),
    "pickup_census_tract": 17031010100,
    "dropoff_census_tract": 17031010200,
    "trip_seconds": 600,
    "trip_miles": 2.0,
    "fare": 10.0,
    "tips": 2.0,
    "trip_total": 13.0,
}


def utc(*args):
    return datetime(*args, tzinfo=timezone.utc)


# (change to the base trip, expected: None when dropped, else (tract_id, month, tip_rate))
TRIP_CASES = [
    ({}, ("17031010100", 3, 0.2)),
    ({"pickup_census_tract": None}, None),
    ({"dropoff_census_tract": None}, None),
    ({"trip_seconds": None}, None),
    ({"fare": None}, None),
    ({"trip_start_timestamp": utc(2016, 12, 31, 23, 59, 59)}, None),
    ({"trip_start_timestamp": utc(2018, 1, 1)}, None),
    ({"trip_start_timestamp": utc(2017, 1, 1)}, ("17031010100", 1, 0.2)),
    ({"trip_start_timestamp": utc(2017, 12, 31, 23, 59, 59)}, ("17031010100", 12, 0.2)),
    ({"trip_seconds": 0}, None),
    ({"trip_miles": 0.0}, None),
    ({"fare": -1.0}, None),
    ({"tips": -1.0}, None),
    ({"trip_total": 9.0}, None),
    ({"fare": 0.0, "tips": 0.0, "trip_total": 0.0}, None),
    ({"fare": 0.0}, ("17031010100", 3, None)),
    ({"trip_total": 10.0, "tips": 0.0}, ("17031010100", 3, 0.0)),
    ({"tips": 30.0, "trip_total": 41.0}, ("17031010100", 3, 3.0)),
    ({"trip_miles": 20.0, "trip_seconds": 14400}, None),
    ({"trip_miles": 20.0, "trip_seconds": 14399}, ("17031010100", 3, 0.2)),
    ({"trip_miles": 100.0, "trip_seconds": 7200}, None),
    ({"trip_miles": 99.75, "trip_seconds": 7200}, ("17031010100", 3, 0.2)),
    ({"trip_total": 500.0}, None),
    ({"trip_total": 499.75}, ("17031010100", 3, 0.2)),
    ({"trip_miles": 1.0, "trip_seconds": 3600}, None),
    ({"trip_miles": 80.0, "trip_seconds": 3600}, None),
    ({"pickup_census_tract": 6037010100}, ("06037010100", 3, 0.2)),
    ({"pickup_census_tract": -5}, None),
    ({"pickup_census_tract": 170310101001}, None),
    ({"tips": float("nan")}, ("17031010100", 3, "nan")),
]


def trip_rows(changes):
    return [tuple({**BASE_TRIP, **change}[f.name] for f in TRIP_SCHEMA.fields) for change in changes]


@pytest.mark.parametrize("change,expected", TRIP_CASES)
def test_trip_rule_case(spark, change, expected):
    df = spark.createDataFrame(trip_rows([change]), TRIP_SCHEMA)
    rows = clean_trips(df).collect()
    if expected is None:
        assert rows == []
        return
    assert len(rows) == 1
    row = rows[0]
    tract, month, rate = expected
    assert (row.tract_id, row.month) == (tract, month)
    if rate == "nan":
        assert row.tip_rate != row.tip_rate
    else:
        assert row.tip_rate == pytest.approx(rate) if rate is not None else row.tip_rate is None


def test_repeated_trip_rows_stay_repeated(spark):
    df = spark.createDataFrame(trip_rows([{}, {}]), TRIP_SCHEMA)
    assert clean_trips(df).count() == 2


def test_month_is_utc_whatever_the_session_zone(spark):
    # 2017-03-31 23:30 UTC is 2017-04-01 02:30 in UTC+3; the month must follow UTC.
    df = spark.createDataFrame(
        trip_rows([{"trip_start_timestamp": utc(2017, 3, 31, 23, 30)}]), TRIP_SCHEMA
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Moscow")
        assert clean_trips(df).first().month == 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_rejection_report_and_quarantine_agree_with_cleaning(spark):
    changes = [change for change, _ in TRIP_CASES]
    df = spark.createDataFrame(trip_rows(changes), TRIP_SCHEMA)
    kept = clean_trips(df).count()
    report = {r.rule: r.n_failing for r in trip_rejection_report(df).collect()}
    assert report["kept"] == kept
    quarantined = quarantine_rejected_trips(df)
    assert quarantined.count() + kept == df.count()
    reasons = {r.reason for r in quarantined.collect()}
    assert "speed_above_1" in reasons and "tract_id_11_digits" in reasons
    # A zero-second trip fails the speed rules too, but its first failing rule is seconds_positive.
    zero = spark.createDataFrame(trip_rows([{"trip_seconds": 0}]), TRIP_SCHEMA)
    assert quarantine_rejected_trips(zero).first().reason == "seconds_positive"
    zero_report = {r.rule: r.n_failing for r in trip_rejection_report(zero).collect()}
    assert zero_report["speed_above_1"] == 1 and zero_report["speed_below_80"] == 1


def test_text_pickup_tracts_are_parsed_without_cast_errors(spark):
    schema = T.StructType(
        [f if f.name != "pickup_census_tract" else T.StructField(f.name, T.StringType()) for f in TRIP_SCHEMA]
    )
    rows = [
        tuple({**BASE_TRIP, "pickup_census_tract": v}[f.name] for f in schema.fields)
        for v in ["17031010100", "abc", "17031010100.0", "-5"]
    ]
    out = clean_trips(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r.tract_id for r in out) == ["17031010100", "17031010100"]

BASE_CENSUS = {
    "geo_id": "17031010100",
    "commuters_16_over": 1000.0,
    "workers_16_and_over": 1250.0,
    "households": 1000.0,
    "total_pop": 3000.0,
    "commuters_by_car_truck_van": 500.0,
    "commuters_by_public_transportation": 300.0,
    "walked_to_work": 100.0,
    "worked_at_home": 250.0,
    "no_cars": 200.0,
    "bachelors_degree_2": 600.0,
    "children": 750.0,
    "in_school": 900.0,
    "median_income": 60000.0,
    "income_per_capita": 30000.0,
}


CENSUS_CASES = [
    ({}, True),
    ({"geo_id": "14000US17031010100"}, True),
    ({"geo_id": "17031010100\n"}, True),
    ({"geo_id": "17043010100"}, False),
    ({"geo_id": "n/a"}, False),
    ({"geo_id": None}, False),
    ({"households": 0.0}, False),
    ({"total_pop": -1.0}, False),
    ({"commuters_16_over": None}, False),
    ({"walked_to_work": None}, False),
    ({"walked_to_work": -1.0}, False),
    ({"no_cars": 0.0}, True),
    ({"no_cars": 1000.0}, True),
    ({"no_cars": 1001.0}, False),
    ({"median_income": None}, True),
    ({"median_income": -666666666.0}, True),
]


def test_named_filters_compose_to_the_cleaning(spark):
    from mobility.operators.trips import (
        derive_month_tip_rate,
        filter_trip_outliers,
        filter_valid_trips,
        pad_tract_id,
    )

    df = spark.createDataFrame(trip_rows([c for c, _ in TRIP_CASES]), TRIP_SCHEMA)
    composed = derive_month_tip_rate(pad_tract_id(filter_trip_outliers(filter_valid_trips(df))))
    assert composed.count() == clean_trips(df).count()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cleaning_is_the_same_with_and_without_ansi(spark, ansi):
    df = spark.createDataFrame(trip_rows([c for c, _ in TRIP_CASES]), TRIP_SCHEMA)
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        kept = clean_trips(df).count()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert kept == sum(1 for _, expected in TRIP_CASES if expected is not None)


def test_starts_without_a_zone_are_read_as_utc(spark):
    from datetime import datetime as naive

    schema = T.StructType(
        [f if f.name != "trip_start_timestamp" else T.StructField(f.name, T.TimestampNTZType()) for f in TRIP_SCHEMA]
    )
    rows = [
        tuple({**BASE_TRIP, "trip_start_timestamp": ts}[f.name] for f in schema.fields)
        for ts in (naive(2017, 3, 31, 23, 30), naive(2016, 12, 31, 23, 30), naive(2017, 12, 31, 23, 30))
    ]
    df = spark.createDataFrame(rows, schema)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        out = sorted((r.month, r.trip_start_timestamp) for r in clean_trips(df).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [m for m, _ in out] == [3, 12]


def test_duplicate_keys_compare_whole_rows(spark):
    from mobility.operators.trips import duplicate_trip_records

    nan = float("nan")
    rows = [
        # Exact copies, NaN and NULL included.
        ("same", 1.0, None, nan),
        ("same", 1.0, None, nan),
        # The same values with the NULL in another column.
        ("swapped", 1.0, None, 2.0),
        ("swapped", 1.0, 2.0, None),
        # One value differs.
        ("changed", 1.0, 2.0, 3.0),
        ("changed", 1.0, 2.0, 3.5),
        ("single", 1.0, 2.0, 3.0),
    ]
    df = spark.createDataFrame(rows, "unique_key string, a double, b double, c double")
    got = {r.unique_key: (r.n_copies, r.all_identical) for r in duplicate_trip_records(df).collect()}
    assert got == {"same": (2, True), "swapped": (2, False), "changed": (2, False)}

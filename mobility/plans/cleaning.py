"""Jobs that extract, check and clean the raw inputs, and explain what cleaning drops.

Each job takes the session and the folder holding the input tables. Jobs that
publish a table write it as Parquet under ``output_dir`` (by default a new
folder under the session's checkpoint folder) and return a scan of what they
wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mobility.operators import census as census_ops
from mobility.operators import demand as demand_ops
from mobility.operators import mix
from mobility.operators import trips as trip_ops
from mobility.plans import inputs
from mobility.schemas import (
    CENSUS_DATASET,
    CENSUS_REQUIRED_COLUMNS,
    TRIP_DATASET,
    TRIP_REQUIRED_COLUMNS,
    missing_columns_report,
    require_columns,
)
from mobility.session import new_work_dir
from mobility.sources.parquet import snapshot_table, write_and_reopen


def extract_trips_2017(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every raw trip starting in calendar 2017 (UTC), all columns unchanged, as Snappy Parquet."""
    target = output_dir or new_work_dir(spark, "trips_2017")
    sliced = trip_ops.extract_time_range(inputs.raw_trips(spark, tables_dir))
    return write_and_reopen(spark, sliced, target)


def snapshot_census(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    table: str = "mobility.census_snapshot",
) -> DataFrame:
    """A full, unchanged copy of the raw census table as Snappy Parquet, registered as ``table``."""
    target = output_dir or new_work_dir(spark, "census_snapshot")
    return snapshot_table(spark, inputs.raw_census(spark, tables_dir), target, table)


def check_required_columns(spark: SparkSession, tables_dir: str, fail_on_missing: bool = True) -> DataFrame:
    """Missing (dataset, column) pairs of the trip and census inputs; empty when all are there.

    Only schemas are read. By default a missing column raises ``ValueError``
    naming the dataset and its sorted missing columns, before any data is read
    or written; with ``fail_on_missing=False`` the pairs are returned as rows.
    """
    checks = [
        (TRIP_DATASET, inputs.raw_trips(spark, tables_dir), TRIP_REQUIRED_COLUMNS),
        (CENSUS_DATASET, inputs.raw_census(spark, tables_dir), CENSUS_REQUIRED_COLUMNS),
    ]
    if fail_on_missing:
        for dataset, frame, required in checks:
            require_columns(frame, required, dataset)
    return missing_columns_report(spark, checks)


def clean_trips(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Valid 2017 trips with tract id, month and tip rate, written as Parquet."""
    target = output_dir or new_work_dir(spark, "clean_trips")
    return write_and_reopen(spark, inputs.clean_trips(spark, tables_dir), target)


def clean_census(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """County census tracts with shares, written as Parquet."""
    target = output_dir or new_work_dir(spark, "clean_census")
    return write_and_reopen(spark, inputs.clean_census(spark, tables_dir), target)


def tract_month_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips aggregated per (tract, month), before the census join."""
    return inputs.tract_months(spark, tables_dir)


def tract_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each tract's clean trips start: trips and share per UTC hour of the day."""
    return demand_ops.tract_hour_profile(inputs.clean_trips(spark, tables_dir))


def dropoff_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips from each pickup tract to each drop-off tract per month."""
    return mix.dropoff_flows(inputs.raw_trips(spark, tables_dir))


def company_share_by_tract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cab company's share of every pickup tract's clean trips."""
    return mix.company_shares(inputs.raw_trips(spark, tables_dir))


def payment_mix_by_tract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment type's share of a pickup tract's clean trips per month."""
    return mix.payment_shares(inputs.raw_trips(spark, tables_dir))


def trip_rejection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips failing each cleaning rule, and the number kept."""
    return trip_ops.trip_rejection_report(inputs.raw_trips(spark, tables_dir))


def quarantine_rejected_trips(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Every dropped raw trip with its first failing rule, written to its own folder."""
    target = output_dir or new_work_dir(spark, "quarantined_trips")
    rejected = trip_ops.quarantine_rejected_trips(inputs.raw_trips(spark, tables_dir))
    return write_and_reopen(spark, rejected, target)


def census_rejection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw census rows failing each cleaning rule, and the number kept."""
    return census_ops.census_rejection_report(inputs.raw_census(spark, tables_dir))


def pickup_tract_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each raw pickup tract number maps to a text tract id."""
    return trip_ops.pickup_tract_normalization(inputs.raw_trips(spark, tables_dir))


def census_id_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each raw census id maps to a tract id, and whether it is in the county."""
    return census_ops.census_id_normalization(inputs.raw_census(spark, tables_dir))


def duplicate_census_tracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracts with several clean census rows, with the raw ids behind them."""
    return census_ops.duplicate_census_tracts(inputs.raw_census(spark, tables_dir))


def duplicate_trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip keys delivered more than once, and whether the copies agree."""
    return trip_ops.duplicate_trip_records(inputs.raw_trips(spark, tables_dir))


def demand_without_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tract-months with trips that the census join drops."""
    return demand_ops.demand_without_census(
        inputs.tract_months(spark, tables_dir), inputs.clean_census(spark, tables_dir)
    )


def census_without_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean census tracts without any clean trip."""
    return demand_ops.census_without_demand(
        inputs.clean_trips(spark, tables_dir), inputs.clean_census(spark, tables_dir)
    )


def demand_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, clean trips against trips counted in the demand table."""
    return demand_ops.demand_reconciliation(
        inputs.tract_months(spark, tables_dir), inputs.clean_census(spark, tables_dir)
    )


# Reference SQL (DuckDB dialect) over the input tables registered as views under
# their names. Tests run it next to the Spark jobs and compare the results.

# Trips starting in calendar 2017, UTC.
EXTRACT_TRIPS_2017_SQL = """
SELECT *
FROM taxi_trips
WHERE trip_start_timestamp >= TIMESTAMPTZ '2017-01-01 00:00:00+00'
  AND trip_start_timestamp < TIMESTAMPTZ '2018-01-01 00:00:00+00'
"""

SNAPSHOT_CENSUS_SQL = "SELECT * FROM acs_tracts"

# Required columns absent from the inputs' schemas.
CHECK_REQUIRED_COLUMNS_SQL = """
WITH required(dataset, table_name, missing_column) AS (
  VALUES ('Taxi', 'taxi_trips', 'trip_start_timestamp'), ('Taxi', 'taxi_trips', 'pickup_census_tract'),
         ('Taxi', 'taxi_trips', 'dropoff_census_tract'), ('Taxi', 'taxi_trips', 'trip_seconds'),
         ('Taxi', 'taxi_trips', 'trip_miles'), ('Taxi', 'taxi_trips', 'fare'),
         ('Taxi', 'taxi_trips', 'tips'), ('Taxi', 'taxi_trips', 'trip_total'),
         ('ACS', 'acs_tracts', 'geo_id'), ('ACS', 'acs_tracts', 'commuters_16_over'),
         ('ACS', 'acs_tracts', 'workers_16_and_over'), ('ACS', 'acs_tracts', 'households'),
         ('ACS', 'acs_tracts', 'total_pop'), ('ACS', 'acs_tracts', 'commuters_by_car_truck_van'),
         ('ACS', 'acs_tracts', 'commuters_by_public_transportation'), ('ACS', 'acs_tracts', 'walked_to_work'),
         ('ACS', 'acs_tracts', 'worked_at_home'), ('ACS', 'acs_tracts', 'no_cars'),
         ('ACS', 'acs_tracts', 'bachelors_degree_2'), ('ACS', 'acs_tracts', 'children'),
         ('ACS', 'acs_tracts', 'in_school'), ('ACS', 'acs_tracts', 'median_income'),
         ('ACS', 'acs_tracts', 'income_per_capita'))
SELECT dataset, missing_column
FROM required r
WHERE NOT EXISTS (
  SELECT 1 FROM information_schema.columns c
  WHERE c.table_name = r.table_name AND c.column_name = r.missing_column)
"""

# Each trip rule as (name, test); a row fails a rule when the test is false or NULL.
_TRIP_RULES_SQL = (
    ("pickup_not_null", "pickup_census_tract IS NOT NULL"),
    ("dropoff_not_null", "dropoff_census_tract IS NOT NULL"),
    (
        "start_in_2017",
        "trip_start_timestamp >= TIMESTAMPTZ '2017-01-01 00:00:00+00'"
        " AND trip_start_timestamp < TIMESTAMPTZ '2018-01-01 00:00:00+00'",
    ),
    ("seconds_positive", "trip_seconds > 0"),
    ("miles_positive", "trip_miles > 0"),
    ("fare_not_negative", "fare >= 0"),
    ("tips_not_negative", "tips >= 0"),
    ("total_positive", "trip_total > 0"),
    ("total_at_least_fare", "trip_total >= fare"),
    ("seconds_below_14400", "trip_seconds < 14400"),
    ("miles_below_100", "trip_miles < 100"),
    ("total_below_500", "trip_total < 500"),
    ("speed_above_1", "trip_seconds > 0 AND trip_miles / (trip_seconds / CAST(3600 AS DOUBLE)) > 1"),
    ("speed_below_80", "trip_seconds > 0 AND trip_miles / (trip_seconds / CAST(3600 AS DOUBLE)) < 80"),
    ("tract_id_11_digits", "pickup_census_tract BETWEEN 0 AND 99999999999"),
)

CLEAN_TRIPS_SQL = f"""
SELECT lpad(CAST(pickup_census_tract AS VARCHAR), 11, '0') AS tract_id,
       trip_start_timestamp,
       CAST(month(trip_start_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(trip_seconds AS DOUBLE) AS trip_seconds,
       trip_miles, fare, tips, trip_total,
       CASE WHEN fare > 0 THEN tips / fare END AS tip_rate
FROM taxi_trips
WHERE {" AND ".join(f"({test})" for _, test in _TRIP_RULES_SQL)}
"""

TRIP_REJECTION_REPORT_SQL = " UNION ALL ".join(
    [
        f"SELECT '{name}' AS rule, count(*) FILTER (WHERE NOT coalesce({test}, false)) AS n_failing "
        "FROM taxi_trips"
        for name, test in _TRIP_RULES_SQL
    ]
    + [f"SELECT 'kept' AS rule, count(*) AS n_failing FROM ({CLEAN_TRIPS_SQL})"]
)

QUARANTINE_REJECTED_TRIPS_SQL = f"""
SELECT unique_key, trip_start_timestamp, reason FROM (
  SELECT unique_key, trip_start_timestamp,
         CASE {" ".join(f"WHEN NOT coalesce({test}, false) THEN '{name}'" for name, test in _TRIP_RULES_SQL)}
         END AS reason
  FROM taxi_trips)
WHERE reason IS NOT NULL
"""

PICKUP_TRACT_NORMALIZATION_SQL = """
SELECT pickup_census_tract,
       CASE WHEN pickup_census_tract BETWEEN 0 AND 99999999999
            THEN lpad(CAST(pickup_census_tract AS VARCHAR), 11, '0') END AS tract_id,
       count(*) AS n_rows
FROM taxi_trips
WHERE pickup_census_tract IS NOT NULL
GROUP BY pickup_census_tract
"""

DUPLICATE_TRIP_RECORDS_SQL = """
SELECT unique_key, count(*) AS n_copies, count(DISTINCT t) = 1 AS all_identical
FROM (SELECT unique_key, t FROM taxi_trips t)
GROUP BY unique_key
HAVING count(*) > 1
"""

# Census shares as (name, numerator, denominator).
_SHARES_SQL = (
    ("car_share", "commuters_by_car_truck_van", "commuters_16_over"),
    ("transit_share", "commuters_by_public_transportation", "commuters_16_over"),
    ("walk_share", "walked_to_work", "commuters_16_over"),
    ("work_home_share", "worked_at_home", "workers_16_and_over"),
    ("no_car_share", "no_cars", "households"),
    ("bachelors_rate", "bachelors_degree_2", "total_pop"),
    ("children_share", "children", "total_pop"),
    ("in_school_share", "in_school", "total_pop"),
)

_CENSUS_WITH_SHARES_SQL = f"""
SELECT *, {", ".join(
    f"CASE WHEN {den} > 0 THEN CAST({num} AS DOUBLE) / {den} END AS {name}"
    for name, num, den in _SHARES_SQL)}
FROM (SELECT *, regexp_extract(CAST(geo_id AS VARCHAR), '(\\d{{11}})\\n?$', 1) AS tract_id FROM acs_tracts)
"""

_CENSUS_RULES_SQL = (
    ("tract_id_found", "tract_id <> ''"),
    ("county_17031", "starts_with(tract_id, '17031')"),
    ("commuters_positive", "commuters_16_over > 0"),
    ("workers_positive", "workers_16_and_over > 0"),
    ("households_positive", "households > 0"),
    ("pop_positive", "total_pop > 0"),
) + tuple((f"{name}_in_unit", f"{name} BETWEEN 0 AND 1") for name, _, _ in _SHARES_SQL)

CLEAN_CENSUS_WITH_GEO_ID_SQL = f"""
SELECT geo_id, tract_id,
       CAST(trunc(total_pop) AS BIGINT) AS total_pop,
       CAST(trunc(households) AS BIGINT) AS households,
       CAST(trunc(commuters_16_over) AS BIGINT) AS commuters_16_over,
       car_share, transit_share, walk_share, work_home_share, no_car_share,
       children_share, in_school_share,
       CAST(median_income AS DOUBLE) AS median_income,
       CAST(income_per_capita AS DOUBLE) AS income_per_capita,
       bachelors_rate
FROM ({_CENSUS_WITH_SHARES_SQL})
WHERE {" AND ".join(f"({test})" for _, test in _CENSUS_RULES_SQL)}
"""

CLEAN_CENSUS_SQL = f"SELECT * EXCLUDE (geo_id) FROM ({CLEAN_CENSUS_WITH_GEO_ID_SQL})"

CENSUS_REJECTION_REPORT_SQL = " UNION ALL ".join(
    [
        f"SELECT '{name}' AS rule, count(*) FILTER (WHERE NOT coalesce({test}, false)) AS n_failing "
        f"FROM ({_CENSUS_WITH_SHARES_SQL})"
        for name, test in _CENSUS_RULES_SQL
    ]
    + [f"SELECT 'kept' AS rule, count(*) AS n_failing FROM ({CLEAN_CENSUS_SQL})"]
)

CENSUS_ID_NORMALIZATION_SQL = """
SELECT geo_id, tract_id, starts_with(tract_id, '17031') AS in_county
FROM (SELECT geo_id, regexp_extract(CAST(geo_id AS VARCHAR), '(\\d{11})\\n?$', 1) AS tract_id FROM acs_tracts)
"""

DUPLICATE_CENSUS_TRACTS_SQL = f"""
SELECT tract_id, count(*) AS n_rows, list_sort(list(geo_id)) AS geo_ids
FROM ({CLEAN_CENSUS_WITH_GEO_ID_SQL})
GROUP BY tract_id
HAVING count(*) > 1
"""

TRACT_MONTH_AGGREGATE_SQL = f"""
SELECT tract_id, month, count(*) AS trip_count,
       avg(trip_miles) AS avg_trip_miles,
       avg(trip_seconds) / CAST(60 AS DOUBLE) AS avg_trip_minutes,
       avg(trip_total) AS avg_trip_total,
       avg(tip_rate) AS avg_tip_rate,
       sum(trip_total) AS total_revenue
FROM ({CLEAN_TRIPS_SQL})
GROUP BY tract_id, month
"""

DEMAND_WITHOUT_CENSUS_SQL = f"""
SELECT tract_id, month, trip_count
FROM ({TRACT_MONTH_AGGREGATE_SQL}) m
WHERE tract_id NOT IN (SELECT tract_id FROM ({CLEAN_CENSUS_SQL}))
"""

CENSUS_WITHOUT_DEMAND_SQL = f"""
SELECT tract_id, count(*) AS n_census_rows
FROM ({CLEAN_CENSUS_SQL})
WHERE tract_id NOT IN (SELECT tract_id FROM ({CLEAN_TRIPS_SQL}))
GROUP BY tract_id
"""

DEMAND_RECONCILIATION_SQL = f"""
WITH trips AS ({CLEAN_TRIPS_SQL}),
     census AS (SELECT tract_id, count(*) AS k FROM ({CLEAN_CENSUS_SQL}) GROUP BY tract_id)
SELECT month,
       count(*) AS clean_trips,
       count(k) AS matched_trips,
       CAST(coalesce(sum(k), 0) AS BIGINT) AS demand_trip_count,
       CAST(coalesce(sum(k), 0) - count(k) AS BIGINT) AS fanout_extra
FROM trips LEFT JOIN census USING (tract_id)
GROUP BY month
"""

TRACT_HOUR_PROFILE_SQL = f"""
SELECT tract_id, hour, trip_count,
       CAST(trip_count AS DOUBLE) / sum(trip_count) OVER (PARTITION BY tract_id) AS trip_share
FROM (
  SELECT tract_id, CAST(hour(trip_start_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour,
         count(*) AS trip_count
  FROM ({CLEAN_TRIPS_SQL})
  GROUP BY ALL)
"""

_KEPT_TRIPS_SQL = f"""
SELECT *, lpad(CAST(pickup_census_tract AS VARCHAR), 11, '0') AS tract_id,
       CAST(month(trip_start_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS month
FROM taxi_trips
WHERE {" AND ".join(f"({test})" for _, test in _TRIP_RULES_SQL)}
"""

DROPOFF_FLOWS_SQL = f"""
SELECT tract_id AS pickup_tract_id,
       CASE WHEN dropoff_census_tract BETWEEN 0 AND 99999999999
            THEN lpad(CAST(dropoff_census_tract AS VARCHAR), 11, '0') END AS dropoff_tract_id,
       month, count(*) AS trip_count
FROM ({_KEPT_TRIPS_SQL})
GROUP BY ALL
"""

COMPANY_SHARE_BY_TRACT_SQL = f"""
SELECT tract_id, company, trip_count,
       CAST(trip_count AS DOUBLE) / sum(trip_count) OVER (PARTITION BY tract_id) AS share
FROM (SELECT tract_id, rtrim(lower(t.company), ' ') AS company, count(*) AS trip_count
      FROM ({_KEPT_TRIPS_SQL}) t GROUP BY ALL)
"""

PAYMENT_MIX_BY_TRACT_SQL = f"""
SELECT tract_id, month, payment_type, trip_count,
       CAST(trip_count AS DOUBLE) / sum(trip_count) OVER (PARTITION BY tract_id, month) AS share
FROM (SELECT tract_id, month, payment_type, count(*) AS trip_count FROM ({_KEPT_TRIPS_SQL}) GROUP BY ALL)
"""

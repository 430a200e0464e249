"""Raw trip cleaning and the reports that explain it.

A raw trip is kept when every rule in ``trip_rules`` holds. The same ordered
rule list drives the cleaning filter, the per-rule rejection counts and the
quarantine of dropped rows, so the three can never disagree.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility.functions.columns import (
    fails,
    safe_ratio,
    tract_id_from_number,
    tract_number,
    utc_instant,
    utc_month,
)
from mobility.schemas import (
    CLEAN_TRIP_SCHEMA,
    TRIP_DATASET,
    TRIP_REQUIRED_COLUMNS,
    conform_schema,
    require_columns,
)

# The analysed year: trips starting in [2017-01-01, 2018-01-01) UTC.
YEAR_START = datetime(2017, 1, 1, tzinfo=timezone.utc)
YEAR_END = datetime(2018, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class TripLimits:
    """Strict upper bounds and the speed window used to drop implausible trips."""

    max_seconds: float = 4 * 3600
    max_miles: float = 100.0
    max_total: float = 500.0
    min_speed_mph: float = 1.0
    max_speed_mph: float = 80.0


def start_instant(trips: DataFrame, ts: str = "trip_start_timestamp") -> Column:
    """The trip start as an instant; a start stored without a zone is read as UTC.

    A zoned timestamp is used as it is, so filters on it reach the Parquet scan.
    """
    return utc_instant(F.col(ts), trips.schema[ts].dataType)


def extract_time_range(
    trips: DataFrame, ts: str = "trip_start_timestamp", start=YEAR_START, end=YEAR_END
) -> DataFrame:
    """Rows with ``start <= ts < end``, all columns unchanged.

    Written as a range on the raw column, so Parquet receives it as pushed filters
    and can skip row groups.
    """
    column = start_instant(trips, ts)
    return trips.where((column >= F.lit(start)) & (column < F.lit(end)))


def speed_mph(miles: Column, seconds: Column) -> Column:
    """Miles per hour, ``miles / (seconds / 3600)``; NULL unless seconds > 0."""
    return F.when(seconds > 0, F.try_divide(miles, seconds / F.lit(3600.0)))


def trip_tract_id(trips: DataFrame, column: str = "pickup_census_tract") -> Column:
    """The pickup tract as 11-digit text, NULL when it is not a number in [0, 99999999999]."""
    number = tract_number(F.col(column), trips.schema[column].dataType)
    return tract_id_from_number(number)


def trip_rules(
    trips: DataFrame,
    start=YEAR_START,
    end=YEAR_END,
    limits: TripLimits = TripLimits(),
) -> list[tuple[str, Column]]:
    """The cleaning rules in their fixed order, as (name, test) pairs.

    A row passes a rule when its test is true; false or NULL fails it.
    """
    ts = start_instant(trips)
    seconds = F.col("trip_seconds")
    miles = F.col("trip_miles")
    fare = F.col("fare")
    tips = F.col("tips")
    total = F.col("trip_total")
    speed = speed_mph(miles, seconds)
    return [
        ("pickup_not_null", F.col("pickup_census_tract").isNotNull()),
        ("dropoff_not_null", F.col("dropoff_census_tract").isNotNull()),
        ("start_in_2017", (ts >= F.lit(start)) & (ts < F.lit(end))),
        ("seconds_positive", seconds > 0),
        ("miles_positive", miles > 0),
        ("fare_not_negative", fare >= 0),
        ("tips_not_negative", tips >= 0),
        ("total_positive", total > 0),
        ("total_at_least_fare", total >= fare),
        ("seconds_below_14400", seconds < limits.max_seconds),
        ("miles_below_100", miles < limits.max_miles),
        ("total_below_500", total < limits.max_total),
        ("speed_above_1", speed > limits.min_speed_mph),
        ("speed_below_80", speed < limits.max_speed_mph),
        ("tract_id_11_digits", trip_tract_id(trips).isNotNull()),
    ]


# Rules that test a trip's fields against the year and basic validity.
VALIDITY_RULES = (
    "pickup_not_null",
    "dropoff_not_null",
    "start_in_2017",
    "seconds_positive",
    "miles_positive",
    "fare_not_negative",
    "tips_not_negative",
    "total_positive",
    "total_at_least_fare",
)
# Rules that drop implausible trips: strict upper bounds and the speed window.
OUTLIER_RULES = (
    "seconds_below_14400",
    "miles_below_100",
    "total_below_500",
    "speed_above_1",
    "speed_below_80",
)


def _apply_rules(trips: DataFrame, names, start, end, limits) -> DataFrame:
    for name, test in trip_rules(trips, start, end, limits):
        if name in names:
            trips = trips.where(test)
    return trips


def filter_valid_trips(trips: DataFrame, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Trips with both tracts, a start in [start, end), positive time, distance and total,
    non-negative fare and tips, and a total at least the fare."""
    return _apply_rules(trips, VALIDITY_RULES, start, end, TripLimits())


def filter_trip_outliers(trips: DataFrame, limits: TripLimits = TripLimits()) -> DataFrame:
    """Trips under the duration, distance and total bounds, with a speed strictly inside the window."""
    return _apply_rules(trips, OUTLIER_RULES, YEAR_START, YEAR_END, limits)


def pad_tract_id(trips: DataFrame, column: str = "pickup_census_tract") -> DataFrame:
    """Adds ``tract_id``, the 11-digit text of ``column``, and drops rows where it does not fit."""
    return trips.withColumn("tract_id", trip_tract_id(trips, column)).where(F.col("tract_id").isNotNull())


def derive_month_tip_rate(trips: DataFrame) -> DataFrame:
    """Adds the UTC ``month`` of the start and ``tip_rate`` = tips / fare (NULL for a zero fare)."""
    return trips.withColumns(
        {"month": utc_month(start_instant(trips)), "tip_rate": safe_ratio("tips", "fare")}
    )


def clean_trips(
    trips: DataFrame, start=YEAR_START, end=YEAR_END, limits: TripLimits = TripLimits()
) -> DataFrame:
    """Valid trips of the year with an 11-digit pickup tract, UTC month and tip rate.

    No de-duplication: a repeated raw row stays repeated. Only filters and
    projections, so the plan has no shuffle and the range reaches the scan.
    """
    require_columns(trips, TRIP_REQUIRED_COLUMNS, TRIP_DATASET)
    kept = extract_time_range(trips, start=start, end=end)
    for _, test in trip_rules(trips, start, end, limits):
        kept = kept.where(test)
    projected = kept.select(
        trip_tract_id(trips).alias("tract_id"),
        start_instant(trips).alias("trip_start_timestamp"),
        utc_month(start_instant(trips)).alias("month"),
        F.col("trip_seconds").cast("double").alias("trip_seconds"),
        F.col("trip_miles").cast("double").alias("trip_miles"),
        F.col("fare").cast("double").alias("fare"),
        F.col("tips").cast("double").alias("tips"),
        F.col("trip_total").cast("double").alias("trip_total"),
        safe_ratio("tips", "fare").alias("tip_rate"),
    )
    return conform_schema(projected, CLEAN_TRIP_SCHEMA)


def trip_rejection_report(
    trips: DataFrame, start=YEAR_START, end=YEAR_END, limits: TripLimits = TripLimits()
) -> DataFrame:
    """Per rule, the raw rows failing it, plus ``kept`` for rows passing every rule.

    One global aggregate with partial counts per task; the result has one row per rule.
    """
    require_columns(trips, TRIP_REQUIRED_COLUMNS, TRIP_DATASET)
    rules = trip_rules(trips, start, end, limits)
    passes_all = F.lit(True)
    for _, test in rules:
        passes_all = passes_all & F.coalesce(test, F.lit(False))
    aggs = [F.count_if(fails(test)).alias(name) for name, test in rules]
    aggs.append(F.count_if(passes_all).alias("kept"))
    names = [name for name, _ in rules] + ["kept"]
    return trips.agg(*aggs).unpivot([], names, "rule", "n_failing")


def first_failed_rule(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule in order that the row fails, NULL when it passes all."""
    return F.coalesce(*[F.when(fails(test), F.lit(name)) for name, test in rules])


def quarantine_rejected_trips(
    trips: DataFrame, start=YEAR_START, end=YEAR_END, limits: TripLimits = TripLimits()
) -> DataFrame:
    """Every raw row that cleaning drops: its key, start time and first failing rule."""
    require_columns(trips, TRIP_REQUIRED_COLUMNS, TRIP_DATASET)
    reason = first_failed_rule(trip_rules(trips, start, end, limits))
    return (
        trips.select("unique_key", "trip_start_timestamp", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def pickup_tract_normalization(trips: DataFrame) -> DataFrame:
    """Each distinct raw pickup tract number, its 11-digit text id (or NULL) and row count.

    Partial aggregation absorbs busy tracts before the shuffle.
    """
    return (
        trips.where(F.col("pickup_census_tract").isNotNull())
        .groupBy("pickup_census_tract")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("pickup_census_tract", trip_tract_id(trips).alias("tract_id"), "n_rows")
    )


def duplicate_trip_records(trips: DataFrame, key: str = "unique_key") -> DataFrame:
    """Trip keys found in more than one raw row, with the copy count and whether copies agree.

    Copies are compared through two independent 64-bit fingerprints of the whole
    row (the columns hashed in both orders), so only the key and four longs per
    row are shuffled rather than whole rows. Spark's hash skips NULL fields, so
    the row's NULL pattern is hashed too; NaN hashes as one value. A false
    "identical" would need a simultaneous collision of both fingerprints.
    """
    columns = [F.col(c) for c in trips.columns]
    null_pattern = F.array(*[c.isNull() for c in columns])
    first = F.xxhash64(null_pattern, *columns)
    second = F.xxhash64(*reversed(columns), null_pattern)
    return (
        trips.select(F.col(key), first.alias("_h1"), second.alias("_h2"))
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.min("_h1").alias("_min1"),
            F.max("_h1").alias("_max1"),
            F.min("_h2").alias("_min2"),
            F.max("_h2").alias("_max2"),
        )
        .where(F.col("n_copies") > 1)
        .select(
            key,
            "n_copies",
            ((F.col("_min1") == F.col("_max1")) & (F.col("_min2") == F.col("_max2"))).alias(
                "all_identical"
            ),
        )
    )

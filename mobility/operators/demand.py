"""The tract-month demand table and the checks around it.

Trips are aggregated to (tract, month) before anything is joined, so every join
here sees at most one row per tract-month on the trip side, however many trips
a busy tract has. Partial aggregation in each task absorbs hot tracts before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobility.functions.columns import safe_ratio
from mobility.schemas import DEMAND_SCHEMA, conform_schema

AGGREGATE_COLUMNS = (
    "tract_id",
    "month",
    "trip_count",
    "avg_trip_miles",
    "avg_trip_minutes",
    "avg_trip_total",
    "avg_tip_rate",
    "total_revenue",
)


def aggregate_tract_month(clean: DataFrame) -> DataFrame:
    """One row per pickup tract and month of the clean trips, with their number, averages and revenue.

    Every trip weighs the same. A trip without a value, such as the tip rate of a
    free ride, is left out of that value's average only.
    """
    averages = {
        "avg_trip_miles": F.col("trip_miles"),
        "avg_trip_minutes": F.col("trip_seconds") / 60,
        "avg_trip_total": F.col("trip_total"),
        "avg_tip_rate": F.col("tip_rate"),
    }
    measures = [F.avg(value).alias(name) for name, value in averages.items()]
    measures += [F.count("*").alias("trip_count"), F.sum("trip_total").alias("total_revenue")]
    return clean.groupBy("tract_id", "month").agg(*measures).select(*AGGREGATE_COLUMNS)


def join_census(monthly: DataFrame, census: DataFrame, require_unique: bool = False) -> DataFrame:
    """Inner equi-join on ``tract_id``; a tract with k census rows gives k rows per month.

    No hint: the census side is one row per tract, and adaptive execution
    broadcasts it when its measured size is under the broadcast threshold,
    otherwise both sides are shuffled on the tract id. With ``require_unique``
    a tract id repeated in ``census`` raises instead of multiplying rows.
    """
    if require_unique:
        repeated = census.groupBy("tract_id").count().where(F.col("count") > 1).limit(5).collect()
        if repeated:
            raise ValueError(f"census tract ids repeat: {[r.tract_id for r in repeated]}")
    return monthly.join(census, on="tract_id", how="inner")


def sort_demand(demand: DataFrame) -> DataFrame:
    """Global order by tract id (as text), then month."""
    return demand.orderBy("tract_id", "month")


def normalize_demand(df: DataFrame) -> DataFrame:
    """Adds trips per resident and per household."""
    return df.withColumns(
        {
            "trips_per_capita": safe_ratio("trip_count", "total_pop"),
            "trips_per_household": safe_ratio("trip_count", "households"),
        }
    )


def build_demand(clean_trips: DataFrame, clean_census: DataFrame) -> DataFrame:
    """The 23-column tract-month demand table, in its fixed column order."""
    monthly = aggregate_tract_month(clean_trips)
    return conform_schema(normalize_demand(join_census(monthly, clean_census)), DEMAND_SCHEMA)


def census_key_counts(clean_census: DataFrame) -> DataFrame:
    """Clean census rows per tract id (one row per tract)."""
    return clean_census.groupBy("tract_id").agg(F.count(F.lit(1)).alias("n_census_rows"))


def demand_reconciliation(monthly: DataFrame, clean_census: DataFrame) -> DataFrame:
    """Per month: clean trips, those in tracts with census, trips in demand, and fan-out.

    Works on the tract-month aggregate rather than on trips: a tract-month's
    trips are matched when its tract has census rows, and counted once per
    census row in the demand table.
    """
    keyed = monthly.join(census_key_counts(clean_census), on="tract_id", how="left")
    matched = F.col("n_census_rows").isNotNull()
    return (
        keyed.groupBy("month")
        .agg(
            F.sum("trip_count").alias("clean_trips"),
            F.coalesce(F.sum(F.when(matched, F.col("trip_count"))), F.lit(0)).alias(
                "matched_trips"
            ),
            F.coalesce(
                F.sum(F.when(matched, F.col("trip_count") * F.col("n_census_rows"))), F.lit(0)
            ).alias("demand_trip_count"),
        )
        .withColumn("fanout_extra", F.col("demand_trip_count") - F.col("matched_trips"))
        .select(
            F.col("month").cast("int"),
            F.col("clean_trips").cast("long"),
            F.col("matched_trips").cast("long"),
            F.col("demand_trip_count").cast("long"),
            F.col("fanout_extra").cast("long"),
        )
    )


def monthly_demand_totals(demand: DataFrame) -> DataFrame:
    """Per month: demand rows, distinct tracts, trips and revenue, fan-out rows included."""
    return demand.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("tract_id").alias("n_tracts"),
        F.sum("trip_count").alias("trip_count"),
        F.sum("total_revenue").alias("total_revenue"),
    )


def demand_month_coverage(demand: DataFrame, months: int = 12) -> DataFrame:
    """Per demand tract: months present and the months 1..12 without a row, ascending.

    The month set per tract has at most twelve values, so gathering it is bounded.
    """
    present = F.collect_set(F.col("month"))
    return demand.groupBy("tract_id").agg(
        F.count_distinct("month").alias("n_months"),
        F.array_except(F.sequence(F.lit(1), F.lit(months)), present).alias("missing_months"),
    )


def demand_without_census(monthly: DataFrame, clean_census: DataFrame) -> DataFrame:
    """Tract-months with clean trips whose tract has no clean census row."""
    return monthly.join(
        clean_census.select("tract_id"), on="tract_id", how="left_anti"
    ).select("tract_id", "month", "trip_count")


def census_without_demand(clean_trips: DataFrame, clean_census: DataFrame) -> DataFrame:
    """Clean census tracts that no clean trip starts in, with their census row count.

    The trip side is reduced to distinct tract ids (partially, per task) first.
    """
    trip_tracts = clean_trips.select("tract_id").distinct()
    return census_key_counts(clean_census).join(trip_tracts, on="tract_id", how="left_anti")


def tract_hour_profile(clean_trips: DataFrame) -> DataFrame:
    """Per (tract_id, UTC hour of the start): clean trips and their share of the tract's trips.

    Trips are counted per (tract, hour) with partial aggregation; the tract
    totals come from a window over those 24 rows per tract, never over trips.
    """
    hour = F.pmod(F.floor(F.unix_seconds("trip_start_timestamp") / 3600), F.lit(24))
    counts = clean_trips.groupBy("tract_id", hour.alias("hour")).agg(F.count(F.lit(1)).alias("trip_count"))
    tract = Window.partitionBy("tract_id")
    return counts.select(
        "tract_id",
        F.col("hour").cast("int").alias("hour"),
        "trip_count",
        (F.col("trip_count") / F.sum("trip_count").over(tract)).alias("trip_share"),
    )


def tract_month_change(demand: DataFrame) -> DataFrame:
    """Per demand tract and month: trips, the previous month present in the panel and the change.

    The panel is sparse, so the previous row may be several months back;
    ``months_since_previous`` says how far. Repeated (tract, month) rows from
    census fan-out carry the same trips, so one row per tract-month is kept.
    Each window holds one tract's twelve months at most.
    """
    monthly = demand.groupBy("tract_id", "month").agg(F.max("trip_count").alias("trip_count"))
    order = Window.partitionBy("tract_id").orderBy("month")
    previous_month = F.lag("month").over(order)
    previous_trips = F.lag("trip_count").over(order)
    return monthly.select(
        "tract_id",
        "month",
        "trip_count",
        previous_month.alias("previous_month"),
        (F.col("month") - previous_month).alias("months_since_previous"),
        (F.col("trip_count") - previous_trips).alias("trip_change"),
        F.when(previous_trips > 0, F.col("trip_count") / previous_trips - 1).alias("trip_growth"),
    )

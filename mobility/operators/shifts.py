"""Working shifts of cabs, rebuilt from their trips.

Trips are first put together within each cab's day, with time on the road cut at
midnight, so that no task has to sort a busy cab's whole year. A day leaves a handful of parts at
most, and those of neighbouring days then join into shifts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobility.operators.trips import start_instant, trip_rules

DAY = 86_400
TRACT_RULES = ("pickup_not_null", "dropoff_not_null", "tract_id_11_digits")


def trips_of_any_tract(trips: DataFrame) -> DataFrame:
    """The raw trips that meet every cleaning rule but those on the two tracts."""
    for name, test in trip_rules(trips):
        if name not in TRACT_RULES:
            trips = trips.where(test)
    return trips


def _parts(rows: DataFrame, keys: list[str], gap: Column) -> DataFrame:
    """``rows`` with _part, which grows by one wherever at least ``gap`` seconds lie before a row's _from without cover."""
    order = Window.partitionBy(*keys).orderBy("_from", "_to")
    before = F.max("_to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce((F.col("_from") - before >= gap).cast("int"), F.lit(0))
    return rows.withColumns({"_before": before, "_new": new}).withColumn("_part", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))


def cab_shifts(trips: DataFrame, rest_hours: float = 8) -> DataFrame:
    """One row per shift of each cab: between two lie at least ``rest_hours`` without a trip, within one there is no such gap.

    Columns: taxi_id, shift_start, shift_end, n_trips, miles, revenue, busy_minutes with at least one trip under way, and
    idle_minutes, the rest. Trips meet every cleaning rule but those on tracts; rows with the same unique_key
    are one trip, and rows without a taxi_id are left out.
    """
    rest = F.lit(int(rest_hours * 3600))
    valid = trips_of_any_tract(trips).where("taxi_id is not null")
    start = F.unix_seconds(start_instant(trips))
    rows = valid.select("taxi_id", "unique_key", start.alias("_start"), (start + F.col("trip_seconds")).cast("long").alias("_end"), "trip_miles", "trip_total")
    rows = rows.dropDuplicates(["unique_key"])
    days = F.explode(F.sequence(F.expr(f"_start div {DAY}"), F.expr(f"(_end - 1) div {DAY}")))
    pieces = rows.withColumn("_day", days).withColumns(
        {"_from": F.greatest(F.col("_start"), F.col("_day") * DAY), "_to": F.least(F.col("_end"), (F.col("_day") + 1) * DAY)}
    )
    begins = F.col("_from") == F.col("_start")
    covered = F.greatest(F.col("_to") - F.greatest(F.col("_from"), F.coalesce("_before", "_from")), F.lit(0))
    of_day = _parts(pieces, ["taxi_id", "_day"], rest).groupBy("taxi_id", "_day", "_part").agg(
        F.min("_from").alias("_from"), F.max("_to").alias("_to"), F.sum(covered).alias("busy"),
        F.count_if(begins).alias("n"), F.sum(F.when(begins, F.col("trip_miles"))).alias("miles"), F.sum(F.when(begins, F.col("trip_total"))).alias("revenue"),
    ).drop("_part")
    shifts = _parts(of_day, ["taxi_id"], rest).groupBy("taxi_id", "_part").agg(
        F.min("_from").alias("_from"), F.max("_to").alias("_to"), F.sum("busy").alias("busy"),
        F.sum("n").alias("n_trips"), F.sum("miles").alias("miles"), F.sum("revenue").alias("revenue"),
    )
    return shifts.select(
        "taxi_id",
        F.timestamp_seconds("_from").alias("shift_start"),
        F.timestamp_seconds("_to").alias("shift_end"),
        "n_trips",
        F.col("miles").cast("double"),
        F.col("revenue").cast("double"),
        (F.col("busy") / 60).alias("busy_minutes"),
        ((F.col("_to") - F.col("_from") - F.col("busy")) / 60).alias("idle_minutes"),
    )

"""Where clean trips go, who drives them and how they are paid for, per pickup tract.

Every function counts trips per group in each task before the shuffle. Shares come from a
window over those counts, never over trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobility.operators.trips import (
    derive_month_tip_rate,
    filter_trip_outliers,
    filter_valid_trips,
    pad_tract_id,
    trip_tract_id,
)


def kept_trips(trips: DataFrame) -> DataFrame:
    """The raw trips that the cleaning keeps, with all their columns, ``tract_id`` and ``month``."""
    return derive_month_tip_rate(pad_tract_id(filter_trip_outliers(filter_valid_trips(trips))))


def dropoff_flows(trips: DataFrame) -> DataFrame:
    """Trips per pickup tract, drop-off tract and month; a drop-off tract that isn't an 11-digit number is NULL."""
    return (
        kept_trips(trips)
        .groupBy(
            F.col("tract_id").alias("pickup_tract_id"),
            trip_tract_id(trips, "dropoff_census_tract").alias("dropoff_tract_id"),
            "month",
        )
        .agg(F.count("*").alias("trip_count"))
    )


def _with_share(trips: DataFrame, whole: Sequence[str], part: Column) -> DataFrame:
    """Trips per ``part`` of each group ``whole``, and their share of that group's trips."""
    counts = trips.groupBy(*whole, part).agg(F.count("*").alias("trip_count"))
    total = F.sum("trip_count").over(Window.partitionBy(*whole))
    return counts.withColumn("share", F.col("trip_count") / total)


def company_shares(trips: DataFrame) -> DataFrame:
    """Each company's share of a pickup tract's trips.

    Names count as one when they differ only in case or trailing spaces. Trips without a company are a group of their own.
    """
    return _with_share(kept_trips(trips), ["tract_id"], F.rtrim(F.lower("company")).alias("company"))


def payment_shares(trips: DataFrame) -> DataFrame:
    """Each payment type's share of a pickup tract's trips in a month."""
    return _with_share(kept_trips(trips), ["tract_id", "month"], F.col("payment_type"))

"""Demand including the trips whose pickup tract is hidden."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility.functions.columns import utc_month
from mobility.operators.shifts import trips_of_any_tract
from mobility.operators.trips import start_instant, trip_tract_id


def demand_with_hidden_pickups(trips: DataFrame) -> DataFrame:
    """(tract_id, month, located_trips, hidden_trips, estimated_trips) for each tract and month with located trips.

    Trips meet every cleaning rule but those on tracts. One without a pickup tract is spread over tracts in
    proportion to the located trips of its month that end in the same tract, or to all of the month if none does; unknown
    drop-off tracts count as one tract. Trips are counted per tract pair and month before anything is joined.
    """
    valid = trips_of_any_tract(trips).where(F.col("pickup_census_tract").isNull() | trip_tract_id(trips).isNotNull())
    counts = valid.groupBy(trip_tract_id(trips).alias("tract_id"), utc_month(start_instant(trips)).alias("month"), F.col("dropoff_census_tract").alias("_to")).agg(F.count("*").alias("_n"))
    located, hidden = counts.where("tract_id is not null"), counts.where("tract_id is null").select("month", "_to", F.col("_n").alias("_hidden"))
    per_route = located.groupBy("month", "_to").agg(F.sum("_n").alias("_all"))
    same = [F.col("h.month") == F.col("r.month"), F.col("h._to").eqNullSafe(F.col("r._to"))]
    rates = hidden.alias("h").join(per_route.alias("r"), same, "left").select("h.month", "h._to", "_hidden", "_all")
    # Hidden trips for each located one: by route, and by month for routes without located trips.
    by_route = located.alias("h").join(rates.where("_all is not null").alias("r"), same, "left").select("h.tract_id", "h.month", "h._n", F.expr("coalesce(_n * _hidden / _all, 0D)").alias("_share"))
    tracts = by_route.groupBy("tract_id", "month").agg(F.sum("_n").alias("located_trips"), F.sum("_share").alias("_share"))
    of_month = located.groupBy("month").agg(F.sum("_n").alias("_month_trips"))
    others = rates.where("_all is null").groupBy("month").agg(F.sum("_hidden").alias("_others"))
    found = tracts.join(of_month.join(others, "month", "left"), "month")
    hidden_trips = F.expr("_share + coalesce(located_trips * _others / _month_trips, 0D)")
    return found.select("tract_id", "month", "located_trips", hidden_trips.alias("hidden_trips"), (F.col("located_trips") + hidden_trips).alias("estimated_trips"))

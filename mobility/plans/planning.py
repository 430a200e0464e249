"""Jobs for planning the service: where demand clusters, how tracts compare, where and how cabs work."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from mobility.operators import fares, flows, forecast, hidden, levels, mix, neighbours, places, segments, shifts, views
from mobility.plans import inputs
from mobility.session import new_work_dir
from mobility.sources.parquet import write_and_reopen

logger = logging.getLogger(__name__)

TRAITS = ("avg_log_trips_per_capita", "avg_median_income", "avg_bachelors_rate", "avg_no_car_share", "avg_transit_share")


def demand_hot_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracts around which taxi demand is higher or lower than chance would have it."""
    marks = views.view_demand_map(inputs.stored_demand(spark, tables_dir), inputs.boundaries(spark, tables_dir))
    return neighbours.hot_spots(marks, "geoid10", "avg_log_trips_per_household")


def tract_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four segments of tracts with alike residents and demand."""
    marks = views.view_income_demand(inputs.stored_demand(spark, tables_dir)).select("tract_id", *TRAITS)
    return segments.segment_by_traits(marks, TRAITS).select("tract_id", "segment", *TRAITS)


def trips_outside_their_tract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips picked up outside the tract that they are booked under, by both tracts."""
    return places.trips_outside_their_tract(inputs.raw_trips(spark, tables_dir), inputs.boundaries(spark, tables_dir))


def cab_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cab's working shifts, with trips, miles, revenue and idle time."""
    return shifts.cab_shifts(inputs.raw_trips(spark, tables_dir))


def tract_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracts by how often a cab ends up there if it keeps taking typical trips."""
    return flows.flow_rank(mix.dropoff_flows(inputs.raw_trips(spark, tables_dir)))


def demand_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days with a lasting level of demand, per tract."""
    return levels.level_shifts(inputs.clean_trips(spark, tables_dir))


def fare_quantiles_by_area(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """What a ride from each community area typically cost in the year, from the monthly summaries that this stores."""
    target = output_dir or new_work_dir(spark, "fare_sketches")
    return fares.fare_quantiles(write_and_reopen(spark, fares.fare_sketches(inputs.raw_trips(spark, tables_dir)), target))


def demand_with_hidden_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tract's monthly trips, with a share of those whose pickup tract is hidden."""
    return hidden.demand_with_hidden_pickups(inputs.raw_trips(spark, tables_dir))


def forecast_tract_demand(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each tract's trips on the days of December, foretold from the months before, beside what they were.

    Logs the forecast's error, and those of the tract's mean day in November and in the year so far, as a warning if one
    of these foretells better and else as information; ``forecast.forecast_errors`` returns them.
    """
    found = write_and_reopen(spark, forecast.forecast_days(inputs.clean_trips(spark, tables_dir)), output_dir or new_work_dir(spark, "forecast"))
    errors = {r.method: r.error for r in forecast.forecast_errors(found).collect()}
    best = min((e for e in errors.values() if e is not None), default=None)
    logger.log(logging.INFO if errors["forecast_trips"] == best else logging.WARNING, "errors of the daily forecast: %s", errors)
    return found.select("tract_id", "day", "forecast_trips", "actual_trips")

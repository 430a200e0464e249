"""Forecasts of a tract's daily trips from its own history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobility.functions.columns import utc_month

YEAR = 2017


def _daily(clean: DataFrame) -> DataFrame:
    """(tract_id, month, day, n): clean trips by UTC day, counted before anything else."""
    day = F.to_date(F.to_utc_timestamp("trip_start_timestamp", F.current_timezone()))
    return clean.select("tract_id", utc_month("trip_start_timestamp").alias("month"), day.alias("day")).groupBy("tract_id", "month", "day").agg(F.count("*").alias("n"))


def _history(daily: DataFrame, until: int) -> DataFrame:
    """(tract_id, month, n, before, last) for every month from February to ``until``: a tract's trips a day in it, in all earlier months and
    in the one before. A tract counts in every month, with or without trips."""
    lengths = F.dayofmonth(F.last_day(F.make_date(F.lit(YEAR), "month", F.lit(1))))
    months = daily.select("tract_id").distinct().withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(until))))
    totals = months.join(daily.groupBy("tract_id", "month").agg(F.sum("n").alias("n")), ["tract_id", "month"], "left").fillna(0, "n").withColumn("days", lengths)
    order = Window.partitionBy("tract_id").orderBy("month")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    found = totals.select(
        "tract_id", "month", "days", (F.col("n") / F.col("days")).alias("n"),
        (F.sum("n").over(earlier) / F.sum("days").over(earlier)).alias("before"), F.lag(F.col("n") / F.col("days")).over(order).alias("last"),
    )
    return found.where("month > 1")


def forecast_days(clean: DataFrame, month: int = 12) -> DataFrame:
    """(tract_id, day, forecast_trips, actual_trips, recent_mean, long_mean) for every day of ``month`` and tract with earlier trips.

    The forecast lies between a tract's mean day in the month before and in the whole year so far. How much the last month
    counts is learnt from all earlier months: the weight with which it would have foretold them best. Nothing
    from ``month`` on takes part in a forecast. The two means are there to compare with.
    """
    daily = _daily(clean)
    past = daily.where(F.col("month") < month)
    learnt = _history(past, month - 1)
    step, weight = F.col("last") - F.col("before"), F.col("days") / (1 + F.col("before"))
    fit = learnt.agg(F.sum(weight * step * (F.col("n") - F.col("before"))), F.sum(weight * step * step)).first()
    share = min(max(fit[0] / fit[1], 0.0), 1.0) if fit[1] else 0.0
    # The month itself has no trips in ``past``; only its two means are used.
    means = _history(past, month).where(F.col("month") == month).select("tract_id", F.col("last").alias("recent_mean"), F.col("before").alias("long_mean"))
    first = F.make_date(F.lit(YEAR), F.lit(month), F.lit(1))
    days = means.withColumn("day", F.explode(F.sequence(first, F.last_day(first))))
    actual = daily.where(F.col("month") == month).select("tract_id", "day", F.col("n").alias("actual_trips"))
    forecast = F.col("long_mean") + share * (F.col("recent_mean") - F.col("long_mean"))
    found = days.join(actual, ["tract_id", "day"], "left").fillna(0, "actual_trips")
    return found.select("tract_id", "day", forecast.alias("forecast_trips"), "actual_trips", "recent_mean", "long_mean")


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """(method, error) of the forecast and of both means: the mean squared difference from the actual trips, each divided by 1 + the tract's mean day."""
    def error(value: str):
        return F.avg((F.col(value) - F.col("actual_trips")) ** 2 / (1 + F.col("long_mean"))).alias(value)

    methods = ["forecast_trips", "recent_mean", "long_mean"]
    return forecast.agg(*[error(m) for m in methods]).unpivot([], methods, "method", "error")

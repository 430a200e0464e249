"""Days on which a tract's demand changed to a lasting new level."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_DAY = date(2017, 1, 1)
DAYS = 365
LEAST_DAYS = 14


def divide(series: np.ndarray, least: int = LEAST_DAYS) -> list[int]:
    """Where the runs of the cheapest division begin, each at least ``least`` values long.

    A division costs the squared differences from each run's mean and, for every run, 3 ln(n) times the series' noise:
    half the mean squared difference between successive values. Dynamic programming over the end of the last run.
    """
    n = len(series)
    noise = float(np.mean(np.diff(series) ** 2)) / 2 if n > 1 else 0.0
    if not noise or n < 2 * least:
        return [0]
    series = series - series.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (series, series**2))
    best, before = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0.0
    for end in range(least, n + 1):
        start = np.arange(end - least + 1)
        cost = best[start] + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        before[end] = int(cost.argmin())
        best[end] = cost[before[end]] + 3 * np.log(n) * noise
    starts = [n]
    while starts[-1]:
        starts.append(int(before[starts[-1]]))
    return starts[:0:-1]


def level_shifts(clean: DataFrame, first_day: date = FIRST_DAY, days: int = DAYS) -> DataFrame:
    """(tract_id, first_day, last_day, mean_trips) of each run of days with a level of its own, without gaps from ``first_day`` on.

    ``clean`` has cleaned trips. They are counted per tract and UTC day first; days without trips count 0. So a group is a
    tract's year of at most ``days`` rows, however many trips it has.
    """
    day = F.unix_date(F.to_date(F.to_utc_timestamp("trip_start_timestamp", F.current_timezone())))
    number = day - F.unix_date(F.lit(first_day))
    daily = clean.select("tract_id", number.alias("day")).where(F.col("day").between(0, days - 1)).groupBy("tract_id", "day").agg(F.count("*").alias("trips"))

    def runs(group: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(days)
        series[group["day"]] = group["trips"]
        starts = divide(series)
        ends = [*starts[1:], days]
        rows = [(group["tract_id"].iloc[0], first_day + timedelta(a), first_day + timedelta(b - 1), float(series[a:b].mean())) for a, b in zip(starts, ends)]
        return pd.DataFrame(rows, columns=["tract_id", "first_day", "last_day", "mean_trips"])

    # Few rows, but much to compute for each tract: a fixed number keeps them from being put together in one task.
    parts = int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return daily.repartition(parts, "tract_id").groupBy("tract_id").applyInPandas(runs, "tract_id string, first_day date, last_day date, mean_trips double")

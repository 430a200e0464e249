"""What rides cost, from small stored summaries that can be merged for any span of months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility.operators.mix import kept_trips

# Accuracy of the sketches: ranks are off by well under 1% of the trips.
SKETCH_SIZE = 1024
QUANTILES = (("p10", 0.1), ("p50", 0.5), ("p90", 0.9))


def fare_sketches(trips: DataFrame) -> DataFrame:
    """(pickup_community_area, month, n, fares): the clean trips' number and a quantile sketch of their totals.

    The sketches are built in every task and merged after the shuffle, so a busy area costs one small row per task.
    """
    return kept_trips(trips).groupBy("pickup_community_area", "month").agg(F.count("*").alias("n"), F.kll_sketch_agg_double("trip_total", F.lit(SKETCH_SIZE)).alias("fares"))


def fare_quantiles(sketches: DataFrame, months: tuple[int, int] = (1, 12), quantiles: Sequence[tuple[str, float]] = QUANTILES) -> DataFrame:
    """Per community area, the number of trips and fare quantiles over ``months``, first and last included, from stored sketches alone."""
    merged = sketches.where(F.col("month").between(*months)).groupBy("pickup_community_area").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("fares").alias("fares"))
    return merged.select("pickup_community_area", "n", *[F.kll_sketch_get_quantile_double("fares", F.lit(q)).alias(name) for name, q in quantiles])

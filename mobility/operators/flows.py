"""Where cabs end up when they keep taking typical trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility.session import checkpoint_root


def flow_rank(flows: DataFrame, stay: float = 0.85, tolerance: float = 1e-6, most_steps: int = 200) -> DataFrame:
    """(tract_id, flow_rank): the share of moves that end in each place in the long run.

    ``flows`` has (pickup_tract_id, dropoff_tract_id, trip_count). With probability ``stay`` a cab takes a trip from its
    place, to each drop-off tract in proportion to the trips; otherwise, and from places without trips, it goes
    anywhere. Flows without a drop-off tract are left out. The shares are moved along the flows, by a join and a grouped
    sum a step, until none changes by more than ``tolerance`` of its value.
    """
    spark = flows.sparkSession
    checkpoint_root(spark)
    counts = flows.where("dropoff_tract_id is not null and trip_count > 0").groupBy(F.col("pickup_tract_id").alias("a"), F.col("dropoff_tract_id").alias("b")).agg(F.sum("trip_count").alias("n"))
    counts = counts.checkpoint()
    leaving = counts.groupBy("a").agg(F.sum("n").alias("all"))
    edges = counts.join(leaving, "a").select("a", "b", (F.col("n") / F.col("all")).alias("share")).checkpoint()
    places = edges.select(F.explode(F.array("a", "b")).alias("tract_id")).distinct()
    n = places.count()
    if not n:
        return spark.createDataFrame([], "tract_id string, flow_rank double")
    ranks = places.withColumn("flow_rank", F.lit(1.0 / n)).checkpoint()
    for _ in range(most_steps):
        arriving = edges.join(ranks, F.col("a") == F.col("tract_id")).groupBy("b").agg(F.sum(F.col("flow_rank") * F.col("share") * stay).alias("arriving"))
        moved = ranks.join(arriving, F.col("tract_id") == F.col("b"), "left").select("tract_id", F.col("flow_rank").alias("before"), F.coalesce("arriving", F.lit(0.0)).alias("arriving"))
        moved = moved.checkpoint()
        # What doesn't arrive by a trip is spread over all places.
        spread = (1 - moved.agg(F.sum("arriving")).first()[0]) / n
        ranks = moved.select("tract_id", (F.col("arriving") + spread).alias("flow_rank"))
        if moved.agg(F.max(F.abs(F.col("arriving") + spread - F.col("before")) / (F.col("arriving") + spread))).first()[0] <= tolerance:
            break
    return ranks

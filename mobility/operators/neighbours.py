"""Nearest neighbours on the globe, and where high or low values cluster.

Places are points of the unit sphere in space, dealt into cubes. Whatever lies
nearer to a place than the side of a cube is in its own cube or one of the 26 around it, so
an equi-join on cubes finds it. Places that have too few neighbours that near are
searched again with larger cubes. No step compares all places with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobility.session import checkpoint_root

# Neighbours that one cube is first laid out for, per neighbour asked for.
SPARE = 3
# Distances, in radians, that differ by less are equal: about 6 micrometres on the ground.
DIGITS = 12


def on_sphere(longitude: Column, latitude: Column) -> dict[str, Column]:
    """The point of the unit sphere as columns _x, _y and _z."""
    lon, lat = F.radians(longitude), F.radians(latitude)
    return {"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)}


def _first_side(places: DataFrame, k: int) -> float:
    """A cube's side that gives most places ``k`` neighbours, were they spread evenly."""
    spread = places.agg(F.count("*"), *[F.coalesce(F.max(c) - F.min(c), F.lit(0.0)) for c in ("_x", "_y", "_z")]).first()
    widest = sorted(spread[1:])[1:]
    area = max(widest[0], 1e-9) * max(widest[1], 1e-9)
    return min(max((SPARE * (k + 1) * area / max(spread[0], 1)) ** 0.5, 1e-9), 2.0)


def nearest(places: DataFrame, key: str, k: int) -> DataFrame:
    """(key, neighbour, distance): the ``k`` other places nearest to each by great circle, or all if they are fewer.

    ``places`` has unique ``key``s with longitude and latitude in degrees, none of them NULL. Distances are angles in
    radians; at equal distance the smaller key comes first.
    """
    checkpoint_root(places.sparkSession)
    points = places.select(F.col(key).alias("_key"), *[c.alias(n) for n, c in on_sphere(F.col("longitude"), F.col("latitude")).items()]).checkpoint()
    side, left, found = _first_side(points, k), points, None
    while True:
        cubes = {f"_c{c}": F.floor(F.col(c) / side) for c in ("_x", "_y", "_z")}
        around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
        near = left.withColumns(cubes)
        for c in cubes:
            near = near.withColumn("_step", F.explode(around)).withColumn(c, F.col(c) + F.col("_step")).drop("_step")
        others = points.withColumns(cubes).select(F.col("_key").alias("_other"), *[F.col(c).alias(f"o{c}") for c in ("_x", "_y", "_z")], *cubes)
        chord = F.sqrt(sum((F.col(c) - F.col(f"o{c}")) ** 2 for c in ("_x", "_y", "_z")))
        pairs = near.join(others, list(cubes)).where("_key != _other").select("_key", "_other", chord.alias("_chord"))
        pairs = pairs.withColumn("distance", F.round(2 * F.asin(F.least(F.col("_chord") / 2, F.lit(1.0))), DIGITS))
        ranked = pairs.withColumn("_rank", F.row_number().over(Window.partitionBy("_key").orderBy("distance", "_other"))).where(F.col("_rank") <= k)
        # Beyond one side, a nearer place may lie outside the cubes searched. From 2 on, they hold the whole sphere.
        ranked = ranked.withColumn("_sure", F.count_if(F.col("_chord") < side * (1 - 1e-9)).over(Window.partitionBy("_key")) == k) if side < 2 else ranked.withColumn("_sure", F.lit(True))
        ranked = ranked.checkpoint()
        sure = ranked.where("_sure").select(F.col("_key").alias(key), F.col("_other").alias("neighbour"), "distance")
        found = sure if found is None else found.unionByName(sure)
        if side >= 2:
            return found
        left = left.join(ranked.where("_sure").select("_key").distinct(), "_key", "left_anti")
        if left.isEmpty():
            return found
        side = min(4 * side, 2.0)


def hot_spots(marks: DataFrame, key: str, value: str, k: int = 8) -> DataFrame:
    """How far the mean of ``value`` around each mark lies from that of all marks.

    A neighbourhood is a mark and its ``k`` nearest others. z_score measures its mean in standard errors of a mean of as
    many marks drawn at random: high scores are hot spots, low ones cold spots. It is NULL where all marks have the same
    value or are in the neighbourhood. Marks need longitude and latitude; those without them are left out.
    """
    marks = marks.where("longitude is not null and latitude is not null").select(key, "longitude", "latitude", F.col(value).alias("_value"))
    n, mean, spread, low, high = marks.agg(F.count("*"), F.avg("_value"), F.stddev_pop("_value"), F.min("_value"), F.max("_value")).first()
    values = marks.select(F.col(key).alias("neighbour"), "_value")
    around = nearest(marks, key, k).select(key, "neighbour").unionByName(marks.select(key, F.col(key).alias("neighbour")))
    found = around.join(values, "neighbour").groupBy(key).agg(F.avg("_value").alias("neighbourhood_mean"), F.count("*").alias("_k"))
    if not n or low == high:
        score = F.lit(None).cast("double")
    else:
        error = F.lit(spread) * F.sqrt((F.lit(n) - F.col("_k")) / (F.col("_k") * F.lit(n - 1)))
        score = F.when(F.col("_k") < n, (F.col("neighbourhood_mean") - F.lit(mean)) / error)
    return found.select(key, "neighbourhood_mean", score.alias("z_score"))

"""Finds the tract that a point lies in, by joining points and polygons on the cells of a grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility.operators.mix import kept_trips

# Side of a grid cell in degrees: about the size of a city tract.
CELL = 0.02

# Whether a ring is crossed an odd number of times by a ray from (px, py) to the right.
_CROSSED = """size(filter(sequence(1, greatest(size({ring}), 2) - 1), i ->
    coalesce((get({ring}, i - 1).y > py) != (get({ring}, i).y > py)
    and px < (get({ring}, i - 1).x - get({ring}, i).x) * try_divide(py - get({ring}, i).y, get({ring}, i - 1).y - get({ring}, i).y) + get({ring}, i).x, false))) % 2 = 1"""


def _inside() -> Column:
    """Whether (px, py) is inside the first ring of ``polygon`` and outside all others."""
    first, hole = _CROSSED.format(ring="get(polygon, 0)"), _CROSSED.format(ring="r")
    return F.expr(f"{first} and not exists(slice(polygon, 2, size(polygon)), r -> {hole})")


def tract_polygons(boundaries: DataFrame) -> DataFrame:
    """(geoid10, polygon): one row per polygon with a ring. Points with a NULL coordinate are left out, and every ring is closed."""
    known = "transform(transform(polygon, r -> filter(r, p -> p.x is not null and p.y is not null)), r -> concat(r, slice(r, 1, 1)))"
    polygons = boundaries.select("geoid10", F.explode("geometry").alias("polygon")).where("size(polygon) > 0")
    return polygons.withColumn("polygon", F.expr(known))


def containing_tracts(points: DataFrame, boundaries: DataFrame, cell: float = CELL) -> DataFrame:
    """(px, py, tracts): the sorted tracts that hold each distinct point (px, py); points in no tract are left out.

    A polygon takes part once for each grid cell that its bounding box touches, so a point meets only the polygons near it.
    """
    polygons = tract_polygons(boundaries)

    def cells(axis: str) -> Column:
        low, high = (F.expr(f"array_{end}(transform(polygon[0], p -> p.{axis}))") for end in ("min", "max"))
        return F.explode(F.sequence(F.floor(low / cell), F.floor(high / cell)))

    spread = polygons.where("size(polygon[0]) > 0").withColumn("_cx", cells("x")).withColumn("_cy", cells("y"))
    points = points.select("px", "py").distinct().withColumns({"_cx": F.floor(F.col("px") / cell), "_cy": F.floor(F.col("py") / cell)})
    held = points.join(spread, ["_cx", "_cy"]).where(_inside())
    return held.groupBy("px", "py").agg(F.sort_array(F.collect_set("geoid10")).alias("tracts"))


def trips_outside_their_tract(trips: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Clean trips whose pickup point isn't in their tract, counted by that tract and the one that the point lies in.

    located_tract_id is the smallest of several tracts, or NULL. Trips without a point, and those of a tract without a
    polygon, can't be judged and are left out. Trips are counted per tract and point before anything is joined.
    """
    points = kept_trips(trips).select("tract_id", F.col("pickup_centroid_longitude").alias("px"), F.col("pickup_centroid_latitude").alias("py"))
    counted = points.where("px is not null and py is not null and not isnan(px) and not isnan(py)").groupBy("tract_id", "px", "py").agg(F.count("*").alias("n"))
    judged = counted.join(tract_polygons(boundaries).select(F.col("geoid10").alias("tract_id")).distinct(), "tract_id", "left_semi")
    located = judged.join(containing_tracts(judged, boundaries), ["px", "py"], "left")
    apart = located.where("not coalesce(array_contains(tracts, tract_id), false)")
    return apart.groupBy("tract_id", F.expr("get(tracts, 0)").alias("located_tract_id")).agg(F.sum("n").alias("trip_count"))

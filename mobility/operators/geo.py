"""Tract boundaries: relating demand to shapes, and map geometry.

Boundaries relate to demand by an attribute join on the tract id, not a
spatial join. A tract may have several boundary rows (pieces of its shape) or
none; every function here first reduces boundaries to one row per tract, so a
boundary row can never multiply demand rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Polygons, each a list of closed rings of (x, y) = (longitude, latitude) points.
GEOMETRY_TYPE = T.ArrayType(
    T.ArrayType(
        T.ArrayType(T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())]))
    )
)


def scan_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Reads tract boundaries; geometry stored as JSON text is parsed into nested point arrays."""
    boundaries = spark.read.parquet(path)
    if isinstance(boundaries.schema["geometry"].dataType, T.StringType):
        boundaries = boundaries.withColumn("geometry", F.from_json("geometry", GEOMETRY_TYPE))
    return boundaries


def boundary_keys(boundaries: DataFrame, key: str = "geoid10") -> DataFrame:
    """Distinct boundary tract ids."""
    return boundaries.select(F.col(key).alias("geoid10")).where(F.col("geoid10").isNotNull()).distinct()


def relate_boundaries(demand: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Adds ``geoid10``: the row's tract id when a boundary row has it (exact text), else NULL."""
    keys = boundary_keys(boundaries)
    return demand.join(keys, demand["tract_id"] == keys["geoid10"], "left")


def tract_geometry(boundaries: DataFrame) -> DataFrame:
    """One multipolygon per tract with its bounding box and centre as a map position.

    The box and polygon count are computed per boundary row and merged with
    partial aggregation; only the polygons themselves are gathered per tract,
    since the output holds them in one row. They are sorted for a stable
    order. The centre is the middle of the bounding box of all points (NULL
    coordinates skipped); all are NULL when the tract has no point.
    """
    points = F.flatten(F.flatten(F.col("geometry")))
    xs = F.transform(points, lambda p: p["x"])
    ys = F.transform(points, lambda p: p["y"])
    per_row = boundaries.select(
        "geoid10",
        "geometry",
        F.coalesce(F.array_size("geometry"), F.lit(0)).alias("_polygons"),
        F.array_min(xs).alias("_min_x"),
        F.array_max(xs).alias("_max_x"),
        F.array_min(ys).alias("_min_y"),
        F.array_max(ys).alias("_max_y"),
    )
    gathered = per_row.groupBy("geoid10").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("_polygons").cast("long").alias("n_polygons"),
        F.min("_min_x").alias("min_x"),
        F.max("_max_x").alias("max_x"),
        F.min("_min_y").alias("min_y"),
        F.max("_max_y").alias("max_y"),
        F.flatten(F.sort_array(F.collect_list("geometry"))).alias("geometry"),
    )
    return gathered.select(
        "geoid10",
        "n_rows",
        "n_polygons",
        "min_x",
        "max_x",
        "min_y",
        "max_y",
        ((F.col("min_x") + F.col("max_x")) / 2).alias("longitude"),
        ((F.col("min_y") + F.col("max_y")) / 2).alias("latitude"),
        "geometry",
    )


def boundary_attributes(boundaries: DataFrame) -> DataFrame:
    """Per boundary tract: smallest non-NULL community area and whether any row has a shape.

    The smallest area is taken from the tract's set of areas (a handful of
    values), which keeps the aggregation hash-based; a plain ``min`` over text
    would force a sort-based aggregation.
    """
    return boundaries.groupBy("geoid10").agg(
        F.array_min(F.collect_set("commarea")).alias("commarea"),
        F.bool_or(F.col("geometry").isNotNull()).alias("has_shape"),
    )


def demand_with_boundaries(demand: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Each demand row with its boundary id, community area and shape flag; unmatched rows stay."""
    attrs = boundary_attributes(boundaries)
    return demand.join(attrs, demand["tract_id"] == attrs["geoid10"], "left").withColumn(
        "has_shape", F.coalesce(F.col("has_shape"), F.lit(False))
    )


def community_area_demand(demand: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Demand rolled up to (community area, month); tracts without an area form the NULL group."""
    related = demand_with_boundaries(demand, boundaries)
    return related.groupBy("commarea", "month").agg(
        F.count_distinct("tract_id").alias("n_tracts"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("trip_count").alias("trip_count"),
        F.sum("total_revenue").alias("total_revenue"),
    )


def boundary_quality_report(boundaries: DataFrame) -> DataFrame:
    """Tracts with repeated boundary rows or a row without a shape."""
    has_shape = F.col("geometry").isNotNull()
    return (
        boundaries.groupBy("geoid10")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(~has_shape).alias("n_null_geometry"),
            F.coalesce(
                F.sum(F.when(has_shape, F.size("geometry"))).cast("long"), F.lit(0).cast("long")
            ).alias("n_polygons"),
        )
        .where((F.col("n_rows") > 1) | (F.col("n_null_geometry") > 0))
    )


def tracts_without_boundary(demand: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Demand tracts with no boundary row, with their demand rows and trips."""
    per_tract = demand.groupBy("tract_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("trip_count").alias("trip_count")
    )
    keys = boundary_keys(boundaries)
    return per_tract.join(keys, per_tract["tract_id"] == keys["geoid10"], "left_anti")

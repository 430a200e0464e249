"""The dashboard views as DataFrame queries over the demand table.

Each view derives row-level fields (log rates, bins, the boundary id), groups
the demand rows into marks at its own grain, and keeps marks whose averages
fall in the shared ranges. Means are unweighted over demand rows. Every view
takes extra grouping keys in ``by`` (for example a selection id), so the same
code evaluates a view once, or once per saved selection, in a single job.

Order of evaluation: row fields, boundary relation, row filters and
selections, aggregation to marks, mark filters, then trends, box summaries or
geometry.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility.functions.columns import fixed_bin, in_range_or_null, log_offset
from mobility.operators.geo import relate_boundaries, tract_geometry

# Bin widths of the car-share and no-car-share views.
CAR_BIN_WIDTH = 0.05
NO_CAR_BIN_WIDTH = 0.128

# The dashboard's saved mark ranges, inclusive, tested on each mark's averages.
SHARED_RANGES: dict[str, tuple[float, float]] = {
    "avg_median_income": (10980.0, 160833.0),
    "avg_no_car_share": (0.01320361362056984, 0.74773413897280971),
    "avg_transit_share": (0.045104086353122595, 0.7142857142857143),
}

# Month filter applied to rows before aggregation: 1..12 or NULL.
MONTH_RANGE = (1, 12)


def with_view_fields(demand: DataFrame) -> DataFrame:
    """Adds log trips per capita and per household (base 10, +0.01) and the two bins."""
    return demand.withColumns(
        {
            "log_trips_per_capita": log_offset("trips_per_capita"),
            "log_trips_per_household": log_offset("trips_per_household"),
            "car_bin": fixed_bin("car_share", CAR_BIN_WIDTH),
            "no_car_bin": fixed_bin("no_car_share", NO_CAR_BIN_WIDTH),
        }
    )


def demand_view_fields(demand: DataFrame) -> DataFrame:
    """Each demand row's key, shares and the view fields."""
    return with_view_fields(demand).select(
        "tract_id",
        "month",
        "car_share",
        "no_car_share",
        "log_trips_per_capita",
        "log_trips_per_household",
        "car_bin",
        "no_car_bin",
    )


def filter_month(rows: DataFrame, low: int = MONTH_RANGE[0], high: int = MONTH_RANGE[1]) -> DataFrame:
    """Row filter: month in [low, high] or NULL."""
    return rows.where(in_range_or_null("month", low, high))


def shared_measures() -> dict[str, Column]:
    """The three averages every view computes for the shared ranges."""
    return {
        "avg_median_income": F.avg("median_income"),
        "avg_no_car_share": F.avg("no_car_share"),
        "avg_transit_share": F.avg("transit_share"),
    }


def filter_marks(
    marks: DataFrame, ranges: Mapping[str, tuple[float, float] | None] = SHARED_RANGES
) -> DataFrame:
    """Keeps marks whose measures lie in their inclusive ranges; a NULL measure drops the mark.

    A range given as ``None`` is disabled.
    """
    for name, bounds in ranges.items():
        if bounds is not None:
            marks = marks.where(F.col(name).between(bounds[0], bounds[1]))
    return marks


def filter_marks_not_null(marks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drops marks where any of ``columns`` is NULL (a missing sum or map position)."""
    for column in columns:
        marks = marks.where(F.col(column).isNotNull())
    return marks


def rollup_marks(
    rows: DataFrame,
    dims: Sequence[str],
    measures: Mapping[str, Column],
    ranges: Mapping[str, tuple[float, float] | None] = SHARED_RANGES,
) -> DataFrame:
    """Groups rows into marks with ``n_rows``, the measures and the shared averages, then filters.

    A plain group-by, so it aggregates partially per task before the shuffle.
    """
    aggs = {"n_rows": F.count(F.lit(1)), **shared_measures(), **measures}
    marks = rows.groupBy(*dims).agg(*[c.alias(name) for name, c in aggs.items()])
    return filter_marks(marks, ranges)


def _rows(demand: DataFrame, boundaries: DataFrame | None = None) -> DataFrame:
    rows = filter_month(with_view_fields(demand))
    if boundaries is not None:
        rows = relate_boundaries(rows, boundaries)
    return rows


def view_income_demand(
    demand: DataFrame, by: Sequence[str] = (), ranges=SHARED_RANGES
) -> DataFrame:
    """Per tract: mean median income against mean log trips per capita, with education and population."""
    marks = rollup_marks(
        _rows(demand),
        [*by, "tract_id"],
        {
            "avg_log_trips_per_capita": F.avg("log_trips_per_capita"),
            "avg_bachelors_rate": F.avg("bachelors_rate"),
            "sum_total_pop": F.sum("total_pop"),
        },
        ranges,
    )
    return marks.select(
        *by,
        "tract_id",
        "n_rows",
        "avg_median_income",
        "avg_log_trips_per_capita",
        "avg_bachelors_rate",
        "sum_total_pop",
        "avg_no_car_share",
        "avg_transit_share",
    )


def view_car_share_bins(
    demand: DataFrame, by: Sequence[str] = (), ranges=SHARED_RANGES
) -> DataFrame:
    """Per car-share bin: mean trips per capita; ranges test bin means, so whole bins drop."""
    marks = rollup_marks(
        _rows(demand),
        [*by, "car_bin"],
        {
            "avg_trips_per_capita": F.avg("trips_per_capita"),
            "sum_tract_id": F.sum(F.col("tract_id").try_cast("long")),
        },
        ranges,
    )
    return marks.select(
        *by,
        "car_bin",
        (F.col("car_bin") * F.lit(CAR_BIN_WIDTH)).alias("car_bin_start"),
        "n_rows",
        "avg_trips_per_capita",
        "sum_tract_id",
        "avg_median_income",
        "avg_no_car_share",
        "avg_transit_share",
    )


def view_no_car_box(
    demand: DataFrame, boundaries: DataFrame, by: Sequence[str] = (), ranges=SHARED_RANGES
) -> DataFrame:
    """Per (no-car bin, boundary tract): mean trips per household, the box plot's points."""
    marks = rollup_marks(
        _rows(demand, boundaries),
        [*by, "no_car_bin", "geoid10"],
        {"avg_trips_per_household": F.avg("trips_per_household")},
        ranges,
    )
    return marks.select(
        *by,
        "no_car_bin",
        "geoid10",
        "n_rows",
        "avg_trips_per_household",
        "avg_median_income",
        "avg_no_car_share",
        "avg_transit_share",
    )


def view_no_car_demand(
    demand: DataFrame, boundaries: DataFrame, by: Sequence[str] = (), ranges=SHARED_RANGES
) -> DataFrame:
    """Per boundary tract: mean no-car share against mean log trips per household."""
    marks = rollup_marks(
        _rows(demand, boundaries),
        [*by, "geoid10"],
        {
            "avg_log_trips_per_household": F.avg("log_trips_per_household"),
            "sum_no_car_share": F.sum("no_car_share"),
        },
        ranges,
    )
    marks = filter_marks_not_null(marks, ["sum_no_car_share"])
    return marks.select(
        *by,
        "geoid10",
        "n_rows",
        "avg_no_car_share",
        "avg_log_trips_per_household",
        "avg_median_income",
        "sum_no_car_share",
        "avg_transit_share",
    )


def view_transit_demand(
    demand: DataFrame, boundaries: DataFrame, by: Sequence[str] = (), ranges=SHARED_RANGES
) -> DataFrame:
    """Per boundary tract: mean transit share against mean log trips per capita."""
    marks = rollup_marks(
        _rows(demand, boundaries),
        [*by, "geoid10"],
        {
            "avg_log_trips_per_capita": F.avg("log_trips_per_capita"),
            "avg_total_pop": F.avg("total_pop"),
        },
        ranges,
    )
    return marks.select(
        *by,
        "geoid10",
        "n_rows",
        "avg_transit_share",
        "avg_log_trips_per_capita",
        "avg_median_income",
        "avg_total_pop",
        "avg_no_car_share",
    )


def view_income_household(
    demand: DataFrame, by: Sequence[str] = (), ranges=SHARED_RANGES
) -> DataFrame:
    """Per tract: mean median income against mean log and plain trips per household (two panes)."""
    marks = rollup_marks(
        _rows(demand),
        [*by, "tract_id"],
        {
            "avg_log_trips_per_household": F.avg("log_trips_per_household"),
            "avg_trips_per_household": F.avg("trips_per_household"),
            "avg_total_pop": F.avg("total_pop"),
        },
        ranges,
    )
    return marks.select(
        *by,
        "tract_id",
        "n_rows",
        "avg_median_income",
        "avg_log_trips_per_household",
        "avg_trips_per_household",
        "avg_total_pop",
        "avg_no_car_share",
        "avg_transit_share",
    )


def view_walk_demand(
    demand: DataFrame, by: Sequence[str] = (), ranges=SHARED_RANGES
) -> DataFrame:
    """Per tract: mean walk-to-work share against mean trips per capita."""
    marks = rollup_marks(
        _rows(demand),
        [*by, "tract_id"],
        {
            "avg_walk_share": F.avg("walk_share"),
            "avg_trips_per_capita": F.avg("trips_per_capita"),
            "sum_total_pop": F.sum("total_pop"),
        },
        ranges,
    )
    return marks.select(
        *by,
        "tract_id",
        "n_rows",
        "avg_walk_share",
        "avg_trips_per_capita",
        "avg_median_income",
        "sum_total_pop",
        "avg_no_car_share",
        "avg_transit_share",
    )


MAP_SHAPE_COLUMNS = ("longitude", "latitude", "n_polygons", "geometry")


def attach_geometry(marks: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Joins each tract mark to its multipolygon and drops marks without a map position.

    Geometry is attached after aggregation, so shapes travel once per mark rather
    than once per demand row.
    """
    shapes = tract_geometry(boundaries).select("geoid10", *MAP_SHAPE_COLUMNS)
    return filter_marks_not_null(marks.join(shapes, on="geoid10", how="inner"), ["longitude"])


def view_demand_map(
    demand: DataFrame, boundaries: DataFrame, by: Sequence[str] = (), ranges=SHARED_RANGES
) -> DataFrame:
    """Per tract with a shape: mean log trips per household, with household, population and trip detail."""
    marks = rollup_marks(
        _rows(demand, boundaries),
        [*by, "geoid10"],
        {
            "avg_log_trips_per_household": F.avg("log_trips_per_household"),
            "sum_households": F.sum("households"),
            "sum_total_pop": F.sum("total_pop"),
            "sum_trips_per_household": F.sum("trips_per_household"),
            "avg_trip_miles": F.avg("avg_trip_miles"),
            "avg_trip_minutes": F.avg("avg_trip_minutes"),
        },
        ranges,
    )
    return attach_geometry(marks, boundaries).select(
        *by,
        "geoid10",
        "n_rows",
        "avg_log_trips_per_household",
        "sum_households",
        "sum_total_pop",
        "sum_trips_per_household",
        "avg_trip_miles",
        "avg_trip_minutes",
        "avg_median_income",
        "avg_no_car_share",
        "avg_transit_share",
        *MAP_SHAPE_COLUMNS,
    )


def view_no_car_map(
    demand: DataFrame, boundaries: DataFrame, by: Sequence[str] = (), ranges=SHARED_RANGES
) -> DataFrame:
    """Per tract with a shape: mean no-car share."""
    marks = rollup_marks(_rows(demand, boundaries), [*by, "geoid10"], {}, ranges)
    return attach_geometry(marks, boundaries).select(
        *by,
        "geoid10",
        "n_rows",
        "avg_no_car_share",
        "avg_median_income",
        "avg_transit_share",
        *MAP_SHAPE_COLUMNS,
    )

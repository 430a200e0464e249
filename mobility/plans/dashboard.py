"""Dashboard jobs: the views, their trend lines and box summaries, maps and linked selections.

Views are computed from the demand table and the tract boundaries. The
multi-view refresh first snapshots both (the dashboard extract) so that the
five views read the same stored tables instead of each re-running the
pipeline from raw trips.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobility.operators import dashboard as dashboard_ops
from mobility.operators import geo, selections, stats, views
from mobility.plans import inputs
from mobility.plans.publishing import BUILD_DEMAND_SQL, materialize_extract
from mobility.session import new_work_dir



def demand_view_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each demand row with log rates and car and no-car bins."""
    return views.demand_view_fields(inputs.demand(spark, tables_dir))


def view_income_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income scatter: per tract, mean median income against mean log trips per capita."""
    return views.view_income_demand(inputs.demand(spark, tables_dir))


def income_demand_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend of mean log trips per capita on mean median income over the income view's marks."""
    marks = views.view_income_demand(inputs.demand(spark, tables_dir))
    return stats.linear_trend(marks, x="avg_median_income", y="avg_log_trips_per_capita")


def view_car_share_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Car-share bars: per 0.05 bin, mean trips per capita."""
    return views.view_car_share_bins(inputs.demand(spark, tables_dir))


def view_no_car_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box plot points: per (no-car bin, boundary tract), mean trips per household."""
    return views.view_no_car_box(inputs.demand(spark, tables_dir), inputs.boundaries(spark, tables_dir))


def no_car_box_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact box summary of trips per household per no-car bin."""
    marks = views.view_no_car_box(inputs.demand(spark, tables_dir), inputs.boundaries(spark, tables_dir))
    return stats.box_summary(marks, "avg_trips_per_household", ["no_car_bin"])


def approx_no_car_box_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quartiles of trips per household per no-car bin."""
    marks = views.view_no_car_box(inputs.demand(spark, tables_dir), inputs.boundaries(spark, tables_dir))
    return stats.approx_box_summary(marks, "avg_trips_per_household", ["no_car_bin"])


def view_no_car_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No-car scatter: per boundary tract, mean no-car share against mean log trips per household."""
    return views.view_no_car_demand(inputs.demand(spark, tables_dir), inputs.boundaries(spark, tables_dir))


def no_car_demand_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend of mean log trips per household on mean no-car share."""
    marks = views.view_no_car_demand(inputs.demand(spark, tables_dir), inputs.boundaries(spark, tables_dir))
    return stats.linear_trend(marks, x="avg_no_car_share", y="avg_log_trips_per_household")


def view_transit_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transit scatter: per boundary tract, mean transit share against mean log trips per capita."""
    return views.view_transit_demand(inputs.demand(spark, tables_dir), inputs.boundaries(spark, tables_dir))


def view_income_household(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-pane household view: per tract, income against log and plain trips per household."""
    return views.view_income_household(inputs.demand(spark, tables_dir))


def income_household_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One trend per pane of the household view, fitted in one pass."""
    marks = views.view_income_household(inputs.demand(spark, tables_dir))
    return stats.linear_trends(
        marks, x="avg_median_income", ys=["avg_log_trips_per_household", "avg_trips_per_household"]
    )


def view_demand_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat map: per tract with a shape, mean log trips per household with detail and geometry."""
    return views.view_demand_map(inputs.demand(spark, tables_dir), inputs.boundaries(spark, tables_dir))


def view_walk_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Walking scatter: per tract, mean walk share against mean trips per capita."""
    return views.view_walk_demand(inputs.demand(spark, tables_dir))


def transit_demand_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend of mean log trips per capita on mean transit share."""
    marks = views.view_transit_demand(inputs.demand(spark, tables_dir), inputs.boundaries(spark, tables_dir))
    return stats.linear_trend(marks, x="avg_transit_share", y="avg_log_trips_per_capita")


def walk_demand_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend of mean trips per capita on mean walk share."""
    marks = views.view_walk_demand(inputs.demand(spark, tables_dir))
    return stats.linear_trend(marks, x="avg_walk_share", y="avg_trips_per_capita")


def view_no_car_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No-car map: per tract with a shape, mean no-car share and geometry."""
    return views.view_no_car_map(inputs.demand(spark, tables_dir), inputs.boundaries(spark, tables_dir))


def tract_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tract's polygons as one multipolygon with its bounding box and centre."""
    return geo.tract_geometry(inputs.boundaries(spark, tables_dir))


def demand_with_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand rows with boundary id, community area and shape flag; rows without a boundary stay."""
    related = geo.demand_with_boundaries(inputs.demand(spark, tables_dir), inputs.boundaries(spark, tables_dir))
    return related.select("tract_id", "month", "trip_count", "geoid10", "commarea", "has_shape")


def community_area_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand rolled up to community areas and months."""
    return geo.community_area_demand(inputs.demand(spark, tables_dir), inputs.boundaries(spark, tables_dir))


def boundary_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracts with repeated boundary rows or rows without a shape."""
    return geo.boundary_quality_report(inputs.boundaries(spark, tables_dir))


def tracts_without_boundary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand tracts missing from the boundaries, so absent from the maps."""
    return geo.tracts_without_boundary(inputs.demand(spark, tables_dir), inputs.boundaries(spark, tables_dir))


def cross_filtered_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved tract or car-bin selection, the demand rows it keeps."""
    return selections.cross_filtered_demand(
        inputs.stored_demand(spark, tables_dir), inputs.selections(spark, tables_dir)
    )


def cross_filtered_demand_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved box-plot selection of (bin, tract) pairs, the demand rows it keeps."""
    return selections.cross_filtered_demand_pairs(
        inputs.demand(spark, tables_dir),
        inputs.boundaries(spark, tables_dir),
        inputs.selections(spark, tables_dir),
    )


def selected_income_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The income view recomputed under every selection made in another view."""
    rows = selections.selected_rows(
        inputs.stored_demand(spark, tables_dir),
        inputs.selections(spark, tables_dir),
        sources=[selections.CAR_BIN_SOURCE, "view_walk_demand", "view_demand_map"],
    )
    marks = views.view_income_demand(rows, by=["selection_id"])
    return marks.select(
        "selection_id",
        "tract_id",
        "n_rows",
        "avg_median_income",
        "avg_log_trips_per_capita",
        "avg_bachelors_rate",
        "sum_total_pop",
    )


def selected_demand_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The heat map recomputed under every selection made in another view."""
    demand = inputs.stored_demand(spark, tables_dir)
    boundaries = inputs.boundaries(spark, tables_dir)
    saved = inputs.selections(spark, tables_dir)
    others = [selections.CAR_BIN_SOURCE, "view_income_demand", "view_walk_demand"]
    rows = selections.selected_rows(demand, saved, others, boundaries)
    marks = views.view_demand_map(rows, boundaries, by=["selection_id"])
    return marks.select(
        "selection_id",
        "geoid10",
        "n_rows",
        "avg_log_trips_per_household",
        "sum_total_pop",
        "avg_median_income",
    )


def dashboard_refresh(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    selection_id: int | None = None,
    months: tuple[int, int] = views.MONTH_RANGE,
    ranges: Mapping[str, tuple[float, float] | None] = views.SHARED_RANGES,
    held_views: Sequence[str] = (),
) -> DataFrame:
    """The five linked views' surviving marks under one filter state, read from one extract.

    The marks saved in each of ``held_views``, or only those of ``selection_id``, filter
    the other views. A held view without saved marks filters nothing.
    """
    target = output_dir or new_work_dir(spark, "dashboard")
    extract = materialize_extract(
        spark, inputs.demand(spark, tables_dir), inputs.boundaries(spark, tables_dir), target
    )
    held = {}
    if selection_id is not None or held_views:
        saved = inputs.selections(spark, tables_dir)
        if selection_id is not None:
            saved = saved.where(F.col("selection_id") == selection_id)
        if held_views:
            saved = saved.where(F.col("source_view").isin(*held_views))
        sources = [r.source_view for r in saved.select("source_view").distinct().collect()]
        if selection_id is not None and not sources:
            raise ValueError(f"selection {selection_id} has no saved marks")
        held = {source: saved.where(F.col("source_view") == source) for source in sources}
    marks = dashboard_ops.dashboard_marks(extract.demand, extract.boundaries, ranges, months, held)
    return marks.select("view_name", "mark_key", F.col("n_rows").cast("long"))


def dashboard_held_selections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The linked views in summer, for middle incomes, with all saved car-share bins and income-view tracts held."""
    return dashboard_refresh(
        spark,
        tables_dir,
        months=(6, 8),
        ranges={**views.SHARED_RANGES, "avg_median_income": (20000.0, 120000.0)},
        held_views=("view_car_share_bins", "view_income_demand"),
    )


EXPLAINED = "avg_log_trips_per_capita"
EXPLAINED_BY = ("avg_median_income", "avg_bachelors_rate", "avg_no_car_share", "avg_transit_share")


def expected_tract_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each tract's demand lies from what income, education, car ownership and transit use suggest.

    ``expected_demand_model`` returns the model behind it.
    """
    marks = views.view_income_demand(inputs.stored_demand(spark, tables_dir))
    expected = stats.linear_model(marks, EXPLAINED, EXPLAINED_BY).predicted()
    return marks.select(
        "tract_id", EXPLAINED, expected.alias("expected_log_trips_per_capita"), (F.col(EXPLAINED) - expected).alias("gap")
    )


def expected_demand_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term, value): the intercept and the four coefficients of the model that ``expected_tract_demand`` uses."""
    marks = views.view_income_demand(inputs.stored_demand(spark, tables_dir))
    model = stats.linear_model(marks, EXPLAINED, EXPLAINED_BY)
    return spark.createDataFrame([("intercept", model.intercept), *model.coefficients.items()], "term string, value double")


# Reference SQL (DuckDB dialect) over the input tables registered as views under
# their names. Tests run it next to the Spark jobs and compare the results.

# Demand rows with the view fields, after the month row filter.
_VIEW_ROWS_SQL = f"""
SELECT *,
       log10(trips_per_capita + CAST(0.01 AS DOUBLE)) AS log_trips_per_capita,
       log10(trips_per_household + CAST(0.01 AS DOUBLE)) AS log_trips_per_household,
       CAST(floor(round(car_share / CAST(0.05 AS DOUBLE), 9)) AS BIGINT) AS car_bin,
       CAST(floor(round(no_car_share / CAST(0.128 AS DOUBLE), 9)) AS BIGINT) AS no_car_bin
FROM ({BUILD_DEMAND_SQL})
WHERE month BETWEEN 1 AND 12 OR month IS NULL
"""

# The same rows with geoid10: the tract id when a boundary row has it, else NULL.
_BOUNDARY_ROWS_SQL = f"""
SELECT r.*, b.geoid10
FROM ({_VIEW_ROWS_SQL}) r
LEFT JOIN (SELECT DISTINCT geoid10 FROM tract_boundaries) b ON r.tract_id = b.geoid10
"""

_SHARED_MEASURES_SQL = (
    "count(*) AS n_rows, avg(median_income) AS avg_median_income, "
    "avg(no_car_share) AS avg_no_car_share, avg(transit_share) AS avg_transit_share"
)

# The shared mark ranges, inclusive; a NULL average drops the mark.
_SHARED_RANGES_SQL = (
    "avg(median_income) BETWEEN CAST(10980.0 AS DOUBLE) AND CAST(160833.0 AS DOUBLE)"
    " AND avg(no_car_share) BETWEEN CAST(0.01320361362056984 AS DOUBLE) AND CAST(0.74773413897280971 AS DOUBLE)"
    " AND avg(transit_share) BETWEEN CAST(0.045104086353122595 AS DOUBLE) AND CAST(0.7142857142857143 AS DOUBLE)"
)

DEMAND_VIEW_FIELDS_SQL = f"""
SELECT tract_id, month, car_share, no_car_share, log_trips_per_capita, log_trips_per_household,
       car_bin, no_car_bin
FROM ({_VIEW_ROWS_SQL})
"""


def _income_demand_sql(rows: str, by: str = "") -> str:
    return f"""
SELECT {by}tract_id, count(*) AS n_rows, avg(median_income) AS avg_median_income,
       avg(log_trips_per_capita) AS avg_log_trips_per_capita, avg(bachelors_rate) AS avg_bachelors_rate,
       CAST(sum(total_pop) AS BIGINT) AS sum_total_pop, avg(no_car_share) AS avg_no_car_share,
       avg(transit_share) AS avg_transit_share
FROM ({rows})
GROUP BY {by}tract_id
HAVING {_SHARED_RANGES_SQL}
"""


VIEW_INCOME_DEMAND_SQL = _income_demand_sql(_VIEW_ROWS_SQL)

VIEW_CAR_SHARE_BINS_SQL = f"""
SELECT car_bin, car_bin * CAST(0.05 AS DOUBLE) AS car_bin_start, count(*) AS n_rows,
       avg(trips_per_capita) AS avg_trips_per_capita,
       CAST(sum(TRY_CAST(tract_id AS BIGINT)) AS BIGINT) AS sum_tract_id,
       avg(median_income) AS avg_median_income, avg(no_car_share) AS avg_no_car_share,
       avg(transit_share) AS avg_transit_share
FROM ({_VIEW_ROWS_SQL})
GROUP BY car_bin
HAVING {_SHARED_RANGES_SQL}
"""

VIEW_NO_CAR_BOX_SQL = f"""
SELECT no_car_bin, geoid10, count(*) AS n_rows,
       avg(trips_per_household) AS avg_trips_per_household,
       avg(median_income) AS avg_median_income, avg(no_car_share) AS avg_no_car_share,
       avg(transit_share) AS avg_transit_share
FROM ({_BOUNDARY_ROWS_SQL})
GROUP BY no_car_bin, geoid10
HAVING {_SHARED_RANGES_SQL}
"""

VIEW_NO_CAR_DEMAND_SQL = f"""
SELECT geoid10, count(*) AS n_rows, avg(no_car_share) AS avg_no_car_share,
       avg(log_trips_per_household) AS avg_log_trips_per_household,
       avg(median_income) AS avg_median_income, sum(no_car_share) AS sum_no_car_share,
       avg(transit_share) AS avg_transit_share
FROM ({_BOUNDARY_ROWS_SQL})
GROUP BY geoid10
HAVING {_SHARED_RANGES_SQL} AND sum(no_car_share) IS NOT NULL
"""

VIEW_TRANSIT_DEMAND_SQL = f"""
SELECT geoid10, count(*) AS n_rows, avg(transit_share) AS avg_transit_share,
       avg(log_trips_per_capita) AS avg_log_trips_per_capita,
       avg(median_income) AS avg_median_income, avg(total_pop) AS avg_total_pop,
       avg(no_car_share) AS avg_no_car_share
FROM ({_BOUNDARY_ROWS_SQL})
GROUP BY geoid10
HAVING {_SHARED_RANGES_SQL}
"""

VIEW_INCOME_HOUSEHOLD_SQL = f"""
SELECT tract_id, count(*) AS n_rows, avg(median_income) AS avg_median_income,
       avg(log_trips_per_household) AS avg_log_trips_per_household,
       avg(trips_per_household) AS avg_trips_per_household, avg(total_pop) AS avg_total_pop,
       avg(no_car_share) AS avg_no_car_share, avg(transit_share) AS avg_transit_share
FROM ({_VIEW_ROWS_SQL})
GROUP BY tract_id
HAVING {_SHARED_RANGES_SQL}
"""

VIEW_WALK_DEMAND_SQL = f"""
SELECT tract_id, count(*) AS n_rows, avg(walk_share) AS avg_walk_share,
       avg(trips_per_capita) AS avg_trips_per_capita, avg(median_income) AS avg_median_income,
       CAST(sum(total_pop) AS BIGINT) AS sum_total_pop, avg(no_car_share) AS avg_no_car_share,
       avg(transit_share) AS avg_transit_share
FROM ({_VIEW_ROWS_SQL})
GROUP BY tract_id
HAVING {_SHARED_RANGES_SQL}
"""

TRACT_GEOMETRY_SQL = """
SELECT geoid10, n_rows, CAST(len(geometry) AS BIGINT) AS n_polygons, min_x, max_x, min_y, max_y,
       (min_x + max_x) / 2 AS longitude, (min_y + max_y) / 2 AS latitude, geometry
FROM (
  SELECT *,
         list_min(list_transform(flatten(flatten(geometry)), lambda p: p.x)) AS min_x,
         list_max(list_transform(flatten(flatten(geometry)), lambda p: p.x)) AS max_x,
         list_min(list_transform(flatten(flatten(geometry)), lambda p: p.y)) AS min_y,
         list_max(list_transform(flatten(flatten(geometry)), lambda p: p.y)) AS max_y
  FROM (
    SELECT geoid10, count(*) AS n_rows,
           coalesce(flatten(list_sort(list(geometry) FILTER (WHERE geometry IS NOT NULL))), []) AS geometry
    FROM tract_boundaries
    GROUP BY geoid10))
"""


def _map_sql(rows: str, by: str = "") -> str:
    return f"""
SELECT m.*, g.longitude, g.latitude, g.n_polygons, g.geometry
FROM (
  SELECT {by}geoid10, count(*) AS n_rows,
         avg(log_trips_per_household) AS avg_log_trips_per_household,
         CAST(sum(households) AS BIGINT) AS sum_households, CAST(sum(total_pop) AS BIGINT) AS sum_total_pop,
         sum(trips_per_household) AS sum_trips_per_household,
         avg(avg_trip_miles) AS avg_trip_miles, avg(avg_trip_minutes) AS avg_trip_minutes,
         avg(median_income) AS avg_median_income, avg(no_car_share) AS avg_no_car_share,
         avg(transit_share) AS avg_transit_share
  FROM ({rows})
  GROUP BY {by}geoid10
  HAVING {_SHARED_RANGES_SQL}) m
JOIN ({TRACT_GEOMETRY_SQL}) g ON m.geoid10 = g.geoid10
WHERE g.longitude IS NOT NULL
"""


VIEW_DEMAND_MAP_SQL = _map_sql(_BOUNDARY_ROWS_SQL)

VIEW_NO_CAR_MAP_SQL = f"""
SELECT m.*, g.longitude, g.latitude, g.n_polygons, g.geometry
FROM (
  SELECT geoid10, count(*) AS n_rows, avg(no_car_share) AS avg_no_car_share,
         avg(median_income) AS avg_median_income, avg(transit_share) AS avg_transit_share
  FROM ({_BOUNDARY_ROWS_SQL})
  GROUP BY geoid10
  HAVING {_SHARED_RANGES_SQL}) m
JOIN ({TRACT_GEOMETRY_SQL}) g ON m.geoid10 = g.geoid10
WHERE g.longitude IS NOT NULL
"""


def _trend_sql(marks: str, x: str, y: str) -> str:
    # A constant x gives NaN here where the fit is undefined; report it as NULL.
    return f"""
SELECT CAST(regr_count({y}, {x}) AS BIGINT) AS n,
       CASE WHEN isnan(regr_slope({y}, {x})) THEN NULL ELSE regr_slope({y}, {x}) END AS slope,
       CASE WHEN isnan(regr_slope({y}, {x})) THEN NULL ELSE regr_intercept({y}, {x}) END AS intercept,
       CASE WHEN isnan(regr_slope({y}, {x})) THEN NULL ELSE regr_r2({y}, {x}) END AS r2
FROM ({marks})
"""


INCOME_DEMAND_TREND_SQL = _trend_sql(VIEW_INCOME_DEMAND_SQL, "avg_median_income", "avg_log_trips_per_capita")
NO_CAR_DEMAND_TREND_SQL = _trend_sql(VIEW_NO_CAR_DEMAND_SQL, "avg_no_car_share", "avg_log_trips_per_household")
TRANSIT_DEMAND_TREND_SQL = _trend_sql(VIEW_TRANSIT_DEMAND_SQL, "avg_transit_share", "avg_log_trips_per_capita")
WALK_DEMAND_TREND_SQL = _trend_sql(VIEW_WALK_DEMAND_SQL, "avg_walk_share", "avg_trips_per_capita")
INCOME_HOUSEHOLD_TRENDS_SQL = (
    "SELECT 'avg_log_trips_per_household' AS y_measure, * FROM ("
    + _trend_sql(VIEW_INCOME_HOUSEHOLD_SQL, "avg_median_income", "avg_log_trips_per_household")
    + ") UNION ALL SELECT 'avg_trips_per_household' AS y_measure, * FROM ("
    + _trend_sql(VIEW_INCOME_HOUSEHOLD_SQL, "avg_median_income", "avg_trips_per_household")
    + ")"
)

NO_CAR_BOX_SUMMARY_SQL = f"""
WITH v AS (
  SELECT no_car_bin, avg_trips_per_household AS v FROM ({VIEW_NO_CAR_BOX_SQL})
  WHERE avg_trips_per_household IS NOT NULL),
q AS (
  SELECT no_car_bin, count(*) AS n, avg(v) AS mean, quantile_cont(v, 0.25) AS q1,
         quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM v GROUP BY no_car_bin)
SELECT q.no_car_bin, any_value(n) AS n, any_value(mean) AS mean, any_value(q1) AS q1,
       any_value(median) AS median, any_value(q3) AS q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE NOT (v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1))) AS n_outliers
FROM q JOIN v ON q.no_car_bin = v.no_car_bin
GROUP BY q.no_car_bin
"""

_BOUNDARY_ATTRIBUTES_SQL = """
SELECT geoid10, min(commarea) AS commarea, bool_or(geometry IS NOT NULL) AS has_shape
FROM tract_boundaries GROUP BY geoid10
"""

DEMAND_WITH_BOUNDARIES_SQL = f"""
SELECT d.tract_id, d.month, d.trip_count, b.geoid10, b.commarea, coalesce(b.has_shape, false) AS has_shape
FROM ({BUILD_DEMAND_SQL}) d LEFT JOIN ({_BOUNDARY_ATTRIBUTES_SQL}) b ON d.tract_id = b.geoid10
"""

COMMUNITY_AREA_DEMAND_SQL = f"""
SELECT b.commarea, d.month, count(DISTINCT d.tract_id) AS n_tracts, count(*) AS n_rows,
       CAST(sum(d.trip_count) AS BIGINT) AS trip_count, sum(d.total_revenue) AS total_revenue
FROM ({BUILD_DEMAND_SQL}) d LEFT JOIN ({_BOUNDARY_ATTRIBUTES_SQL}) b ON d.tract_id = b.geoid10
GROUP BY b.commarea, d.month
"""

BOUNDARY_QUALITY_REPORT_SQL = """
SELECT geoid10, count(*) AS n_rows, count(*) FILTER (WHERE geometry IS NULL) AS n_null_geometry,
       CAST(coalesce(sum(len(geometry)), 0) AS BIGINT) AS n_polygons
FROM tract_boundaries
GROUP BY geoid10
HAVING count(*) > 1 OR count(*) FILTER (WHERE geometry IS NULL) > 0
"""

TRACTS_WITHOUT_BOUNDARY_SQL = f"""
SELECT tract_id, count(*) AS n_rows, CAST(sum(trip_count) AS BIGINT) AS trip_count
FROM ({BUILD_DEMAND_SQL})
WHERE tract_id NOT IN (SELECT geoid10 FROM tract_boundaries)
GROUP BY tract_id
"""


def _selected_rows_sql(tract_sources: list[str], with_bins: bool) -> str:
    parts = []
    if tract_sources:
        names = ", ".join(f"'{s}'" for s in tract_sources)
        parts.append(f"""
SELECT s.selection_id, r.* FROM ({_VIEW_ROWS_SQL}) r
JOIN (SELECT DISTINCT selection_id, geoid10 FROM mark_selections
      WHERE source_view IN ({names}) AND geoid10 IS NOT NULL) s ON r.tract_id = s.geoid10""")
    if with_bins:
        parts.append(f"""
SELECT s.selection_id, r.* FROM ({_VIEW_ROWS_SQL}) r
JOIN (SELECT DISTINCT selection_id, car_bin FROM mark_selections
      WHERE source_view = 'view_car_share_bins' AND car_bin IS NOT NULL) s ON r.car_bin = s.car_bin""")
    return " UNION ALL ".join(parts)


_SELECTED_PAIR_ROWS_SQL = f"""
SELECT s.selection_id, r.* FROM ({_VIEW_ROWS_SQL}) r
JOIN (SELECT DISTINCT selection_id, no_car_bin, geoid10 FROM mark_selections
      WHERE source_view = 'view_no_car_box' AND no_car_bin IS NOT NULL AND geoid10 IS NOT NULL) s
  ON r.no_car_bin = s.no_car_bin AND r.tract_id = s.geoid10
WHERE r.tract_id IN (SELECT geoid10 FROM tract_boundaries)
"""

CROSS_FILTERED_DEMAND_SQL = f"""
SELECT selection_id, tract_id, month, trip_count, car_share
FROM ({_selected_rows_sql(["view_income_demand", "view_walk_demand", "view_demand_map"], True)})
"""

CROSS_FILTERED_DEMAND_PAIRS_SQL = f"""
SELECT selection_id, tract_id, month, trip_count, no_car_share FROM ({_SELECTED_PAIR_ROWS_SQL})
"""

SELECTED_INCOME_DEMAND_SQL = f"""
SELECT selection_id, tract_id, n_rows, avg_median_income, avg_log_trips_per_capita,
       avg_bachelors_rate, sum_total_pop
FROM ({_income_demand_sql(_selected_rows_sql(["view_walk_demand", "view_demand_map"], True), "selection_id, ")})
"""

_SELECTED_MAP_ROWS_SQL = f"""
SELECT r.*, b.geoid10 FROM (
  {_selected_rows_sql(["view_income_demand", "view_walk_demand"], True)}
  UNION ALL {_SELECTED_PAIR_ROWS_SQL}) r
LEFT JOIN (SELECT DISTINCT geoid10 FROM tract_boundaries) b ON r.tract_id = b.geoid10
"""

SELECTED_DEMAND_MAP_SQL = f"""
SELECT selection_id, geoid10, n_rows, avg_log_trips_per_household, sum_total_pop, avg_median_income
FROM ({_map_sql(_SELECTED_MAP_ROWS_SQL, "selection_id, ")})
"""

DASHBOARD_REFRESH_SQL = f"""
SELECT 'view_income_demand' AS view_name, tract_id AS mark_key, n_rows FROM ({VIEW_INCOME_DEMAND_SQL})
UNION ALL
SELECT 'view_car_share_bins', CAST(car_bin AS VARCHAR), n_rows FROM ({VIEW_CAR_SHARE_BINS_SQL})
UNION ALL
SELECT 'view_no_car_box', CAST(no_car_bin AS VARCHAR) || '|' || coalesce(geoid10, ''), n_rows
FROM ({VIEW_NO_CAR_BOX_SQL})
UNION ALL
SELECT 'view_demand_map', geoid10, n_rows FROM ({VIEW_DEMAND_MAP_SQL})
UNION ALL
SELECT 'view_walk_demand', tract_id, n_rows FROM ({VIEW_WALK_DEMAND_SQL})
"""

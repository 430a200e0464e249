"""The linked dashboard: five views evaluated under one filter state.

A selection made in one view filters the rows of the other four and never its
own view, which keeps showing every mark so the selection can be changed.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility.operators.selections import restrict_to_selection
from mobility.operators.views import (
    MONTH_RANGE,
    SHARED_RANGES,
    filter_month,
    view_car_share_bins,
    view_demand_map,
    view_income_demand,
    view_no_car_box,
    view_walk_demand,
)

# The views of the linked dashboard, in display order.
DASHBOARD_VIEWS = (
    "view_income_demand",
    "view_car_share_bins",
    "view_no_car_box",
    "view_demand_map",
    "view_walk_demand",
)


def _view_marks(name: str, rows: DataFrame, boundaries: DataFrame, ranges) -> DataFrame:
    """One view's surviving marks as (view_name, mark_key, n_rows)."""
    label = F.lit(name).alias("view_name")
    if name == "view_income_demand":
        return view_income_demand(rows, ranges=ranges).select(label, F.col("tract_id").alias("mark_key"), "n_rows")
    if name == "view_walk_demand":
        return view_walk_demand(rows, ranges=ranges).select(label, F.col("tract_id").alias("mark_key"), "n_rows")
    if name == "view_car_share_bins":
        return view_car_share_bins(rows, ranges=ranges).select(
            label, F.col("car_bin").cast("string").alias("mark_key"), "n_rows"
        )
    if name == "view_no_car_box":
        key = F.concat(F.col("no_car_bin").cast("string"), F.lit("|"), F.coalesce(F.col("geoid10"), F.lit("")))
        return view_no_car_box(rows, boundaries, ranges=ranges).select(label, key.alias("mark_key"), "n_rows")
    return view_demand_map(rows, boundaries, ranges=ranges).select(
        label, F.col("geoid10").alias("mark_key"), "n_rows"
    )


def dashboard_marks(
    demand: DataFrame,
    boundaries: DataFrame,
    ranges=SHARED_RANGES,
    months: tuple[int, int] = MONTH_RANGE,
    held: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """The surviving marks of the five linked views under one filter state.

    ``months`` is the first and last month to count, ``ranges`` the shared mark ranges.
    ``held`` maps each view that holds a selection to its selected marks (``geoid10``,
    ``car_bin`` and ``no_car_bin`` columns, as saved selections have). A row must pass the
    selections of all other views; an empty selection keeps no rows there. ``mark_key`` is
    the tract id, the car bin as text, or ``no_car_bin|geoid10`` (empty after the bar when
    the tract has no boundary).
    """
    held = held or {}
    if unknown := set(held) - set(DASHBOARD_VIEWS):
        raise ValueError(f"not among the linked views: {sorted(unknown)}")
    demand = filter_month(demand, *months)
    parts = []
    for name in DASHBOARD_VIEWS:
        rows = demand
        for source, selection in held.items():
            if source != name:
                rows = restrict_to_selection(rows, boundaries, selection, source)
        parts.append(_view_marks(name, rows, boundaries, ranges))
    return reduce(DataFrame.unionByName, parts)

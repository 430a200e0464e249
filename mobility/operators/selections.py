"""Linked selections: marks picked in one view restrict the rows of the others.

A saved selection is a set of marks from one source view. Tract views select
by tract id, the car-share bar view by car bin, and the box plot by (no-car
bin, tract) pairs, which must match as pairs. Selections are de-duplicated to
distinct keys and then equi-joined to the demand rows, so every selection is
evaluated in the same distributed join rather than one query per selection.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility.operators.geo import boundary_keys
from mobility.operators.views import with_view_fields

# Source views whose marks are tracts, selecting demand rows by tract id.
TRACT_SOURCES = ("view_income_demand", "view_walk_demand", "view_demand_map")
# Source view whose marks are car-share bins.
CAR_BIN_SOURCE = "view_car_share_bins"
# Source view whose marks are (no-car bin, tract) pairs.
PAIR_SOURCE = "view_no_car_box"


def selected_rows(
    demand: DataFrame, selections: DataFrame, sources: Iterable[str] | None = None, boundaries: DataFrame | None = None
) -> DataFrame:
    """Demand rows (with view fields) kept by each selection, with ``selection_id``.

    ``sources`` limits which source views count; by default all tract and bin
    sources, and with ``boundaries`` the box plot's pairs as well. A selection keeps
    a row once, however many of its marks match it; NULL keys match nothing.
    """
    allowed = set(sources) if sources is not None else {*TRACT_SOURCES, CAR_BIN_SOURCE}
    rows = with_view_fields(demand)
    key = ["tract_id", "car_bin", "no_car_bin"]
    keys = rows.select(*key).distinct()
    marks = selections.select("selection_id", "source_view", F.col("geoid10").alias("tract_id"), "car_bin", "no_car_bin")
    matched = [
        keys.join(marks.where(F.col("source_view").isin(*(allowed & set(TRACT_SOURCES)))).select("selection_id", "tract_id"), "tract_id"),
        keys.join(marks.where(F.col("source_view").isin(*(allowed & {CAR_BIN_SOURCE}))).select("selection_id", "car_bin"), "car_bin"),
    ]
    if boundaries is not None:
        pairs = marks.where(F.col("source_view") == PAIR_SOURCE).select("selection_id", "no_car_bin", "tract_id")
        with_shape = boundary_keys(boundaries).select(F.col("geoid10").alias("tract_id"))
        matched.append(keys.join(with_shape, "tract_id", "left_semi").join(pairs, ["no_car_bin", "tract_id"]))
    kept = reduce(DataFrame.unionByName, matched).distinct()
    same = F.expr(" and ".join(f"r.{c} <=> k.{c}" for c in key))
    return rows.alias("r").join(kept.alias("k"), same).select("r.*", "k.selection_id")


def selected_pair_rows(demand: DataFrame, boundaries: DataFrame, selections: DataFrame) -> DataFrame:
    """Demand rows kept by each box-plot selection of (no-car bin, tract) pairs.

    A row matches when a selected pair has its no-car bin and its tract id and
    that tract has a boundary row.
    """
    pairs = (
        selections.where(
            (F.col("source_view") == PAIR_SOURCE)
            & F.col("no_car_bin").isNotNull()
            & F.col("geoid10").isNotNull()
        )
        .select("selection_id", "no_car_bin", F.col("geoid10").alias("tract_id"))
        .distinct()
    )
    with_shape = boundary_keys(boundaries).select(F.col("geoid10").alias("tract_id"))
    rows = with_view_fields(demand).join(with_shape, on="tract_id", how="left_semi")
    return rows.join(pairs, on=["no_car_bin", "tract_id"], how="inner")


def cross_filtered_demand(demand: DataFrame, selections: DataFrame) -> DataFrame:
    """For each tract or car-bin selection, the demand rows it keeps."""
    return selected_rows(demand, selections).select(
        "selection_id", "tract_id", "month", "trip_count", "car_share"
    )


def cross_filtered_demand_pairs(
    demand: DataFrame, boundaries: DataFrame, selections: DataFrame
) -> DataFrame:
    """For each box-plot pair selection, the demand rows it keeps."""
    return selected_pair_rows(demand, boundaries, selections).select(
        "selection_id", "tract_id", "month", "trip_count", "no_car_share"
    )


def restrict_to_selection(
    demand: DataFrame, boundaries: DataFrame, selection: DataFrame, source_view: str
) -> DataFrame:
    """Demand rows kept by one selection's marks, made in ``source_view``.

    Tract views select by tract id, the bar view by car bin, the box plot by
    (no-car bin, tract) pairs of tracts with a boundary. A semi join, so a mark
    named twice never repeats a row.
    """
    rows = with_view_fields(demand)
    if source_view in TRACT_SOURCES:
        keys = selection.where(F.col("geoid10").isNotNull()).select(F.col("geoid10").alias("tract_id"))
        return rows.join(keys, on="tract_id", how="left_semi")
    if source_view == CAR_BIN_SOURCE:
        keys = selection.where(F.col("car_bin").isNotNull()).select("car_bin")
        return rows.join(keys, on="car_bin", how="left_semi")
    if source_view == PAIR_SOURCE:
        keys = selection.where(F.col("no_car_bin").isNotNull() & F.col("geoid10").isNotNull()).select(
            "no_car_bin", F.col("geoid10").alias("tract_id")
        )
        with_shape = boundary_keys(boundaries).select(F.col("geoid10").alias("tract_id"))
        return rows.join(with_shape, on="tract_id", how="left_semi").join(
            keys, on=["no_car_bin", "tract_id"], how="left_semi"
        )
    raise ValueError(f"{source_view} is not a view that makes selections")

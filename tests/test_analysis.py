"""Hand-computed cases for the view fields, marks, trends, box summaries, maps and selections."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import types as T

from mobility.operators import geo, selections, stats
from mobility.operators.dashboard import dashboard_marks
from mobility.operators.demand import demand_month_coverage


def trend(spark, points):
    df = spark.createDataFrame(points, "x double, y double")
    return stats.linear_trend(df, "x", "y").first()


def test_trend_line(spark):
    row = trend(spark, [(1.0, 3.0), (2.0, 5.0), (3.0, 7.0)])
    assert (row.n, row.slope, row.intercept, row.r2) == (3, 2.0, 1.0, 1.0)


def test_trend_is_undefined_for_one_point_or_constant_x(spark):
    for points in ([(1.0, 3.0)], [(1.0, 3.0), (1.0, 5.0)]):
        row = trend(spark, points)
        assert (row.slope, row.intercept, row.r2) == (None, None, None)
    assert trend(spark, [(1.0, 3.0), (2.0, 3.0)]).r2 == 1.0
    assert trend(spark, [(1.0, None), (2.0, 4.0)]).n == 1


def test_box_summary_example(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (1, 2, 3, 4, 5, 100)], "g long, v double")
    row = stats.box_summary(df, "v", ["g"]).first()
    assert (row.q1, row.median, row.q3) == (2.25, 3.5, 4.75)
    assert (row.lower_whisker, row.upper_whisker, row.n_outliers, row.n) == (1.0, 5.0, 1, 6)


def numpy_like_quantile(values, p):
    s = sorted(values)
    h = (len(s) - 1) * p
    lo, hi = math.floor(h), math.ceil(h)
    return s[lo] + (h - lo) * (s[hi] - s[lo])


def test_box_summary_matches_brute_force_on_skewed_groups(spark):
    rng = random.Random(7)
    rows = []
    # One group holds most values, as a busy bin would; ties and NULLs included.
    for g, n in ((0, 3000), (1, 7), (2, 1), (3, 2)):
        rows += [(g, float(rng.randint(0, 50)) / 4) for _ in range(n)]
    rows += [(1, None), (4, None)]
    df = spark.createDataFrame(rows, "g long, v double").repartition(13)
    got = {r.g: r for r in stats.box_summary(df, "v", ["g"]).collect()}
    assert set(got) == {0, 1, 2, 3}
    for g in got:
        values = [v for k, v in rows if k == g and v is not None]
        q1, q3 = numpy_like_quantile(values, 0.25), numpy_like_quantile(values, 0.75)
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        row = got[g]
        assert row.n == len(values)
        assert row.q1 == pytest.approx(q1) and row.q3 == pytest.approx(q3)
        assert row.median == pytest.approx(numpy_like_quantile(values, 0.5))
        assert row.lower_whisker == min(v for v in values if v >= low)
        assert row.upper_whisker == max(v for v in values if v <= high)
        assert row.n_outliers == sum(1 for v in values if v < low or v > high)


def test_approx_box_summary_rank_error(spark):
    rng = random.Random(11)
    rows = [(g, rng.random()) for g, n in ((0, 5000), (1, 50), (2, 3)) for _ in range(n)]
    df = spark.createDataFrame(rows, "g long, v double")
    for row in stats.approx_box_summary(df, "v", ["g"]).collect():
        values = sorted(v for k, v in rows if k == row.g)
        n = len(values)
        assert row.n == n and row.mean == pytest.approx(sum(values) / n)
        assert row.q1 <= row.median <= row.q3
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            rank = values.index(q) + 1
            assert abs(rank - math.ceil(n * p)) <= max(1, 0.01 * n)


GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(T.StructType([
    T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())]))))
BOUNDARY_SCHEMA = T.StructType([
    T.StructField("geoid10", T.StringType()), T.StructField("commarea", T.StringType()),
    T.StructField("geometry", GEOMETRY)])


def square(x, y, side=1.0):
    x, y = float(x), float(y)
    return [[(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]]


def test_tract_geometry_gathers_pieces_and_centres_the_box(spark):
    b = spark.createDataFrame(
        [("A", "1", [square(0, 0)]), ("A", "1", [square(2, 0)]), ("B", "2", None), ("C", None, [])],
        BOUNDARY_SCHEMA,
    )
    got = {r.geoid10: r for r in geo.tract_geometry(b).collect()}
    assert got["A"].n_rows == 2 and got["A"].n_polygons == 2
    assert (got["A"].longitude, got["A"].latitude) == (1.5, 0.5)
    assert got["B"].n_polygons == 0 and got["B"].longitude is None
    assert got["C"].n_polygons == 0 and got["C"].min_x is None


def test_profile_estimate_is_close_to_exact(spark):
    rng = random.Random(3)
    df = spark.createDataFrame(
        [(str(rng.randint(0, 5000)), float(rng.randint(0, 20000)), None if i % 7 == 0 else i)
         for i in range(20000)],
        "t string, d double, n long",
    )
    exact = {r.column_name: r for r in stats.profile_columns(df, exact=True).collect()}
    approx = {r.column_name: r for r in stats.profile_columns(df, exact=False).collect()}
    for name in ("t", "d", "n"):
        e, a = exact[name], approx[name]
        assert abs(a.n_distinct - e.n_distinct) <= 0.05 * e.n_distinct
        assert (a.n_null, a.min_value, a.max_value) == (e.n_null, e.min_value, e.max_value)
    assert exact["t"].min_value is None and exact["n"].n_null == len(range(0, 20000, 7))


def test_profile_counts_nan_once_and_above_numbers(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("nan"),), (None,)], "v double")
    row = stats.profile_columns(df).first()
    assert row.n_distinct == 2 and row.n_null == 1
    assert row.min_value == 1.0 and math.isnan(row.max_value)


def test_boundaries_with_json_geometry_are_parsed(spark, tmp_path):
    import json

    from mobility.operators.geo import scan_boundaries

    text = json.dumps([[[{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}, {"x": 0.0, "y": 1.0}]]])
    spark.createDataFrame([("A", "1", text)], "geoid10 string, commarea string, geometry string").write.parquet(
        str(tmp_path / "b")
    )
    row = geo.tract_geometry(scan_boundaries(spark, str(tmp_path / "b"))).first()
    assert row.n_polygons == 1 and (row.longitude, row.latitude) == (0.5, 0.5)


def test_demand_does_not_depend_on_partition_count(spark):
    import os

    from mobility.plans import inputs
    from tests.conftest import tables_dir

    folder = tables_dir("sf0.001")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(inputs.demand(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1] and os.path.isdir(folder)


def test_box_summary_keeps_null_groups_and_works_without_groups(spark):
    df = spark.createDataFrame(
        [(None, float(v)) for v in (1, 2, 3, 4, 5, 100)] + [(7, 1.0)], "g long, v double"
    )
    got = {r.g: r for r in stats.box_summary(df, "v", ["g"]).collect()}
    assert set(got) == {None, 7}
    assert (got[None].q1, got[None].median, got[None].q3, got[None].n_outliers) == (2.25, 3.5, 4.75, 1)
    overall = stats.box_summary(df, "v", []).collect()
    assert len(overall) == 1 and overall[0].n == 7 and "_all" not in overall[0].asDict()


def test_linear_model_fits_a_plane_and_bears_dependent_columns(spark):
    points = [(float(a), 1000.0 * b, 3.0 + 2 * a - 0.5 * b) for a, b in ((0, 0), (1, 0), (0, 1), (2, 3), (5, 1))]
    df = spark.createDataFrame(points, "a double, b double, y double").selectExpr("*", "2 * a as twice", "7.1D as same")
    model = stats.linear_model(df, "y", ["a", "b"])
    assert math.isclose(model.intercept, 3) and math.isclose(model.coefficients["a"], 2) and math.isclose(model.coefficients["b"], -0.0005)
    for xs in (["a", "b"], ["a", "b", "twice", "same"]):
        for r in df.withColumn("p", stats.linear_model(df, "y", xs).predicted()).collect():
            assert abs(r.p - r.y) < 1e-9
    assert stats.linear_model(df, "y", ["same"]).coefficients == {"same": 0.0}
    assert stats.linear_model(df.limit(0), "y", ["a"]).intercept == 0.0

"""Column builders on small rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from mobility.functions import fixed_bin, log_offset, safe_ratio, tract_id_from_geo_id, tract_id_from_number


def test_safe_ratio_needs_a_positive_denominator(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 0.0), (1.0, -2.0), (1.0, None), (None, 2.0)], "n double, d double")
    assert [r.r for r in df.select(safe_ratio("n", "d").alias("r")).collect()] == [0.5, None, None, None, None]


def test_bins_logs_and_ids(spark):
    df = spark.createDataFrame([(0.0,), (0.149,), (0.15,), (1.0,), (None,)], "x double")
    assert [r.b for r in df.select(fixed_bin("x", 0.05).alias("b")).collect()] == [0, 2, 3, 20, None]
    logs = spark.createDataFrame([(0.09,), (9.99,)], "x double").select(log_offset("x").alias("v")).collect()
    assert [round(r.v, 12) for r in logs] == [-1.0, 1.0]
    ids = spark.createDataFrame([(6037010100,), (-5,), (170310101001,), (0,)], "t long")
    assert [r.i for r in ids.select(tract_id_from_number(F.col("t")).alias("i")).collect()] == [
        "06037010100",
        None,
        None,
        "00000000000",
    ]
    geo = spark.createDataFrame([("14000US17031010100",), ("17031010100",), ("n/a",), (" 17031010100",)], "g string")
    assert [r.t for r in geo.select(tract_id_from_geo_id("g").alias("t")).collect()] == [
        "17031010100",
        "17031010100",
        "",
        "17031010100",
    ]

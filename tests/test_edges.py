"""Cases at the edges: late files, mixed selections, odd numbers, and sessions outside UTC."""

from __future__ import annotations

import os
import shutil
import time
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from mobility.functions.columns import utc_instant
from mobility.operators import demand, geo, selections
from mobility.sources.csv import NUMBER
from mobility.streaming import trips as streams
from tests.conftest import tables_dir


def test_a_resumed_stream_reads_files_with_old_dates(spark, tmp_path):
    source, landing = f"{tables_dir('sf0.001')}/taxi_trips.parquet", tmp_path / "landing"
    landing.mkdir()
    schema = spark.read.parquet(source).schema
    counts = []
    for days_ago in (0, 30):
        new = landing / f"trips-{days_ago}.parquet"
        shutil.copyfile(source, new)
        os.utime(new, (time.time() - days_ago * 86400,) * 2)
        raw = streams.read_trip_stream(spark, str(landing), schema, max_bytes_per_trigger=1 << 30)
        streams.start_clean_trips_stream(raw, f"{tmp_path}/clean", f"{tmp_path}/progress").awaitTermination()
        counts.append(spark.read.parquet(f"{tmp_path}/clean").count())
    assert counts[1] == 2 * counts[0] > 0


def test_numbers_are_plain_decimals(spark):
    good, bad = ["1", "-1.5", ".5", "5.", "1e-3", "NaN", "-Infinity"], ["39d", "39.0f", "0x1p3", "\t3", "1,5", "nan1", "."]
    rows = spark.createDataFrame([(x,) for x in good + bad], "x string")
    assert {r.x for r in rows.where(F.col("x").rlike(NUMBER)).collect()} == set(good)


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_results_do_not_depend_on_the_session(spark, zone, ansi):
    """Both days on which clocks changed in 2017."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        times = ["2017-03-12 02:30:00", "2017-11-05 07:30:00"]
        rows = spark.createDataFrame([(x,) for x in times], "x string").select(F.col("x").cast("timestamp_ntz").alias("x"))
        instants = rows.select(F.unix_seconds(utc_instant(F.col("x"), rows.schema["x"].dataType)).alias("s"))
        expected = [int(datetime.fromisoformat(x).replace(tzinfo=timezone.utc).timestamp()) for x in times]
        assert sorted(r.s for r in instants.collect()) == expected
        clean = instants.select(F.lit("17031000100").alias("tract_id"), F.timestamp_seconds("s").alias("trip_start_timestamp"))
        assert {(r.hour, r.trip_count) for r in demand.tract_hour_profile(clean).collect()} == {(2, 1), (7, 1)}
        shapes = spark.createDataFrame([("a", None)], "geoid10 string, geometry array<array<array<struct<x:double,y:double>>>>")
        assert geo.tract_geometry(shapes).first().n_polygons == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_a_selection_keeps_each_row_once(spark):
    """One tract is named twice, and also lies in the selected car-share bin."""
    columns = ["total_pop", "trip_count", "trips_per_capita", "trips_per_household"]
    rows = spark.createDataFrame([("a", 0.07, 0.1), ("a", 0.07, 0.1), ("b", 0.07, 0.1), ("c", 0.5, 0.1)], "tract_id string, car_share double, no_car_share double")
    rows = rows.select("*", *[F.lit(1.0).alias(c) for c in columns])
    marks = [(1, "view_income_demand", "a", None), (1, "view_walk_demand", "a", None), (1, "view_car_share_bins", None, 1)]
    saved = spark.createDataFrame(marks, "selection_id long, source_view string, geoid10 string, car_bin long").withColumn("no_car_bin", F.lit(None).cast("long"))
    assert sorted(r.tract_id for r in selections.selected_rows(rows, saved).collect()) == ["a", "a", "b"]

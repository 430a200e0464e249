"""CSV hand-off, strict load, table replacement, refresh reruns and streaming resume."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from mobility.plans import inputs
from mobility.plans.publishing import run_refresh
from mobility.plans.streams import literal_glob
from mobility.sources.catalog import replace_table
from mobility.sources.csv import (
    validate_staged_csv,
)
from mobility.streaming.trips import (
    compact_aggregate_log,
    read_latest_aggregate,
    read_trip_stream,
    start_clean_trips_stream,
    start_tract_month_stream,
)
from mobility.operators.demand import aggregate_tract_month
from mobility.operators.trips import clean_trips
from tests.conftest import tables_dir
# A demand line made up for the tests; the cases below corrupt it on purpose.
GOOD = "17031010100,3,3,0.001,0.003,39.0,4.0,15.0,13.0,0.15,3000,1000,1000,0.5,0.3,0.1,0.2,0.2,0.25,0.3,60000.0,30000.0,0.2"


def scratch() -> str:
    return tempfile.mkdtemp(prefix="mobility-test-")


def staged(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def with_field(line, index, value):
    fields = line.split(",")
    fields[index] = value
    return ",".join(fields)


def test_text_lines_are_numbered_exactly_across_blocks(spark):
    folder = scratch()
    lines = [f"line {i}" for i in range(1, 20001)]
    with open(os.path.join(folder, "big.txt"), "w") as handle:
        handle.write("\n".join(lines) + "\n")
    from mobility.sources.csv import read_text_lines

    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        numbered = read_text_lines(spark, folder)
        assert numbered.rdd.getNumPartitions() > 1
        got = {r.line_no: r.line for r in numbered.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == {i: f"line {i}" for i in range(1, 20001)}


def test_replace_table_keeps_the_old_table_when_a_load_fails(spark):
    root = scratch()
    first = spark.createDataFrame([("17031010100", 1)], "tract_id string, month int")
    replace_table(spark, first, "mobility_test.kept", root)
    bad = spark.createDataFrame([("17031010100", "x")], "tract_id string, month string").select(
        "tract_id", F.col("month").cast("int").alias("month")
    )
    with pytest.raises(Exception):
        replace_table(spark, bad, "mobility_test.kept", root)
    assert spark.table("mobility_test.kept").collect() == first.collect()


def test_refresh_reruns_give_the_same_tables(spark):
    folder = tables_dir("sf0.001")
    out = scratch()
    trips = inputs.table_path(folder, inputs.TRIPS)
    census = inputs.table_path(folder, inputs.CENSUS)
    first = run_refresh(spark, trips, census, out, table="mobility_test.demand")
    rows_first = sorted(spark.table(first.table).collect())
    second = run_refresh(spark, trips, census, out, table="mobility_test.demand")
    assert sorted(spark.table(second.table).collect()) == rows_first
    assert first.rows_loaded == second.rows_loaded == len(rows_first) > 0
    assert len(second.preview) == 10
    assert sorted(spark.read.parquet(second.demand_path).collect()) == rows_first
    assert len(glob.glob(os.path.join(out, "demand_single_csv", "part-*"))) == 1


def test_streams_resume_without_loss_or_repeats(spark):
    folder = tables_dir("sf0.001")
    raw = spark.read.parquet(inputs.table_path(folder, inputs.TRIPS))
    landing = os.path.join(scratch(), "landing")
    # Deliver the table as several files, then stream them one file per batch.
    raw.repartition(4).write.parquet(landing)
    out = scratch()
    schema = raw.schema

    def run(max_files):
        source = read_trip_stream(spark, landing, schema, max_files_per_trigger=max_files)
        clean_q = start_clean_trips_stream(source, f"{out}/clean", f"{out}/ck_clean")
        agg_q = start_tract_month_stream(
            read_trip_stream(spark, landing, schema, max_files_per_trigger=max_files),
            f"{out}/agg", f"{out}/ck_agg",
        )
        clean_q.awaitTermination()
        agg_q.awaitTermination()

    run(1)
    # A second start resumes from the checkpoints and finds nothing new.
    run(1)
    expected_clean = clean_trips(raw)
    got_clean = spark.read.parquet(f"{out}/clean")
    assert got_clean.exceptAll(expected_clean).count() == 0
    assert expected_clean.exceptAll(got_clean).count() == 0
    expected_agg = {(r.tract_id, r.month): r for r in aggregate_tract_month(expected_clean).collect()}
    got_agg = {(r.tract_id, r.month): r for r in read_latest_aggregate(spark, f"{out}/agg").collect()}
    assert set(got_agg) == set(expected_agg)
    for key, row in expected_agg.items():
        assert got_agg[key].trip_count == row.trip_count
        assert got_agg[key].total_revenue == pytest.approx(row.total_revenue)
    assert len(glob.glob(f"{out}/agg/batch_id=*")) >= 4
    # Compacting the log changes nothing for readers that use the snapshot.
    upto = compact_aggregate_log(spark, f"{out}/agg", f"{out}/snap")
    assert upto is not None
    compacted = read_latest_aggregate(spark, f"{out}/agg", f"{out}/snap")
    assert compacted.exceptAll(read_latest_aggregate(spark, f"{out}/agg")).count() == 0
    assert compacted.count() == len(expected_agg)
    # Late files after the compaction, including rows already seen, still count.
    extra = raw.limit(500)
    extra.write.mode("append").parquet(landing)
    run(1)
    everything = clean_trips(raw.unionByName(extra))
    want = {(r.tract_id, r.month): r.trip_count for r in aggregate_tract_month(everything).collect()}
    got = {(r.tract_id, r.month): r.trip_count for r in read_latest_aggregate(spark, f"{out}/agg", f"{out}/snap").collect()}
    assert got == want
    assert spark.read.parquet(f"{out}/clean").count() == everything.count()


def test_literal_glob_matches_only_the_path():
    assert literal_glob("/data/taxi_trips.parquet") == "/data/taxi_trips.parque[t]"


def test_streams_over_an_empty_landing_folder_give_empty_tables(spark):
    folder = tables_dir("sf0.001")
    raw = spark.read.parquet(inputs.table_path(folder, inputs.TRIPS))
    landing = os.path.join(scratch(), "landing")
    os.makedirs(landing)
    out = scratch()
    clean_q = start_clean_trips_stream(read_trip_stream(spark, landing, raw.schema), f"{out}/clean", f"{out}/ck1")
    agg_q = start_tract_month_stream(read_trip_stream(spark, landing, raw.schema), f"{out}/agg", f"{out}/ck2")
    clean_q.awaitTermination()
    agg_q.awaitTermination()
    assert read_latest_aggregate(spark, f"{out}/agg").count() == 0


def test_missing_required_columns_fail_the_check(spark, tmp_path):
    from mobility.plans.cleaning import check_required_columns

    folder = tables_dir("sf0.001")
    for name in ("taxi_trips", "acs_tracts"):
        frame = spark.read.parquet(f"{folder}/{name}.parquet")
        if name == "taxi_trips":
            frame = frame.drop("tips", "fare")
        frame.write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(ValueError, match="Taxi.*fare.*tips"):
        check_required_columns(spark, str(tmp_path))
    rows = check_required_columns(spark, str(tmp_path), fail_on_missing=False).collect()
    assert sorted((r.dataset, r.missing_column) for r in rows) == [("Taxi", "fare"), ("Taxi", "tips")]

"""Parquet writes, snapshots and table replacement."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from mobility.plans import inputs
from mobility.sources.catalog import preview, replace_table, rows_loaded
from mobility.sources.parquet import scan_parquet, snapshot_table, write_and_reopen, write_parquet
from tests.conftest import tables_dir


def test_snapshot_is_an_unchanged_full_copy(spark, tmp_path):
    raw = inputs.raw_census(spark, tables_dir("odd"))
    copy = snapshot_table(spark, raw, str(tmp_path / "snap"), "mobility_test.census_copy")
    assert copy.schema == raw.schema
    assert copy.exceptAll(raw).count() == 0 and raw.exceptAll(copy).count() == 0
    assert spark.table("mobility_test.census_copy").count() == raw.count()
    # A second run replaces the copy instead of appending to it.
    again = snapshot_table(spark, raw, str(tmp_path / "snap"), "mobility_test.census_copy")
    assert again.count() == raw.count()


def test_partitioned_writes_and_snappy_files(spark, tmp_path):
    df = spark.range(100).withColumn("month", (F.col("id") % 12 + 1).cast("int"))
    back = write_and_reopen(spark, df, str(tmp_path / "p"), partition_by=["month"])
    assert back.count() == 100 and os.path.isdir(tmp_path / "p" / "month=1")
    assert {r.month for r in back.select("month").distinct().collect()} == set(range(1, 13))
    write_parquet(df, str(tmp_path / "s"))
    assert any(name.endswith(".snappy.parquet") for name in os.listdir(tmp_path / "s"))
    assert scan_parquet(spark, str(tmp_path / "s")).count() == 100


def test_row_count_and_preview_report(spark, tmp_path):
    df = spark.range(25).withColumn("tract_id", F.format_string("%011d", "id"))
    table = replace_table(spark, df, "mobility_test.report", str(tmp_path))
    assert rows_loaded(table).first().rows_loaded == 25
    rows = preview(table, 10, order_by=["id"]).collect()
    assert [r.id for r in rows] == list(range(10))

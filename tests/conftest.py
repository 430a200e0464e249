"""Shared fixtures: one local Spark session, DuckDB over the same tables, and a result comparer."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

INPUT_TABLES = ("taxi_trips", "acs_tracts", "tract_boundaries", "staged_csv_lines", "mark_selections")


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[8]")
        .appName("mobility-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="mobility-test-warehouse-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mobility-test-ckpt-"))
    return session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables of ``folder`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value, sort_top_list: bool = False):
    if isinstance(value, Row):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        items = [_norm(v) for v in value]
        if sort_top_list:
            items.sort(key=repr)
        return tuple(items)
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        return value.timestamp()
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    if type(value).__name__ == "Decimal":
        return float(value)
    return value


def _sort_key(row):
    def key(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            if math.isnan(v):
                return (2, "nan")
            return (1, f"{v:.6g}")
        if isinstance(v, bool):
            return (1, str(v))
        if isinstance(v, (int,)):
            return (1, f"{v:020d}")
        return (1, repr(v))

    return tuple(key(v) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, unordered_lists=("geometry",)):
    """Spark result equals the SQL result as a multiset, doubles to 1e-9 relative."""
    columns = spark_df.columns
    ours = [
        tuple(_norm(v, sort_top_list=c in unordered_lists) for c, v in zip(columns, row))
        for row in spark_df.collect()
    ]
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in columns], (rel.columns, columns)
    theirs = [
        tuple(_norm(v, sort_top_list=c in unordered_lists) for c, v in zip(columns, row))
        for row in rel.fetchall()
    ]
    assert len(ours) == len(theirs), f"row count {len(ours)} != {len(theirs)}"
    ours.sort(key=_sort_key)
    theirs.sort(key=_sort_key)
    for a, b in zip(ours, theirs):
        assert _close(a, b), f"rows differ:\n  spark  {a}\n  duckdb {b}"

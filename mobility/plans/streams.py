"""Streaming jobs over the raw trip table, run until all present data has arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mobility.plans import inputs
from mobility.plans.cleaning import CLEAN_TRIPS_SQL, TRACT_MONTH_AGGREGATE_SQL
from mobility.schemas import CLEAN_TRIP_SCHEMA
from mobility.session import new_work_dir
from mobility.streaming.trips import (
    read_latest_aggregate,
    read_trip_stream,
    start_clean_trips_stream,
    start_distinct_trips_stream,
    start_tract_month_stream,
)


# A failed micro-batch repeats no more than this.
BATCH_BYTES = 64 << 30


def literal_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    A file stream source lists a folder or glob; this lets a single Parquet
    file be streamed as well as a folder of them.
    """
    head, last = path.rstrip("/")[:-1], path.rstrip("/")[-1]
    return f"{head}[{last}]"


def _trip_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = inputs.table_path(tables_dir, inputs.TRIPS)
    schema = spark.read.parquet(path).schema
    return read_trip_stream(spark, literal_glob(path), schema, max_bytes_per_trigger=BATCH_BYTES)


def stream_clean_trips(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Cleans the raw trips as a stream into an append-only folder; returns the folder's rows."""
    root = (output_dir or new_work_dir(spark, "stream_clean_trips")).rstrip("/")
    query = start_clean_trips_stream(
        _trip_source(spark, tables_dir), f"{root}/clean_trips", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.schema(CLEAN_TRIP_SCHEMA).parquet(f"{root}/clean_trips")


def stream_tract_month_aggregate(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintains the tract-month aggregate as trips stream in; returns the current aggregate."""
    root = (output_dir or new_work_dir(spark, "stream_tract_month")).rstrip("/")
    query = start_tract_month_stream(
        _trip_source(spark, tables_dir), f"{root}/aggregate_log", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return read_latest_aggregate(spark, f"{root}/aggregate_log")


def stream_distinct_trips(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """A trip store in which every trip stands once, however often its record arrives; returns the store's rows.

    Called again with the same ``output_dir``, it goes on where it stopped.
    """
    root = (output_dir or new_work_dir(spark, "stream_distinct_trips")).rstrip("/")
    source = _trip_source(spark, tables_dir)
    start_distinct_trips_stream(source, f"{root}/trips", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(source.schema).parquet(f"{root}/trips")


# Reference SQL: once every trip has arrived, the streams hold the batch results.
STREAM_CLEAN_TRIPS_SQL = CLEAN_TRIPS_SQL
STREAM_TRACT_MONTH_AGGREGATE_SQL = TRACT_MONTH_AGGREGATE_SQL

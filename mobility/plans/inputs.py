"""Input tables of the jobs: one Parquet file or folder per table in a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mobility.operators import census as census_ops
from mobility.operators import demand as demand_ops
from mobility.operators import geo as geo_ops
from mobility.operators import trips as trip_ops
from mobility.session import checkpoint_root

TRIPS = "taxi_trips"
CENSUS = "acs_tracts"
BOUNDARIES = "tract_boundaries"
STAGED_CSV_LINES = "staged_csv_lines"
SELECTIONS = "mark_selections"


def table_path(tables_dir: str, name: str) -> str:
    """Location of input table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRIPS)


def raw_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CENSUS)


def boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo_ops.scan_boundaries(spark, table_path(tables_dir, BOUNDARIES))


def selections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SELECTIONS)


def staged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STAGED_CSV_LINES)


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_ops.clean_trips(raw_trips(spark, tables_dir))


def clean_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census_ops.clean_census(raw_census(spark, tables_dir))


def tract_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand_ops.aggregate_tract_month(clean_trips(spark, tables_dir))


def demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demand table computed from the raw tables in one plan."""
    return demand_ops.build_demand(clean_trips(spark, tables_dir), clean_census(spark, tables_dir))


def stored_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demand table computed once and checkpointed to the shared checkpoint folder.

    For jobs that read demand in several branches: the trips are scanned and
    aggregated once, and the small tract-month table is read back from storage.
    """
    checkpoint_root(spark)
    return demand(spark, tables_dir).checkpoint(eager=True)

"""Typed catalog tables: replacing a table only with validated data, and reporting on it.

Each load writes a new version folder and only then points the table at it,
so a load that fails validation or stops mid-write leaves the previous table
readable and unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobility.sources.parquet import write_parquet


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Creates the namespace if it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}{where}")


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    root: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Replaces catalog table ``table`` (``namespace.name``) with ``df`` and returns the table.

    ``df`` is first conformed to ``schema`` and written in full to a new
    version folder under ``root``; the catalog entry is then pointed at it in one
    step, or made anew if the table's columns have changed. Older versions stay
    for their readers, until whoever runs the warehouse removes them.
    """
    namespace, _, name = table.rpartition(".")
    if namespace:
        ensure_namespace(spark, namespace, f"{root.rstrip('/')}/{namespace}.db")
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    version = f"{root.rstrip('/')}/{name}/v-{uuid.uuid4().hex[:12]}"
    write_parquet(df, version)
    if spark.catalog.tableExists(table) and spark.table(table).schema.simpleString() == df.schema.simpleString():
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=version, source="parquet", schema=df.schema)
    return spark.table(table)


def rows_loaded(table: DataFrame) -> DataFrame:
    """One row with the table's row count, as the post-load report."""
    return table.agg(F.count(F.lit(1)).alias("rows_loaded"))


def preview(table: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """``n`` rows for a person to read; sorted first when a repeatable sample is wanted."""
    if order_by:
        table = table.orderBy(*order_by)
    return table.limit(n)

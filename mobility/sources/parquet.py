"""Parquet reads and writes, and table snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Reads a Parquet file or folder (any Hadoop URI) with the schema in its footers."""
    return spark.read.parquet(path)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), compression: str = "snappy"
) -> None:
    """Replaces the Parquet folder at ``path`` with ``df``."""
    writer = df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reopen(spark: SparkSession, df: DataFrame, path: str, **options) -> DataFrame:
    """Writes ``df`` as Parquet and returns a fresh scan of what was written.

    Later stages then read the stored table instead of recomputing its lineage,
    and a lost executor only costs the tasks of the stage it was running. The
    known schema is passed to the reader, so no footer has to be read for it.
    """
    write_parquet(df, path, **options)
    if options.get("partition_by"):
        return spark.read.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def snapshot_table(spark: SparkSession, source: DataFrame, path: str, table: str | None = None) -> DataFrame:
    """Replaces a full Parquet copy of ``source`` at ``path``; optionally registers it as ``table``.

    The copy is unchanged: same rows, columns, types and values.
    """
    write_parquet(source, path)
    if table:
        replace_external_table(spark, table, path)
    return spark.read.parquet(path)


def replace_external_table(spark: SparkSession, table: str, path: str) -> None:
    """Points catalog table ``table`` at the Parquet data in ``path``, replacing an older definition."""
    namespace = table.rsplit(".", 1)[0] if "." in table else None
    if namespace:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=path, source="parquet")

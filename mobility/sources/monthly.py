"""A table kept by month, of which single months are replaced.

Every refresh writes the months that it replaces to a new folder, and then adds one small file that
says where each of them now is. That file appears in one step, so a refresh that stops on the way changes nothing.
The files of all other months stay as they are. Replaced files stay for their readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLACES = "refresh long, month int, path string"


def _places(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(PLACES).parquet(f"{root}/places")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PLACES)


def month_folders(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of each month that has rows."""
    latest = _places(spark, root.rstrip("/")).groupBy("month").agg(F.max_by("path", "refresh").alias("path")).collect()
    return {r.month: r.path for r in latest if r.path}


def replace_months(rows: DataFrame, root: str, months: Iterable[int]) -> None:
    """Makes ``rows``, by their column month, all that the table at ``root`` has of ``months``. Rows of other months are left out."""
    spark, root, months = rows.sparkSession, root.rstrip("/"), sorted(set(months))
    if not months:
        return
    last = _places(spark, root).agg(F.max("refresh")).first()[0] or 0
    version = f"{root}/months/{uuid.uuid4().hex}"
    rows.where(F.col("month").isin(months)).withColumn("_month", F.col("month")).write.partitionBy("_month").parquet(version)
    filled = {r._month for r in spark.read.schema(T.StructType([*rows.schema, T.StructField("_month", T.IntegerType())])).parquet(version).select("_month").distinct().collect()}
    places = [(last + 1, m, f"{version}/_month={m}" if m in filled else None) for m in months]
    spark.createDataFrame(places, PLACES).coalesce(1).write.mode("append").parquet(f"{root}/places")


def read_months(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The whole table as it is now."""
    folders = list(month_folders(spark, root).values())
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

"""Structured Streaming versions of trip cleaning and the tract-month aggregate.

Raw trip files arriving in a folder are read as a file stream. Progress lives
in a checkpoint folder, so a stopped query resumes where it left off without
losing or repeating rows. Late trips count in their own month: nothing is
dropped for lateness, so no watermark is set; the aggregate's state holds one
entry per (tract, month), which does not grow with the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from mobility.operators.demand import AGGREGATE_COLUMNS, aggregate_tract_month
from mobility.operators.trips import clean_trips

# Column recording which micro-batch wrote an aggregate row.
BATCH_COLUMN = "batch_id"
# By default a stream ignores files much older than the newest one it has seen.
ANY_AGE = "36500d"


def read_trip_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Raw trip Parquet files under ``source`` (a folder or glob) as a stream.

    Files count whatever their modification time: backfills and copies that keep
    old times are read too. One of the two limits bounds a micro-batch.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_clean_trips_stream(
    raw: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Cleans streamed raw trips and appends them to the Parquet folder ``output``.

    The file sink commits each micro-batch exactly once through its own log,
    so readers of ``output`` never see a partial or repeated batch.
    """
    writer = (
        clean_trips(raw)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output)


def streaming_tract_month_aggregate(raw: DataFrame) -> DataFrame:
    """The tract-month aggregate of cleaned streamed trips, kept as streaming state.

    The same operator as the batch job; on a stream Spark keeps each average
    as a running sum and count per key, so updates are exact whatever the
    arrival order.
    """
    return aggregate_tract_month(clean_trips(raw))


def _upsert_log_writer(output: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Each micro-batch's updated rows go to their own partition folder,
        # overwritten on replay, so a batch re-run after a failure is written
        # exactly once. The folder name carries the batch id.
        batch.write.mode("overwrite").parquet(f"{output.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    return write_batch


def start_tract_month_stream(
    raw: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintains the tract-month aggregate and writes every updated row to ``output``.

    Runs in update mode: each micro-batch emits the tract-months it changed,
    appended to ``output`` as a log of versions. ``read_latest_aggregate``
    turns the log into the current table.
    """
    writer = (
        streaming_tract_month_aggregate(raw)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_log_writer(output))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


AGGREGATE_SCHEMA = T.StructType(
    [
        T.StructField("tract_id", T.StringType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("avg_trip_miles", T.DoubleType()),
        T.StructField("avg_trip_minutes", T.DoubleType()),
        T.StructField("avg_trip_total", T.DoubleType()),
        T.StructField("avg_tip_rate", T.DoubleType()),
        T.StructField("total_revenue", T.DoubleType()),
    ]
)
LOG_SCHEMA = T.StructType(AGGREGATE_SCHEMA.fields + [T.StructField(BATCH_COLUMN, T.LongType())])


# Column of a compacted snapshot: the last batch it includes.
UPTO_COLUMN = "upto"


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _latest_per_key(versions: DataFrame) -> DataFrame:
    values = [c for c in AGGREGATE_COLUMNS if c not in ("tract_id", "month")]
    latest = versions.groupBy("tract_id", "month").agg(
        F.max_by(F.struct(*values), BATCH_COLUMN).alias("_row")
    )
    return latest.select("tract_id", "month", "_row.*").select(*AGGREGATE_COLUMNS)


def read_latest_aggregate(spark: SparkSession, output: str, snapshots: str | None = None) -> DataFrame:
    """The current tract-month aggregate: per key, the row of the latest batch that updated it.

    One group-by over the log; each key has at most one row per batch that
    touched it. With ``snapshots`` (see ``compact_aggregate_log``), the latest
    snapshot stands in for every batch up to its own, and only later batch
    folders are read, through partition pruning. Before the first batch the
    log does not exist and the result is empty.
    """
    log = _read_or_empty(spark, output, LOG_SCHEMA)
    if snapshots is None:
        return _latest_per_key(log)
    snapshot_schema = T.StructType(AGGREGATE_SCHEMA.fields + [T.StructField(UPTO_COLUMN, T.LongType())])
    stored = _read_or_empty(spark, snapshots, snapshot_schema)
    upto = stored.agg(F.max(UPTO_COLUMN).alias("upto")).first()["upto"]
    if upto is None:
        return _latest_per_key(log)
    base = stored.where(F.col(UPTO_COLUMN) == upto).select(
        *AGGREGATE_COLUMNS, F.col(UPTO_COLUMN).alias(BATCH_COLUMN)
    )
    return _latest_per_key(base.unionByName(log.where(F.col(BATCH_COLUMN) > upto)))


def compact_aggregate_log(spark: SparkSession, output: str, snapshots: str) -> int | None:
    """Writes the current aggregate as a snapshot of every batch so far; returns its last batch.

    Readers passing ``snapshots`` then skip the batch folders it covers. The
    snapshot is a new folder per compaction, so a reader of an older one is
    never disturbed; nothing is deleted.
    """
    log = _read_or_empty(spark, output, LOG_SCHEMA)
    upto = log.agg(F.max(BATCH_COLUMN).alias("upto")).first()["upto"]
    if upto is None:
        return None
    current = read_latest_aggregate(spark, output, snapshots)
    current.withColumn(UPTO_COLUMN, F.lit(upto).cast("long")).write.mode("overwrite").parquet(
        f"{snapshots.rstrip('/')}/{UPTO_COLUMN}={upto}"
    )
    return upto


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_distinct_trips_stream(
    raw: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Appends each streamed trip to the Parquet folder ``output`` when its unique_key is new.

    The known keys are state in ``checkpoint``, kept on disk as they are never forgotten: a copy adds
    nothing however late it arrives, also after a stop and a restart with the same two folders.
    """
    conf = raw.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ON_DISK)
    try:
        writer = (
            raw.dropDuplicates(["unique_key"])
            .writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start(output)
    finally:
        conf.set(STATE_STORE, before)

"""Session helpers: building a session and finding the shared work folder.

Jobs that write intermediate or published tables need a folder every executor
can reach. It is taken from the session's ``spark.checkpoint.dir``, which a
cluster points at shared storage. Only a local session without that setting
(tests, a laptop run) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "mobility", master: str | None = None, partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    )
    if partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, making sure ``checkpoint()`` can use it.

    Reads ``spark.checkpoint.dir``. A local session without it gets a fresh
    temporary folder; a cluster session without it is an error, because a
    machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        return configured or current
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_CONF} to a shared folder; jobs write intermediate tables there."
        )
    folder = tempfile.mkdtemp(prefix="mobility-checkpoint-")
    sc.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared checkpoint folder for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/mobility/{label}-{uuid.uuid4().hex[:12]}"

"""Session helpers: a sensible local session and checkpoint-directory handling."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "framelab",
                  extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session with settings suited to wide array rows.

    Wide rows (1,200+ doubles each) make the default Arrow and columnar batch sizes
    far too large, so both are lowered.  Time zone is pinned to UTC so that time
    features never depend on the machine running the job.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
        .config("spark.sql.parquet.columnarReaderBatchSize", "512")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of this session, registering it with the context.

    The folder comes from ``spark.checkpoint.dir``, which on a cluster must name a
    shared file system.  Only a local-mode session without the setting gets a fresh
    temporary folder; a cluster session without it is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="framelab-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh path below the session's checkpoint folder, which all executors share."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below the checkpoint folder, for results that several later steps read."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

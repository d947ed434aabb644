"""Session helpers.

Jobs take a ``SparkSession`` from the caller. ``local_session`` only exists for local runs
and tests; on a cluster the session comes from ``spark-submit``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(
    app_name: str = "tessera",
    cores: int = 8,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    driver_memory: str = "8g",
) -> SparkSession:
    """Build (or reuse) a local session with adaptive execution and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate (stage) tables.

    ``spark.checkpoint.dir`` when the session names one, else a checkpoint directory set on
    the context, else ``<spark.sql.warehouse.dir>/tessera``. On a cluster these name storage
    every executor can reach, never a machine-local temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tessera"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write into the shared folder named by the session."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/checkpoints")

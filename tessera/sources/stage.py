"""Stage tables: named intermediate tables that a job replaces on every run.

A stage table lives under ``<shared folder>/tables/<name>``. Each replacement writes a new
version folder ``version=<time>-<id>``; readers take the newest version whose write committed
(it holds the ``_SUCCESS`` marker). So a rerun replaces the table and never appends to it, and a
job stopped part-way through a write leaves the previous version readable. Nothing is deleted:
older versions stay until an operator removes them. Reading the table back cuts the lineage of
everything computed before it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.session import shared_dir

_PREFIX = "version="


def stage_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Folder of stage table ``name`` under ``root`` (default: the session's shared folder)."""
    base = root.rstrip("/") if root else shared_dir(spark) + "/tables"
    return f"{base}/{name}"


def _committed_versions(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    versions = []
    for status in fs.listStatus(path):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith(_PREFIX) and \
                fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
            versions.append(child.getName())
    return sorted(versions)


def current_version(spark: SparkSession, name: str, root: str | None = None) -> str | None:
    """Path of the newest committed version of stage table ``name``, or None if there is none."""
    folder = stage_location(spark, name, root)
    versions = _committed_versions(spark, folder)
    return f"{folder}/{versions[-1]}" if versions else None


def new_version(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Path for the next version of stage table ``name``; it counts once a write there commits."""
    version = f"{_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    return f"{stage_location(spark, name, root)}/{version}"


def replace_table(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Replace stage table ``name`` with the rows of ``df`` and return the rows read back."""
    spark = df.sparkSession
    path = new_version(spark, name, root)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def read_stage_table(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """Read the current version of stage table ``name``."""
    path = current_version(spark, name, root)
    if path is None:
        raise FileNotFoundError(f"stage table {name!r} has no committed version")
    return spark.read.parquet(path)

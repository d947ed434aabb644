"""Shared steps of the corpus operators: reliable cuts of lineage, small sides and rare keys."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir, shared_dir

WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def keep(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared checkpoint folder once and go on from the stored rows."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def store(frame: DataFrame) -> DataFrame:
    """As ``keep``, but as compressed Parquet: for large tables, or if size statistics matter.

    Column names must differ. Rows come back in any order and partitioning.
    """
    spark = frame.sparkSession
    folder = f"{shared_dir(spark)}/kept/{uuid.uuid4().hex}"
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def small_side(frame: DataFrame, rows: int = 100_000) -> DataFrame:
    """Store ``frame`` and mark it for a broadcast join if it has at most ``rows`` rows.

    Larger frames are left to the optimizer, which joins them with a shuffle.
    """
    stored = keep(frame)
    return F.broadcast(stored) if stored.count() <= rows else stored


def spare_name(frame: DataFrame, name: str) -> str:
    """``name``, followed by underscores until no column of ``frame`` has it."""
    taken = {column.lower() for column in frame.columns}
    while name in taken:
        name += "_"
    return name


def frequent_places(counts: DataFrame, least: int, places: int) -> np.ndarray:
    """One bit for each ``place`` below ``places`` whose ``count`` sums to ``least`` or more.

    With keys hashed to places, it tells most rare keys from frequent ones in a fixed amount of
    memory: a key without its bit is certainly rare.
    """
    bits = counts.groupBy("place").agg(F.sum("count").alias("count")).where(F.col("count") >= least) \
        .groupBy(F.expr("place div 32768").alias("part")) \
        .agg(F.expr("bitmap_construct_agg(place % 32768)").alias("bits"))
    result = np.zeros((max(1, places >> 15), 4096), np.uint8)
    for row in bits.toLocalIterator():
        result[row.part] = np.frombuffer(row.bits, np.uint8)
    return result.ravel()


def has_bit(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)

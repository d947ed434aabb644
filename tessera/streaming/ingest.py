"""Append arriving files to a stage table exactly once.

A file stream source remembers which files it has read in the query's checkpoint, and the
file sink commits each batch to its metadata log only once; readers of the table see only
committed files. Together they make the table survive stops and restarts at any point -
before, between or during batches - without losing or duplicating rows. Rows pass through
unchanged: nothing is cleaned, deduplicated or filtered.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.session import shared_dir
from tessera.sources import PATIENT_RECORDS_SCHEMA


def ingest_files(
    spark: SparkSession,
    source: str,
    schema: StructType,
    table_path: str,
    checkpoint_path: str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends every file matching ``source`` to ``table_path``.

    ``source`` is a directory or glob of arriving files, read under the declared ``schema``.
    With ``available_now`` the query processes everything present and stops; otherwise it keeps
    running on ``processing_time`` triggers. Progress lives in ``checkpoint_path``.
    """
    # By default a stream skips files that are a week older than the newest one it has read.
    reader = spark.readStream.schema(schema).format(file_format).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(source)
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(table_path)


def _stream_root(spark: SparkSession, source: str) -> str:
    # One table and checkpoint per source location, so different inputs never mix.
    key = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/streams/patient_records_stage-{key}"


def patient_records_stream_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``patient_records.parquet``, a file or a folder of arriving files, into an append-only
    stage table and return the table once every file present has been processed."""
    # Written as a pattern, which a stream accepts for a single file too.
    source = f"{data_dir.rstrip('/')}/patient_records[.]parquet"
    root = _stream_root(spark, source)
    # Bounded batches: a backlog of many files is committed in several steps, not one.
    query = ingest_files(spark, source, PATIENT_RECORDS_SCHEMA, f"{root}/table", f"{root}/checkpoint",
                         max_files_per_trigger=1000)
    query.awaitTermination()
    return spark.read.schema(PATIENT_RECORDS_SCHEMA).parquet(f"{root}/table")

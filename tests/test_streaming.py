"""Restart-safe ingestion: the stage table equals its input files as a multiset."""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import functions as F

from tessera.sources import PATIENT_RECORDS_SCHEMA
from tessera.streaming import ingest_files


def _multiset(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_stop_and_restart_neither_loses_nor_duplicates(spark, data_root):
    raw = spark.read.schema(PATIENT_RECORDS_SCHEMA).parquet(os.path.join(data_root, "odd", "patient_records.parquet"))
    rows = raw.limit(600).withColumn("_part", F.pmod(F.col("record_id"), F.lit(3)))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    incoming, table, checkpoint = (os.path.join(work, d) for d in ("incoming", "table", "checkpoint"))

    def arrive(part: int) -> None:
        rows.filter(F.col("_part") == part).drop("_part").write.parquet(os.path.join(incoming, f"batch={part}"))

    arrive(0)
    arrive(1)
    # A continuous query that is stopped after its first one-file batch.
    first = ingest_files(spark, f"{incoming}/*/*.parquet", PATIENT_RECORDS_SCHEMA, table, checkpoint,
                         max_files_per_trigger=1, available_now=False, processing_time="1 second")
    while first.lastProgress is None:  # stop as soon as one batch has been committed
        time.sleep(0.1)
    first.stop()
    arrive(2)
    for _ in range(2):  # restart, then restart again with nothing new
        ingest_files(spark, f"{incoming}/*/*.parquet", PATIENT_RECORDS_SCHEMA, table, checkpoint).awaitTermination()
    got = spark.read.schema(PATIENT_RECORDS_SCHEMA).parquet(table)
    expected = spark.read.schema(PATIENT_RECORDS_SCHEMA).parquet(f"{incoming}/*/*.parquet")
    assert got.count() == expected.count() == rows.count()
    assert _multiset(got) == _multiset(expected)


def test_stage_query_equals_its_input(spark, data_root):
    from tessera.plans.patients import STREAM_STAGE_SQL
    from tessera.streaming import patient_records_stream_stage
    from tests.compare import assert_same_rows, duckdb_rows

    data_dir = os.path.join(data_root, "odd")
    for _ in range(2):  # a rerun finds no new file and adds nothing
        got = patient_records_stream_stage(spark, data_dir).collect()
    assert_same_rows(got, duckdb_rows(data_dir, STREAM_STAGE_SQL))


def test_late_files_are_read_and_neighbours_are_not(spark, data_root):
    from tessera.streaming import patient_records_stream_stage

    raw = spark.read.schema(PATIENT_RECORDS_SCHEMA).parquet(os.path.join(data_root, "odd", "patient_records.parquet"))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(work, "patient_records.parquet")
    raw.limit(100).coalesce(1).write.parquet(folder)
    raw.limit(7).write.parquet(os.path.join(work, "patient_records_backup.parquet"))
    assert patient_records_stream_stage(spark, work).count() == 100
    raw.limit(50).coalesce(1).write.mode("append").parquet(folder)
    newest = max((f for f in os.listdir(folder) if f.endswith(".parquet")),
                 key=lambda f: os.path.getmtime(os.path.join(folder, f)))
    month_ago = time.time() - 30 * 86400
    os.utime(os.path.join(folder, newest), (month_ago, month_ago))
    assert patient_records_stream_stage(spark, work).count() == 150

"""The price table depends on the rows that arrived, not on their order, batches or restarts."""

from __future__ import annotations

import itertools
import os
import tempfile
from datetime import date

from pyspark.sql import functions as F

from tessera.sources import HOUSE_SALES_SCHEMA
from tessera.streaming.prices import LATEST_PRICE_SQL, follow_prices, house_latest_price_stream, merge_prices, read_prices
from tests.compare import assert_same_rows, duckdb_rows


def _sales(spark, rows):
    blank = [None] * (len(HOUSE_SALES_SCHEMA) - 3)
    return spark.createDataFrame([(*r, *blank) for r in rows], HOUSE_SALES_SCHEMA)


def _root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_every_order_of_batches_gives_the_same_table(spark):
    # Made-up sales: late, repeated, undated and unpriced ones.
    batches = [
        [("1", "20150102T000000", "300"), ("2", None, "5"), ("3", "2015-02-30", "7"), ("4", "2015-01-01", " 1e3 ")],
        [("1", "2015-01-02", "$400"), ("1", "20140101T000000", "900"), ("2", "19991231T000000", None)],
        [("1", "2015-01-02", "299.5"), ("3", "20150230T000000", "6"), ("4", "2015-01-01\n", "9999999999999")],
    ]
    expected = {("1", date(2015, 1, 2), 300), ("2", date(1999, 12, 31), None), ("3", None, 7), ("4", date(2015, 1, 1), 1000)}
    for order in itertools.permutations(range(3)):
        root = _root()
        for at in (*order, order[0]):
            merge_prices(_sales(spark, batches[at]), root)
        assert {tuple(r) for r in read_prices(spark, root).collect()} == expected


def test_late_files_after_a_restart(spark, data_root):
    raw = spark.read.schema(HOUSE_SALES_SCHEMA).parquet(os.path.join(data_root, "odd", "house_sales.parquet"))
    work = _root()
    rows = raw.withColumn("_part", F.pmod(F.xxhash64("id", "date"), F.lit(3))).persist()
    assert read_prices(spark, f"{work}/state").count() == 0
    for part in (2, 0, 1):
        rows.filter(F.col("_part") == part).drop("_part").repartition(2).write.parquet(f"{work}/house_sales/{part}")
        follow_prices(spark, f"{work}/house_sales/*/*.parquet", f"{work}/state", 1).awaitTermination()
    assert_same_rows(read_prices(spark, f"{work}/state").collect(),
                     duckdb_rows(os.path.join(data_root, "odd"), LATEST_PRICE_SQL))


def test_query_equals_a_batch_result(spark, sf_small):
    for _ in range(2):
        got = house_latest_price_stream(spark, sf_small).collect()
    assert_same_rows(got, duckdb_rows(sf_small, LATEST_PRICE_SQL))

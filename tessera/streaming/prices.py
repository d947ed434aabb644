"""Keep each house's latest sale day and price up to date while sale files arrive.

The price table holds one row per house. Every batch is reduced to the latest day per house and the
highest price of that day, and merged into the table by the same rule. Merging a row twice or in
another order changes nothing, so late and repeated files need no special treatment, and a batch
that is repeated after a failure does no harm. No row is ever too late.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions import parse_day, parse_decimal
from tessera.session import shared_dir
from tessera.sources import HOUSE_SALES_SCHEMA, current_version, replace_table

PRICE_TABLE = "house_latest_price"
PRICE_SCHEMA = "id string, sale_day date, price decimal(10,0)"


def latest_prices(sales: DataFrame) -> DataFrame:
    """The latest ``sale_day`` of each ``id`` and the highest price of that day.

    Unknown days come before all others and unknown prices below all others.
    """
    return sales.groupBy("id").agg(F.max(F.struct("sale_day", "price")).alias("last")) \
        .select("id", "last.sale_day", "last.price")


def merge_prices(batch: DataFrame, root: str) -> None:
    """Merge raw sales into the price table under ``root``; a new version replaces the old one."""
    spark = batch.sparkSession
    known = current_version(spark, PRICE_TABLE, root)
    fresh = latest_prices(batch.select("id", parse_day("date").alias("sale_day"),
                                       parse_decimal("price", 10, 0).alias("price")))
    if known:
        fresh = latest_prices(spark.read.schema(PRICE_SCHEMA).parquet(known).unionByName(fresh))
    replace_table(fresh, PRICE_TABLE, root)


def follow_prices(spark: SparkSession, source: str, root: str, max_files_per_trigger: int = 1000,
                  available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Start a stream that merges every file matching ``source`` into the price table under ``root``.

    With ``available_now`` it takes the files present and stops. The table is rewritten once per
    batch, so batches should hold many files. Progress lives under ``root`` as well: a restart goes
    on where the last run ended.
    """
    # By default a stream skips files that are a week older than the newest one it has read.
    sales = spark.readStream.schema(HOUSE_SALES_SCHEMA).option("maxFileAge", "36500d") \
        .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    writer = sales.writeStream.option("checkpointLocation", f"{root}/checkpoint") \
        .foreachBatch(lambda batch, _: merge_prices(batch, root))
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return writer.trigger(**trigger).start()


def read_prices(spark: SparkSession, root: str) -> DataFrame:
    """The price table as of the last finished batch; empty before the first one."""
    known = current_version(spark, PRICE_TABLE, root)
    return spark.read.schema(PRICE_SCHEMA).parquet(known) if known else spark.createDataFrame([], PRICE_SCHEMA)


def house_latest_price_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow ``house_sales.parquet``, a file or a folder of arriving files, and return the price
    table once every file present has been merged."""
    # Written as a pattern, which a stream accepts for a single file too.
    source = f"{data_dir.rstrip('/')}/house_sales[.]parquet"
    # One table and checkpoint per source location, so different inputs never mix.
    root = f"{shared_dir(spark)}/streams/prices-{hashlib.sha1(source.encode('utf-8')).hexdigest()[:16]}"
    follow_prices(spark, source, root).awaitTermination()
    return read_prices(spark, root)


#: DuckDB: latest day and price of every house in ``house_sales``.
LATEST_PRICE_SQL = r"""
WITH sales AS (
  SELECT id,
         CASE WHEN regexp_full_match(date, '[0-9]{8}T000000') THEN CAST(try_strptime(date[1:8], '%Y%m%d') AS DATE)
              WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS day,
         CASE WHEN regexp_full_match(regexp_replace(price, '^\s+|\s+$', '', 'g'),
                                     '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DECIMAL(10, 0)) END AS price
  FROM house_sales),
latest AS (SELECT *, max(day) OVER (PARTITION BY id) AS last_day FROM sales)
SELECT id, max(last_day), max(price) FILTER (day IS NOT DISTINCT FROM last_day) FROM latest GROUP BY id
"""

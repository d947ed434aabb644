"""Scans of raw inputs and JDBC connectors.

All scans declare their schema, so Spark never samples the input to infer types and
column pruning / predicate pushdown reach the Parquet reader.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``).

    With ``schema`` the files are bound to the declared schema instead of their footer.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType,
    header: bool = True,
    mode: str = "PERMISSIVE",
    enforce_schema: bool = True,
) -> DataFrame:
    """Read CSV files with a header under a declared schema.

    Fields bind by position; in PERMISSIVE mode a field that does not parse becomes NULL,
    missing trailing fields are NULL and extra fields are dropped.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("mode", mode)
        .option("enforceSchema", enforce_schema)
        .csv(path)
    )


# Text as it is: quotes are doubled, backslashes are plain characters, blanks and line breaks stay.
_EXACT_CSV = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def csv_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header line to the new folder ``path``.

    NULL is an empty field and empty text is ``""``, so ``exact_csv_scan`` tells them apart.
    """
    df.write.mode("errorifexists").options(**_EXACT_CSV).csv(path)


def exact_csv_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read what ``csv_export`` wrote, every value unchanged.

    Text may hold line breaks, so each file is read by one task: as large as one task wrote it.
    """
    # Spark reads empty fields as this text, then all text equal to it as NULL. By default it is
    # empty, which would turn "" into NULL as well; so take one that no value holds.
    missing = uuid.uuid4().hex
    return spark.read.schema(schema).options(
        **_EXACT_CSV, multiLine=True, mode="FAILFAST", nullValue=missing).csv(path)


def jdbc_write(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "overwrite", num_partitions: int | None = None) -> None:
    """Replace (or append to) a database table with the rows of ``df``.

    Each partition writes over its own connection; ``num_partitions`` caps the number of
    concurrent connections so a large cluster does not overwhelm the database.
    Overwrite drops and recreates the table, so never overwrite a table the same plan reads.
    """
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole database table.

    Without a partition column the read is a single task; give a numeric ``partition_column``
    with bounds and ``num_partitions`` to split it into parallel range queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned JDBC read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()

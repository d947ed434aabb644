"""Running sums over a total order without funnelling all rows into one task.

A window ordered over a whole table (no PARTITION BY) runs in a single task. Instead the
rows are range-partitioned on the order into buckets, each bucket is summed, the small table
of bucket totals is prefix-summed into offsets, and a window inside each bucket adds its
offset. Range boundaries are sampled on the full sort key, so a heavily repeated leading key
(for example a tied score) is still split across buckets by the later keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def running_sums(
    df: DataFrame,
    order_by: Sequence[Column],
    sums: Mapping[str, Column],
    partition_by: Sequence[str] = (),
    num_buckets: int | None = None,
) -> DataFrame:
    """Add ``<name>`` = running sum of each expression in ``sums`` up to and including each row.

    Rows are ordered by ``order_by`` within each group of ``partition_by`` (a low-cardinality
    grouping such as a model name). Also adds ``total_<name>``, the group total. Rows that tie
    on the whole order are summed in an arbitrary but consistent order.

    The bucket assignment is frozen with a reliable checkpoint in the shared checkpoint folder,
    so both uses of it agree and a lost executor cannot reshuffle rows between buckets.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = list(partition_by)
    n = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = list(sums)
    inputs = df.select("*", *[expr.alias(f"_in_{k}") for k, expr in sums.items()])
    ranged = (
        inputs.repartitionByRange(n, *[F.col(p) for p in parts], *order_by)
        .withColumn("_bucket", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy(*parts, "_bucket").agg(*[F.sum(f"_in_{k}").alias(f"_bt_{k}") for k in names])
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*parts)
    offsets = totals.select(
        *parts,
        "_bucket",
        *[F.coalesce(F.sum(f"_bt_{k}").over(before), F.lit(0)).alias(f"_off_{k}") for k in names],
        *[F.sum(f"_bt_{k}").over(whole).alias(f"total_{k}") for k in names],
    )
    inside = Window.partitionBy(*parts, "_bucket").orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # The offsets table has at most buckets + groups - 1 rows, so broadcasting it (and, without
    # groups, ordering it in one task) costs nothing that grows with the data.
    joined = ranged.join(F.broadcast(offsets), [*parts, "_bucket"])
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{k}") + F.sum(f"_in_{k}").over(inside)).alias(k) for k in names],
        *[F.col(f"total_{k}") for k in names],
    )

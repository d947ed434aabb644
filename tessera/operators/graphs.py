"""Connected components of graphs that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def _keep(frame: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label the nodes of an undirected graph with the smallest node they can reach.

    Takes edges in columns ``a`` and ``b`` (any orderable type) and returns ``node`` and
    ``component``, one row per node that has an edge to another node. Loops, repeated edges and
    edges with a NULL end add nothing. Works by alternating large-star and small-star steps:
    every step links each node's neighbours to its smallest neighbour, so the number of edges
    never grows and a hub's edges stay separate rows that a skewed join can split.
    """
    links = _keep(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                 .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") > F.col("b")))
                 .distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        links = _keep(_small_star(_large_star(links)))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    centre = both.groupBy("a").agg(F.min("b").alias("low")).select(
        "a", F.least("a", "low").alias("low"))
    return (both.where("b > a").join(centre, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    centre = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(centre, "a").where("b > low").select(
        F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(centre.withColumnRenamed("low", "b")).distinct()

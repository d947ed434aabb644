"""Mix sources to target weights by Pareto order sampling.

Sources get word targets in proportion to their weights; no target exceeds a fixed multiple of
its source, and what a source cannot take goes to the others by weight. Every document first
gets the whole copies that its source's target allows for certain. The remaining words are
drawn without replacement: documents are ranked by their random odds divided by their inclusion
odds, and the lowest ranks are taken until the source's target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.frames import WORD, keep, small_side, spare_name, table

MAX_COPIES = 3
WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most: float = MAX_COPIES) -> DataFrame:
    """Word targets of sources that share all words by weight.

    Takes one row per source (``source``, ``source_size``) and adds ``target``. Weights repeat
    over the sources by code point, NULL last. A target stops at ``most`` times the source's
    size. With sources ordered by the level at which they fill up, the level of the others is
    the largest of (words left) / (weights left), so one running sum settles all rounds.
    """
    count = len(weights)
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (rank % count + 1).cast("int")))
    full = F.col("source_size") * F.lit(float(most))
    by_level = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    taken = F.coalesce(F.sum(full).over(by_level.rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0.0))
    left = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn(
        "level", (F.sum("source_size").over(everything) - taken) / left)
    return levels.select("source", "source_size", F.least(
        full, F.max("level").over(everything) * F.col("weight")).alias("target"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                most: int = MAX_COPIES, seed: int = 42, preference: Column | None = None,
                ) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    Takes ``doc_id``, ``text`` and ``source`` and returns the input columns with ``size``
    (words; NULL text: 0), ``source_size``, ``target`` and ``copies`` (0 to ``most``); columns
    of these names in the input are replaced. ``preference`` multiplies a document's odds of
    being drawn against others of its source. A source's words miss its target by at most half
    of the document at the cut, or half of the rows that repeat that document's id and text,
    as equal rows are drawn together. NULL is a source of its own. Draws depend on the
    seed, id and text only, so reruns agree. An empty table stays empty.
    """
    documents = documents.drop("size", "source_size", "target", "copies")
    odds = preference if preference is not None else F.lit(1.0)
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    random_odds = uniform / (1 - uniform) / odds
    drawn = keep(documents.select("source", size.alias("size"), random_odds.alias("random_odds")))
    sources = drawn.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count("*").alias("documents"))
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = keep(source_targets(sources.select("source", "source_size"), weights, most)
                .join(sources.select(F.col("source").alias("same"), "documents"),
                      F.col("source").eqNullSafe(F.col("same"))).drop("same")
                .withColumn("whole", F.floor(ratio + 1e-12))
                .withColumn("part", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
                .withColumn("inclusion_odds", F.col("part") / (1 - F.col("part")))
                .withColumn("wanted", F.col("part") * F.col("source_size")))
    own = spare_name(documents, "own_plan")
    cuts = plan.join(_rank_cuts(drawn, plan), F.col("source").eqNullSafe(F.col("cut_source")),
                     "left").select(F.struct("source", "source_size", "target", "whole",
                                             "inclusion_odds", "cut").alias(own))
    taken = _rank(random_odds, F.col(f"{own}.inclusion_odds")) <= F.col(f"{own}.cut")
    return (documents.withColumn("size", size)
            .join(small_side(cuts), F.col("source").eqNullSafe(F.col(f"{own}.source")))
            .withColumns({"source_size": F.col(f"{own}.source_size"),
                          "target": F.col(f"{own}.target"),
                          "copies": (F.col(f"{own}.whole") + F.coalesce(taken.cast("long"), F.lit(0)))
                          .cast("long")})
            .drop(own))


def _rank(random_odds: Column, inclusion_odds: Column) -> Column:
    """Pareto rank (random odds / inclusion odds), folded from 0..infinity into 0..1."""
    return random_odds / (random_odds + inclusion_odds)


def _rank_cuts(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """The highest rank to take in each source, so that the words taken come nearest to the wish.

    Ranks are first summed in about sqrt(documents) bins per source; only the bin in which the
    wish is met is then summed row by row, so no task holds a whole source.
    """
    rank = _rank(F.col("random_odds"), F.col("inclusion_odds"))
    ranked = (drawn.join(plan.where("part > 0").select(
        F.col("source").alias("cut_source"), "inclusion_odds", "wanted", "documents"),
        F.col("source").eqNullSafe(F.col("cut_source")))
        .select("cut_source", "wanted", "size", rank.alias("rank"),
                F.floor(rank * F.ceil(F.sqrt("documents"))).alias("bin")))
    bins = ranked.groupBy("cut_source", "bin").agg(F.sum("size").alias("words"),
                                                   F.first("wanted").alias("wanted"))
    before = F.sum("words").over(Window.partitionBy("cut_source").orderBy("bin")) - F.col("words")
    edge = (bins.withColumn("before", before)
            .where("before <= wanted").groupBy("cut_source")
            .agg(F.max_by(F.struct("bin", "before"), "bin").alias("edge"))
            .select(F.col("cut_source").alias("edge_source"), "edge.*"))
    inside = ranked.join(edge.withColumnRenamed("bin", "edge_bin"),
                         F.col("cut_source").eqNullSafe(F.col("edge_source"))
                         & (F.col("bin") == F.col("edge_bin")))
    upto = F.col("before") + F.sum("size").over(
        Window.partitionBy("cut_source").orderBy("rank"))
    missed = (inside.withColumn("missed", F.abs(upto - F.col("wanted")))
              .groupBy("cut_source").agg(
                  F.min_by("rank", F.struct("missed", "rank")).alias("near"),
                  F.min("missed").alias("missed"), F.first("edge_bin").alias("edge_bin"),
                  F.first(F.col("wanted") - F.col("before")).alias("gap"),
                  F.min("rank").alias("lowest")))
    # Taking nothing of the bin can be nearer than taking its first document.
    return missed.select("cut_source", F.when(F.col("missed") <= F.col("gap"), F.col("near"))
                         .otherwise(F.col("lowest") * (1 - 4e-16)).alias("cut"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, repeats counted."""
    return mix_sources(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"))

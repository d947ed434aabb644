"""Find each query's nearest vectors by inner product through short binary codes.

A learned rotation gives every vector a code: one bit per axis, its side of zero. Codes are cut
into substrings of 16 bits, and each shard of the vectors has an index for every substring. Two
codes that differ in few bits differ in very few bits of at least one substring (the pigeonhole
principle), so probing each index near the query's own substring retrieves every code within the
radius. The inner products of these vectors decide. The radius is set on a sample, such that it
holds most true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.frames import store, table
from tessera.llm.vectors import block_vectors, vector_blocks

#: Vectors of a shard, and queries that are sent to it at a time.
SHARD, QUERIES = 32_768, 2048
#: Most vectors that the rotation and the radius are learned from, and that ask for neighbours.
SAMPLE, SAMPLE_QUERIES = 20_000, 500
#: Share of true neighbours that the radius has to hold on the sample.
HELD = 0.97
TURNS = 30
BITS = 16


@dataclass(frozen=True)
class Codes:
    """A rotation, one column per bit, and the radius within which codes are retrieved."""

    rotation: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Codes in substrings of 16 bits, one line per vector."""
        return substrings(vectors @ self.rotation > 0)


def substrings(bits: np.ndarray) -> np.ndarray:
    padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % BITS)))
    return np.packbits(padded, axis=1).view(np.uint16)


def learn_rotation(sample: np.ndarray) -> np.ndarray:
    """Principal axes, turned until the vectors lie as close to their codes as they can."""
    _, axes = np.linalg.eigh(sample.T @ sample)
    turned = sample @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(7).normal(size=axes.shape))
    for _ in range(TURNS):
        left, _, right = np.linalg.svd(turned.T @ np.where(turned @ turn > 0, 1.0, -1.0))
        turn = left @ right
    return axes @ turn


def learn_codes(sample: np.ndarray, count: int, best: int) -> Codes:
    """Codes for ``count`` vectors like those in the sample, to find the ``best`` nearest."""
    rotation = learn_rotation(sample)
    codes = Codes(rotation, rotation.shape[1])
    signs = codes.of(sample)
    # A sample of one in ten vectors holds about one in ten of the nearest ones.
    wanted = min(len(sample) - 1, max(1, round(best * len(sample) / count)))
    distances = []
    for row in range(min(SAMPLE_QUERIES, len(sample)) if wanted > 0 else 0):
        score = sample @ sample[row]
        score[row] = -np.inf
        near = np.argpartition(-score, wanted - 1)[:wanted]
        distances.append(np.bitwise_count(signs[near] ^ signs[row]).sum(axis=1))
    if not distances:
        return codes
    return Codes(rotation, int(np.quantile(np.concatenate(distances), HELD, method="higher")))


class Shard:
    """Vectors with an index for every substring of their codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: Codes):
        self.ids, self.vectors, self.radius = ids, vectors, codes.radius
        self.codes = codes.of(vectors)
        self.index = []
        for column in self.codes.T:
            order = np.argsort(column, kind="stable")
            values, sizes = np.unique(column, return_counts=True)
            self.index.append((values, sizes, order))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs from ``code`` in at most ``radius`` bits."""
        part, more = divmod(radius, len(self.index))
        found = np.zeros(len(self.ids), bool)
        for at, (values, sizes, order) in enumerate(self.index):
            # If the first substrings all differ in more than `part` bits, one of the others
            # differs in fewer.
            allowed = part if at <= more else part - 1
            found[order[np.repeat(np.bitwise_count(values ^ code[at]) <= allowed, sizes)]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]

    def nearest(self, query, vector: np.ndarray, code: np.ndarray, best: int) -> tuple:
        """Ids and inner products of the ``best`` rows found, without the query's own row."""
        radius = self.radius
        while True:
            rows = self.within(code, radius)
            rows = rows[self.ids[rows] != query]
            if len(rows) >= best or radius >= BITS * len(self.index):
                break
            radius += len(self.index)
        # Row by row, so that equal vectors get equal scores wherever they lie.
        scores = np.einsum("ij,j->i", self.vectors[rows].astype(float), vector)
        if len(rows) > best:
            chosen = scores >= np.partition(scores, -best)[-best]
            rows, scores = rows[chosen], scores[chosen]
        order = np.lexsort((self.ids[rows], -scores))[:best]
        return self.ids[rows[order]], scores[order]


def nearest_vectors(frame: DataFrame, queries: DataFrame, best: int = 20, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """The ``best`` vectors of ``frame`` with the largest inner product, for each query.

    Both tables have the id and vector columns; others are not read. Returns ``query_id``,
    ``rank``, the id column and ``score``, ties by smaller id. Ids are whole numbers; a row with
    the query's own id is not a candidate. Vectors that are NULL, empty or zero or hold NULL or
    non-finite entries take no part, nor do rows without an id or of another length than most.
    A query always gets ``best`` rows if there are as many candidates: where the radius holds too
    few, it grows. Repeated rows are found repeatedly but ask once; different queries with one id
    share its ranks. Nothing is found in an empty table. Queries meet every shard in blocks; each shard passes on its ``best`` alone.
    """
    schema = "query_id long, rank int, vec_id long, score double".replace("vec_id", f"`{id_column}`")
    named = [f.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
             .where("id is not null") for f in (frame, queries)]
    count = named[0].count()
    share = min(1.0, SAMPLE / max(count, 1))
    picked = named[0].where(F.pmod(F.xxhash64("id", "vector"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample: dict[int, list[np.ndarray]] = {}
    for block in vector_blocks(picked, "id", "vector", SHARD).toLocalIterator():
        vectors = block_vectors(block).astype(float)
        sample.setdefault(block["width"], []).append(vectors[vectors.any(axis=1)])
    if not sample:
        return frame.sparkSession.createDataFrame([], schema)
    usual = max(sample, key=lambda width: (sum(map(len, sample[width])), width))
    codes = learn_codes(np.concatenate(sample[usual]), count, best)

    # Every block of queries goes to every group of shards, each a task of its own. Groups hold
    # full shards, but there are enough of them to keep all cores busy.
    shards = store(vector_blocks(named[0], "id", "vector", SHARD).where(F.col("width") == usual))
    cores = frame.sparkSession.sparkContext.defaultParallelism
    groups = max(1, -(-count // SHARD), min(shards.count(), cores))
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    shards = shards.withColumn("group", F.pmod(F.spark_partition_id() + within, F.lit(groups))) \
        .repartition(groups, "group")
    asked = vector_blocks(named[1].distinct(), "id", "vector", QUERIES).where(F.col("width") == usual) \
        .select(F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
                F.explode(F.expr(f"sequence(0L, {groups - 1}L)")).alias("group"))

    def answer(shard: Shard, ids: np.ndarray, vectors: np.ndarray) -> Iterator[pd.DataFrame]:
        rows = [(query, *shard.nearest(query, vector, code, best))
                for query, vector, code in zip(ids, vectors, codes.of(vectors)) if vector.any()]
        if rows and len(shard.ids):
            queries, found, scores = zip(*rows)
            yield pd.DataFrame({"query_id": np.repeat(queries, [len(own) for own in found]),
                                "found": np.concatenate(found), "score": np.concatenate(scores)})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, shard = None, None
        for batch in batches:
            for row in batch.to_dict("records"):
                # The blocks that one shard meets mostly follow each other.
                if row["vectors"] != known:
                    known, vectors = row["vectors"], block_vectors(row)
                    real = vectors.any(axis=1)
                    shard = Shard(np.asarray(row["ids"])[real], vectors[real], codes)
                yield from answer(shard, row["query_ids"], block_vectors(
                    {"ids": row["query_ids"], "width": usual, "vectors": row["query_vectors"]}).astype(float))

    found = shards.join(asked, "group").mapInPandas(search, "query_id long, found long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best) \
        .select("query_id", "rank", F.col("found").alias(id_column), "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    embeddings = table(spark, data_dir, "embeddings")
    return nearest_vectors(embeddings, embeddings.where("vec_id % 20 = 0"))

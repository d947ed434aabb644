"""Find groups of near-duplicate documents by the Jaccard similarity of their word shingles.

The overlaps of all documents are the product of the document-by-shingle matrix with its
transpose. Only blocks of that product that can hold a similar pair are computed:

1. Documents with equal shingle sets become one row of the matrix.
2. Two sets of similarity ``s`` or more miss few of each other's shingles. So the first shingles
   of both in one fixed order have a known number in common. Each document sends only those to
   count in how many rows they occur, and drops out if too few of them occur elsewhere. This is
   repeated on the documents that are left.
3. Of the remaining shingles only the rarest are kept; a similar pair must share one of them.
   Documents that share one, directly or through others, form a block.
4. Within blocks, tasks multiply the sparse rows, accumulate overlaps and keep pairs that reach
   the similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import frequent_places, has_bit, small_side, store, table
from tessera.operators.graphs import connected_components

#: Rows of the matrix that one task multiplies with as many others.
TILE = 3000
#: Fewest and most places by which shingles that occur once are recognised; one bit of each is sent
#: to every task.
FEWEST_PLACES, MOST_PLACES = 1 << 20, 1 << 28


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``words`` words; a link needs ``percent`` * union <= 100 * intersection."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 50 <= self.percent <= 100:
            raise ValueError("words must be positive and percent from 50 to 100")

    def missing(self, size):
        """Most shingles of a set of ``size`` that a linked set can lack."""
        return size * (100 - self.percent) // 100

    def common(self, size):
        """Shingles that linked sets of ``size`` or more share among their first ones."""
        return self.missing(size) * 2 // 3 + min(size // 4, 8) + 1

    def first(self, size):
        """How many of its first shingles a set of ``size`` has to send."""
        return np.minimum(size, self.missing(size) + self.common(size))

    def linkable(self, size):
        """Whether any other set can be linked with one of ``size``."""
        return size * 100 // self.percent > size


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words; the whole text if shorter."""
    runs = (text or "").encode().lower().split()
    if not runs:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, runs), np.uint64, len(runs))
    length = min(words, len(runs))
    mixed = np.full(len(runs) - length + 1, length, np.uint64)
    for at in range(length):
        mixed = (mixed ^ hashes[at:at + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def node_hash(row: bytes) -> int:
    """A signed 64-bit hash that names a shingle set."""
    return xxhash.xxh3_64_intdigest(row) - (1 << 63)


def number_of_places(documents: DataFrame) -> int:
    """A power of two that grows with the text, so that about as many shingles share a place by chance."""
    characters = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    return min(max(1 << (characters // 2).bit_length(), FEWEST_PLACES), MOST_PLACES)


def shingle_places(hashes: np.ndarray, places: int) -> np.ndarray:
    # The low bits: shingles are chosen by their high ones.
    return (hashes & np.uint64(places - 1)).astype(np.int64)


def repeated_places(documents: DataFrame, similarity: Similarity, places: int) -> np.ndarray:
    """One bit for each place that more than one of all first shingles falls on."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(text.as_py(), similarity.words) for text in batch.column(0)]
            firsts = [own[:similarity.first(len(own))] for own in sets if similarity.linkable(len(own))]
            found, counts = np.unique(shingle_places(np.concatenate(firsts or [np.empty(0, np.uint64)]), places),
                                      return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(counts)],
                                             names=["place", "count"])

    return frequent_places(documents.select("text").mapInArrow(place, "place int, count long"), 2, places)


def shingle_sets(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Per document: id, set size, hash of the set (``node``) and its first shingles.

    First shingles that certainly occur nowhere else are left out.
    """
    places = number_of_places(documents)
    repeated = documents.sparkSession.sparkContext.broadcast(repeated_places(documents, similarity, places))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, firsts = [], [], []
            for text in batch.column(1):
                hashes = shingle_hashes(text.as_py(), similarity.words)
                size = len(hashes)
                first = hashes[:similarity.first(size) if similarity.linkable(size) else 0]
                sizes.append(size)
                nodes.append(node_hash(hashes.tobytes()) if size else None)
                firsts.append(first[has_bit(repeated.value, shingle_places(first, places))].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array(nodes, pa.int64()), pa.array(firsts, pa.list_(pa.int64()))],
                names=["doc_id", "size", "node", "first"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        build, f"doc_id {id_type}, size long, node long, first array<long>")


def _blocks(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Blocks of sets that may be similar, as ``node`` and ``component``."""
    # Shingles shared with any linked set among the first ones: `common` of the smallest such set.
    smallest = f"((size * {similarity.percent} + 99) div 100)"
    least = F.expr(f"{smallest} * {100 - similarity.percent} div 100 * 2 div 3 "
                   f"+ least({smallest} div 4, 8) + 1")
    rows = sets.where(F.col("node").isNotNull() & (F.size("first") >= least)).groupBy("node", "size").agg(F.first("first").alias("first"))
    entries = rows.select("node", "size", F.explode("first").alias("shingle"))
    count = None
    while True:
        # Sets that drop out take their shingles with them, which can leave others with too few.
        shared = entries.groupBy("shingle").agg(F.count("*").alias("rows")).where("rows > 1")
        found = store(entries.join(shared, "shingle").groupBy("node", "size")
                     .agg(F.sort_array(F.collect_list(F.struct("rows", "shingle"))).alias("found"))
                     .where(F.size("found") >= least))
        before, count = count, found.count()
        if before is not None and count >= 0.98 * before:
            break
        entries = found.select("node", "size", F.explode("found.shingle").alias("shingle"))
    # A linked set shares at least `least` of these, so one of its rarest count - least + 1.
    rare = store(found.select("node", F.explode(F.slice(
        "found", F.lit(1), (F.size("found") - least + 1).cast("int"))).alias("found"))
        .select("node", "found.shingle"))
    hubs = rare.groupBy("shingle").agg(F.min("node").alias("hub"), F.count("*").alias("rows"))
    return connected_components(
        rare.join(hubs.where("rows > 1"), "shingle").select("node", "hub"), "node", "hub")


def linked_rows(rows: list[np.ndarray], percent: int) -> np.ndarray:
    """Label rows of a sparse 0/1 matrix with the first row they are linked to.

    Accumulates overlaps of one row with all others at a time. A link between two groups always
    has an end outside the largest group, so rows of the largest group need no turn of their own.
    """
    count = len(rows)
    sizes = np.array([len(row) for row in rows])
    _, terms = np.unique(np.concatenate(rows), return_inverse=True)
    owners = np.repeat(np.arange(count), sizes)[np.argsort(terms, kind="stable")]
    ends = np.cumsum(np.bincount(terms))
    starts = np.concatenate([[0], ends[:-1]])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    labels, waiting = np.arange(count), np.ones(count, bool)
    members = np.ones(count, np.int64)
    while True:
        turn = np.flatnonzero(waiting & (labels != members.argmax()))
        if not len(turn):
            return labels
        row = turn[0]
        waiting[row] = False
        own = terms[offsets[row]:offsets[row + 1]]
        lengths = ends[own] - starts[own]
        spots = np.arange(lengths.sum()) + np.repeat(starts[own] - np.cumsum(lengths) + lengths,
                                                     lengths)
        overlap = np.bincount(owners[spots], minlength=count)
        near = overlap * 100 >= percent * (sizes + sizes[row] - overlap)
        joined = np.unique(labels[near])
        if len(joined) > 1:
            first = joined[0]
            labels[np.isin(labels, joined)] = first
            members[first] = members[joined].sum()
            members[joined[1:]] = 0


def _links(texts: DataFrame, blocks: DataFrame, similarity: Similarity) -> DataFrame:
    """Multiply the rows of every block; returns links (``a``, ``b``) that connect its groups.

    Small blocks are pooled to fill a task. Large ones are cut into tiles; each pair of tiles is
    a task of its own, so no task holds more than two tiles.
    """
    sizes = blocks.groupBy("component").agg(F.count("*").alias("rows"))
    total = blocks.count()
    pools = max(1, total // TILE)
    tiles = F.ceil(F.col("rows") / TILE).cast("int")
    tile = F.pmod(F.xxhash64("node", F.lit(1)), tiles).cast("int")
    placed = (blocks.join(sizes, "component")
              .withColumn("block", F.when(tiles == 1, F.pmod(F.xxhash64("component"), F.lit(pools)))
                          .otherwise(F.col("component")))
              .withColumn("tile", tile).withColumn("tiles", tiles))

    def multiply(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node")
        labels = linked_rows([np.frombuffer(row, np.uint64) for row in group["row"]],
                             similarity.percent)
        nodes = group["node"].to_numpy()
        moved = labels != np.arange(len(labels))
        return pd.DataFrame({"a": nodes[moved], "b": nodes[labels[moved]]})

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["row"] = [shingle_hashes(text, similarity.words).tobytes()
                            for text in batch.pop("text")]
            # Rows that share an id with the chosen one may hold another text.
            yield batch[[node_hash(row) == node for row, node in zip(batch["row"], batch["node"])]]

    rows = texts.join(placed, "node").select("node", "block", "tiles", "tile", "text") \
        .mapInPandas(encode, "node long, block long, tiles int, tile int, row binary")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    return (rows.withColumn("other", other)
            .withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
            .groupBy("block", "tiles", "low", "high").applyInPandas(multiply, "a long, b long"))


def near_duplicates(documents: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Group documents that are linked by similar shingle sets.

    Takes ``doc_id`` and ``text`` and returns ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` that links lead to, its own included. Words are runs between ASCII white
    space with A-Z in lower case; a text with fewer words than a shingle is one shingle. NULL
    texts and texts without words have no shingles and are linked with nothing. There is one row
    for each input row; rows that share an id keep their own groups. An empty table stays empty.
    Other columns are not read.
    """
    documents = documents.select("doc_id", "text")
    sets = store(shingle_sets(documents, similarity))
    blocks = store(_blocks(sets, similarity))
    chosen = (sets.join(blocks.select("node"), "node", "left_semi")
              .groupBy("node").agg(F.min("doc_id").alias("doc_id")))
    chosen = small_side(chosen.withColumnRenamed("doc_id", "chosen_id"))
    texts = documents.join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen_id"))) \
        .select(chosen["node"], documents["text"])
    groups = connected_components(_links(texts, blocks, similarity))
    labelled = sets.select("doc_id", "size", "node").join(
        groups.withColumnRenamed("component", "group"), "node", "left") \
        .withColumn("group", F.coalesce("group", "node"))
    smallest = labelled.where("node is not null").groupBy("group").agg(
        F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "group", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 90% the same."""
    return near_duplicates(table(spark, data_dir, "documents"), Similarity(3, 90))

"""Mine collocations: word sequences that occur together far more often than their parts suggest.

The corpus is one weighted graph. Every word occurrence opens a window of up to four words that
ends early where its piece of text ends. Windows of four words are edges between two overlapping
nodes of three words; the others are the corrections for piece ends. What flows out of a node,
along edges and by ends, is how often its phrase occurs, so the counts of all shorter phrases
follow from the windows without reading the texts again. A node whose flow nearly all goes along one
edge says no more than that edge, and the two become one: only the longer phrase is reported.

A pair of neighbouring words that is too rare for any phrase cuts the piece there. That changes no
count of a frequent phrase, and keeps most windows short. Rare pairs are recognised by counting
pairs in a table of fixed size, in which pairs that share a place count together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.frames import frequent_places, has_bit, store, table

LONGEST = 4
#: Places in the table of pair counts; one bit of each is sent to every task (8 MB).
PLACES = 1 << 26
#: Bytes of text that are counted at a time.
PORTION = 4_000_000
#: Marks the ends of pieces: no word can hold it.
END = b"."
_TO_END = bytes(ord(END) if chr(i) in ".,;:!?\n\v\f\r" else i for i in range(256))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def text_parts(text: str | None, portion: int) -> Iterator[bytes]:
    """The text in lower case (A-Z) with marked piece ends; long texts in parts of whole pieces."""
    marked, start = (text or "").encode().lower().translate(_TO_END), 0
    while start < len(marked):
        end = marked.find(END, start + portion) + 1 or len(marked)
        yield marked[start:end]
        start = end


def portions(batches: Iterator[pa.RecordBatch],
             portion: int) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """Texts of one language as word numbers, with the words; 0 stands between pieces."""
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}

    def number(lang: str) -> tuple[str, np.ndarray, list[bytes]]:
        found = END.join(waiting.pop(lang)).replace(END, b" . ").split()
        numbers = {END: 0}
        coded = np.fromiter((numbers.setdefault(word, len(numbers)) for word in found), np.int64, len(found))
        return lang, np.concatenate([coded, np.zeros(LONGEST, np.int64)]), list(numbers)

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for part in text_parts(text.as_py(), portion):
                waiting.setdefault(lang, []).append(part)
                sizes[lang] = sizes.get(lang, 0) + len(part)
                if sizes[lang] >= portion:
                    sizes[lang] = 0
                    yield number(lang)
    for lang in list(waiting):
        yield number(lang)


def pair_places(lang: str, coded: np.ndarray, words: list[bytes], places: int) -> np.ndarray:
    """The place of every word and its successor in the table of pair counts."""
    seed = xxhash.xxh3_64_intdigest(lang.encode())
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(word, seed) for word in words), np.uint64, len(words))[coded]
    mixed = (hashes[:-1] * _FACTOR ^ hashes[1:]) * _FACTOR
    return (mixed >> np.uint64(64 - (places.bit_length() - 1))).astype(np.int64)


def frequent_pairs(texts: DataFrame, least: int, places: int, portion: int) -> np.ndarray:
    """One bit for each place in which pairs occur at least ``least`` times."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, coded, words in portions(batches, portion):
            within = (coded[:-1] > 0) & (coded[1:] > 0)
            found, counts = np.unique(pair_places(lang, coded, words, places)[within], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.astype(np.int32)), pa.array(counts)], names=["place", "count"])

    return frequent_places(texts.mapInArrow(count, "place int, count long"), least, places)


def count_windows(texts: DataFrame, least: int, places: int = PLACES,
                  portion: int = PORTION) -> DataFrame:
    """``lang, size, phrase, count`` of the windows that open at every word."""
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_pairs(texts, least, places, portion))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, coded, words in portions(batches, portion):
            joined = has_bit(frequent.value, pair_places(lang, coded, words, places))
            joined &= (coded[:-1] > 0) & (coded[1:] > 0)
            starts = np.flatnonzero(coded)
            sizes, open_ = np.ones(len(starts), np.int64), np.ones(len(starts), bool)
            key = coded[starts]
            for ahead in range(1, LONGEST):
                open_ &= joined[starts + ahead - 1]
                sizes += open_
                # Numbers of the windows so far leave room for one more word.
                _, key = np.unique(key, return_inverse=True)
                key = key * len(words) + np.where(open_, coded[starts + ahead], 0)
            _, first, counts = np.unique(key, return_index=True, return_counts=True)
            phrases = [b" ".join([words[c] for c in coded[at:at + size]])
                       for at, size in zip(starts[first].tolist(), sizes[first].tolist())]
            for at in range(0, len(phrases), 100_000):
                part = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(phrases[part])), pa.array(sizes[first[part]].astype(np.int32)),
                     pa.array(phrases[part], pa.binary()).cast(pa.string()), pa.array(counts[part])],
                    names=["lang", "size", "phrase", "count"])

    return texts.mapInArrow(count, "lang string, size int, phrase string, count long") \
        .groupBy("lang", "size", "phrase").agg(F.sum("count").alias("count"))


def first_words(phrase: Column | str, count: Column | int) -> Column:
    return F.call_function("substring_index", phrase if isinstance(phrase, Column) else F.col(phrase),
                           F.lit(" "), count if isinstance(count, Column) else F.lit(count))


def phrase_counts(windows: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of each length that occur at least ``least`` times, and each language's words.

    A phrase occurs as often as windows begin with it: its node's flow along edges, which are
    phrases one word longer, and the windows that end with it.
    """
    windows = store(windows)
    flow, frequent = None, None
    for size in range(LONGEST, 0, -1):
        ends = windows.where(F.col("size") == size).select("lang", "phrase", "count")
        flow = ends if flow is None else store(
            flow.select("lang", first_words("phrase", size).alias("phrase"), "count")
            .unionByName(ends).groupBy("lang", "phrase").agg(F.sum("count").alias("count")))
        level = flow.where(F.col("count") >= least).withColumn("size", F.lit(size))
        frequent = level if frequent is None else frequent.unionByName(level)
    return store(frequent), flow.groupBy("lang").agg(F.sum("count").alias("n"))


def collocations(documents: DataFrame, least: int = 30, best: int = 2000, share: int = 80,
                 places: int = PLACES, portion: int = PORTION) -> DataFrame:
    """Each language's ``best`` phrases of two to four words by how tightly they hold together.

    Takes ``text`` and ``lang`` (NULL: ``und``); other columns are not read. Pieces end at
    ``.,;:!?`` and line breaks, words at blanks and tabs; A-Z count as a-z. A phrase has to occur
    ``least`` times. Cut in two, it scores 2,000,000 times its count ``a`` by the sum of the counts
    ``l`` and ``r`` of its parts, rounded down; the lowest-scoring cut counts, then the first. It is
    left out if a longer phrase around it has at least ``share`` percent of its count. Returns
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and
    ``score``; equal scores rank by ``a``, then by phrase. Repeated rows count repeatedly. NULL and
    empty texts add nothing, and empty tables give no rows. ``places`` (a power of two) and
    ``portion`` bound memory and do not change the result.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    frequent, words = phrase_counts(count_windows(texts, least, places, portion), least)
    longer = frequent.where("size > 2")
    # A phrase lies in a longer one as its beginning or end, or in one between them that is as frequent.
    around = longer.select("lang", "count", F.explode(F.array(
        first_words("phrase", F.col("size") - 1), first_words("phrase", 1 - F.col("size")))).alias("phrase")) \
        .groupBy("lang", "phrase").agg(F.max("count").alias("around"))
    cuts = frequent.where("size > 1").join(around, ["lang", "phrase"], "left") \
        .where(F.coalesce(F.col("around") * 100 < F.col("count") * share, F.lit(True))) \
        .select("lang", "phrase", F.col("count").alias("a"), "size",
                F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    parts = [frequent.select("lang", F.col("phrase").alias(side), F.col("count").alias(name))
             for side, name in (("before", "l"), ("after", "r"))]
    scored = cuts.withColumns({"before": first_words("phrase", F.col("cut")),
                               "after": first_words("phrase", F.col("cut") - F.col("size"))}) \
        .join(parts[0], ["lang", "before"]).join(parts[1], ["lang", "after"]) \
        .withColumn("score", F.expr("cast(a as decimal(25, 0)) * 2000000 div (cast(l as decimal(25, 0)) + r)"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("lowest")).select("lang", "phrase", "a", "lowest.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best) \
        .join(words, "lang") \
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 tightest phrases of every language."""
    return collocations(table(spark, data_dir, "documents"))

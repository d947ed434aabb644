"""Fingerprints of documents that add up over their passages.

A passage is hashed to a vector of 64 zeros and ones and eight numbers of 32 bits; a document's
fingerprint is the sum of its passages' vectors. The order of passages does not matter, and
passages are inserted or deleted by adding or subtracting their vectors. Lanes of passages that
two documents share cancel out, so the squared difference of the 64 narrow lanes estimates how many
passages they do not share. The eight wide lanes, from hashes of their own, tell different
documents apart: passages repeated any number of times change them, as they never wrap around.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.frames import keep, table

#: A passage ends before the first character that follows a line break or punctuation.
PASSAGE_END = r"(?<=[\n.,;:!?|#$%&*] ?)(?![\s.,;:!?|#$%&*])"
#: Each of these 64-bit words holds two narrow lanes of 32 bits, so no sum can carry over.
WORDS = 32
#: Hashes that give two wide lanes each. A wide lane has a 64-bit word for itself.
WIDE_HASHES = 4
_PAIR = (1 << 32) | 1


def passage_hashes(passage: Column) -> list[Column]:
    """One hash for the narrow lanes, then one for each pair of wide lanes."""
    return [F.xxhash64(passage), *[F.xxhash64(F.lit(k), passage) for k in range(WIDE_HASHES)]]


def hash_words(hashes: list[Column]) -> list[Column]:
    """The vector of one passage: bits k and k + 32 of its first hash are the lanes of word k, and
    the halves of the other hashes follow."""
    narrow = [F.shiftrightunsigned(hashes[0], k).bitwiseAND(F.lit(_PAIR)) for k in range(WORDS)]
    return narrow + [half for wide in hashes[1:] for half in (
        wide.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(wide, 32))]


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text",
                 passage_end: str = PASSAGE_END) -> DataFrame:
    """Add up the passage vectors of every text.

    Returns ``keys``, ``lanes`` (array of 32 words with two narrow lanes each and 8 wide lanes) and
    ``passages`` (their number, below 2^31). Rows with equal keys are summed as one document. A NULL or empty text has one empty
    passage. An empty table gives no rows.
    """
    passages = texts.select(*keys, F.explode(F.split(F.coalesce(text, F.lit("")), passage_end))
                            .alias("passage")).select(*keys, *[
                                hashed.alias(f"hash{k}")
                                for k, hashed in enumerate(passage_hashes(F.col("passage")))])
    words = hash_words([F.col(f"hash{k}") for k in range(1 + WIDE_HASHES)])
    sums = [F.sum(word).alias(f"w{k}") for k, word in enumerate(words)]
    return passages.groupBy(*keys).agg(F.count("*").alias("passages"), *sums).select(
        *keys, F.array(*[f"w{k}" for k in range(len(words))]).alias("lanes"), "passages")


def insert_passage(lanes: Column, passage: Column) -> Column:
    """The lanes of a document after ``passage`` is added to it."""
    return F.zip_with(lanes, F.array(*hash_words(passage_hashes(passage))), lambda a, b: a + b)


def delete_passage(lanes: Column, passage: Column) -> Column:
    """The lanes of a document after one occurrence of ``passage`` is removed from it."""
    return F.zip_with(lanes, F.array(*hash_words(passage_hashes(passage))), lambda a, b: a - b)


def likeness(lanes: Column, passages: Column, other: Column, other_passages: Column) -> Column:
    """Estimated share of passages in common, 0 to 1; 1 for equal fingerprints.

    With narrow lanes of -1 and 1 in place of 0 and 1, the mean square of the lanes' differences is the
    number of passages that only one side has, with a relative error of about 18%.
    """
    surplus = passages - other_passages
    half = F.lit(0xFFFFFFFF)

    def squares(total: Column, pair: Column) -> Column:
        low = pair["a"].bitwiseAND(half) - pair["b"].bitwiseAND(half)
        high = F.shiftrightunsigned(pair["a"], 32) - F.shiftrightunsigned(pair["b"], 32)
        return (total + F.pow(2 * low - surplus, F.lit(2.0))
                + F.pow(2 * high - surplus, F.lit(2.0)))

    apart = F.aggregate(F.zip_with(F.slice(lanes, 1, WORDS), F.slice(other, 1, WORDS), lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
                        F.lit(0.0), squares) / (2 * WORDS)
    return F.greatest(F.lit(0.0), 1 - apart / (passages + other_passages))


def fingerprint_text(lanes: Column) -> Column:
    """The 64 narrow lanes modulo 2^16 and the 8 wide ones in full, as 384 hexadecimal digits."""
    def digits(words: Column, width: int) -> Column:
        return F.array_join(F.transform(words, lambda word: F.lpad(F.lower(F.hex(word)), width, "0")), "")

    narrow = F.transform(F.slice(lanes, 1, WORDS), lambda word: F.shiftrightunsigned(word, 16)
                         .bitwiseAND(F.lit(0xFFFF0000)).bitwiseOR(word.bitwiseAND(F.lit(0xFFFF))))
    return F.concat(digits(narrow, 8), digits(F.slice(lanes, WORDS + 1, 2 * WIDE_HASHES), 16))


def with_next(documents: DataFrame, ranges: int) -> DataFrame:
    """Pair every document with the one after it by ``doc_id``, the last one with the first.

    Documents are dealt into ``ranges`` id ranges of about equal size, with the first document of
    each range repeated at the end of the range before it; so each text is shuffled once and no
    task sees more than its range. Returns ``range``, ``place`` (position in the range),
    ``borrowed`` (true for repeated rows), ``doc_id``, ``text`` and ``next_text``. Rows with equal
    ids are ordered by their text's hash; NULL ids come first.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bounds = documents.agg(F.percentile_approx(
        "doc_id", [k / ranges for k in range(1, ranges)], 20 * ranges)).first()[0] if ranges > 1 \
        else None
    edges = F.array(*[F.lit(edge) for edge in sorted(set(bounds or []))])
    dealt = documents.withColumn("range", F.when(F.col("doc_id").isNull(), 0).otherwise(
        F.size(F.filter(edges, lambda edge: edge < F.col("doc_id")))) if bounds else F.lit(0))
    firsts = keep(dealt.groupBy("range").agg(F.min(F.struct("doc_id")).alias("first"))
                  .select("range", F.col("first.doc_id").alias("first_id")))
    by_range = Window.orderBy("range")
    before = firsts.select("first_id", F.coalesce(
        F.lag("range").over(by_range), F.max("range").over(Window.partitionBy())).alias("to"))
    # At most one row for each range.
    borrowed = documents.join(F.broadcast(before), F.col("doc_id").eqNullSafe(F.col("first_id"))) \
        .select("doc_id", "text", F.col("to").alias("range"), F.lit(True).alias("borrowed"))
    ordered = Window.partitionBy("range").orderBy(
        "borrowed", F.col("doc_id").asc_nulls_first(), "tie")
    return (dealt.withColumn("borrowed", F.lit(False)).unionByName(borrowed)
            .withColumn("tie", F.xxhash64("text"))
            .withColumn("place", F.row_number().over(ordered))
            .withColumn("next_text", F.lead("text").over(ordered)).drop("tie"))


def edited_text() -> Column:
    """The text with its last half replaced by as many characters from the next document."""
    half = F.floor(F.length("text") / 2).cast("int")
    return F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                    F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document, its half-edited text, and their likeness to each other."""
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = with_next(table(spark, data_dir, "documents"), ranges) \
        .withColumn("edited", edited_text())
    keys = ["range", "borrowed", "place", "doc_id", "n_chars", "edited_sha256", "version"]
    versions = pairs.select(
        "range", "borrowed", "place", "doc_id", F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.posexplode(F.array("text", "edited")).alias("version", "text"))
    # Each range lies in one partition already, so neither the sums nor the windows shuffle.
    order = Window.partitionBy("range").orderBy("borrowed", "place", "version")
    ahead = {f"{name}_{step}": F.lead(name, step).over(order)
             for name in ("lanes", "passages") for step in (1, 2)}
    return fingerprints(versions, keys).withColumns(ahead).where("version = 0 and not borrowed") \
        .select("doc_id", "n_chars", "edited_sha256",
                fingerprint_text(F.col("lanes")).alias("fingerprint"),
                fingerprint_text(F.col("lanes_1")).alias("edited_fingerprint"),
                *[likeness(F.col("lanes"), F.col("passages"), F.col(f"lanes_{step}"),
                           F.col(f"passages_{step}")).alias(name)
                  for step, name in ((1, "near_edited"), (2, "near_next"))])

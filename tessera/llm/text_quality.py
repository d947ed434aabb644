"""Reject documents that read unlike trusted text of their language.

An interpolated modified Kneser-Ney model of characters is counted over all trusted documents of
each language and grows with them. Its most used entries, at most ``SLOTS`` of them, are sent to
every task; what a document needs of the rest is counted per document and joined to the sharded
model, so that every document is measured by the whole model. A document is rejected if its
perplexity exceeds a high quantile of that of the trusted documents, each of which is measured by a
model that has not learned from it, or if it repeats itself more than almost all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tessera.llm.frames import small_side, spare_name, store, table

ORDER = 4
#: Unseen characters share what the model leaves to them evenly among so many.
CHARACTERS = 1 << 16
#: Share of trusted documents that stay on the right side of each threshold.
QUANTILE = 0.995
#: Places for model entries that are sent to every task, 13 bytes each.
SLOTS = 1 << 22
#: Repetition is looked for within so many characters.
WINDOW = 512
#: Characters counted at a time.
PORTION = 2_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(ORDER, _FACTOR))
_CONTEXT = np.uint64(0xD1B54A32D192ED03)


def characters(text: str) -> np.ndarray:
    """Code points of the text after ``ORDER - 1`` spaces and before one; white space is a space."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    padded = np.full(len(points) + ORDER, 32, np.uint32)
    padded[ORDER - 1:-1] = np.where(points <= 32, 32, points)
    return padded


def run_keys(padded: np.ndarray, ends: np.ndarray | slice, size: int) -> np.ndarray:
    """64-bit keys of the runs of ``size`` characters that end at the given places."""
    keys = np.zeros(1, np.uint64)
    for back in range(size):
        at = slice(ends.start - back, ends.stop - back) if isinstance(ends, slice) else ends - back
        keys = keys + (padded[at].astype(np.uint64) + np.uint64(1)) * _POWERS[back]
    return keys


def model_key(model: str) -> np.uint64:
    return np.frombuffer(hashlib.blake2b(model.encode(), digest_size=8).digest(), np.uint64)[0]


@F.pandas_udf(LongType())
def entry_key(model: pd.Series, run: pd.Series, context: pd.Series) -> pd.Series:
    """The key of a model's entry for a run, as what is read or as what comes before it."""
    points = np.array(run, f"<U{ORDER}").view(np.uint32).reshape(len(run), ORDER).astype(np.uint64)
    keys = np.zeros(len(run), np.uint64)
    for column in points.T:
        keys = np.where(column > 0, (keys + column + np.uint64(1)) * _FACTOR, keys)
    names = {name: model_key(name) for name in model.unique()}
    keys += np.array([names[name] for name in model], np.uint64)
    return pd.Series((keys + np.where(context, _CONTEXT, np.uint64(0))).view(np.int64))


def count_runs(texts: DataFrame) -> DataFrame:
    """How often each run of ``ORDER`` characters occurs: ``lang, half, run, count``."""
    def portion(lang: str, half: str, parts: list[np.ndarray]) -> pd.DataFrame:
        padded = np.concatenate(parts)
        # No run may reach from one text into the next.
        inside = np.concatenate([np.arange(len(p)) >= ORDER - 1 for p in parts])
        ends = np.flatnonzero(inside)
        _, first, counts = np.unique(run_keys(padded, ends, ORDER), return_index=True,
                                     return_counts=True)
        runs = padded[ends[first][:, None] + np.arange(1 - ORDER, 1)]
        return pd.DataFrame({"lang": lang, "half": half, "count": counts,
                             "run": runs.view(f"<U{ORDER}").ravel().astype(object)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (lang, half), group in batch.groupby(["lang", "half"])["text"]:
                parts, size = [], 0
                for text in group:
                    parts.append(characters(text))
                    size += len(parts[-1])
                    if size > PORTION:
                        yield portion(lang, half, parts)
                        parts, size = [], 0
                if parts:
                    yield portion(lang, half, parts)

    return texts.select("lang", "half", F.coalesce("text", F.lit("")).alias("text")) \
        .mapInPandas(count, "lang string, half string, count long, run string") \
        .groupBy("lang", "half", "run").agg(F.sum("count").alias("count"))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """Log probabilities of all seen runs of one to ``ORDER`` characters of every model.

    Takes ``model, run, count`` of the longest runs; shorter ones count in how many ways they are
    continued to the left. Returns ``model``, ``size``, ``run``, ``count``, ``log_share`` (of the
    last character after the others), ``log_left`` (the weight that the others leave to shorter
    runs) and ``log_shorter`` (``log_share`` of the run without its first character).
    """
    level = store(counts)
    levels = level.withColumn("size", F.lit(ORDER))
    for size in range(ORDER - 1, 0, -1):
        level = store(level.groupBy("model", F.expr("substring(run, 2)").alias("run"))
                      .agg(F.count("*").alias("count")))
        levels = levels.unionByName(level.withColumn("size", F.lit(size)))
    n = [None, *[F.count_if(F.col("count") == k).cast("double") for k in range(1, 5)]]
    ratio = F.try_divide(n[1], n[1] + 2 * n[2])
    exact = [k - (k + 1) * ratio * F.try_divide(n[k + 1], n[k]) for k in (1, 2, 3)]
    # Too few runs to estimate the discounts from get the usual ones.
    sound = F.coalesce(F.least(*exact) > 0, F.lit(False)) & (n[4] > 0) & (n[3] > 0) & (n[2] > 0)
    discounts = levels.groupBy("model", "size").agg(*[
        F.when(sound, exact[k - 1]).otherwise(k / 2).alias(f"d{k}") for k in (1, 2, 3)])
    discounted = levels.join(F.broadcast(discounts), ["model", "size"]).withColumn(
        "discount", F.when(F.col("count") == 1, F.col("d1")).when(F.col("count") == 2, F.col("d2"))
        .otherwise(F.col("d3"))).withColumn("context", F.expr("left(run, size - 1)"))
    contexts = discounted.groupBy("model", "size", "context").agg(
        F.sum("count").alias("total"), (F.sum("discount") / F.sum("count")).alias("left_over"))
    shares = store(discounted.join(contexts, ["model", "size", "context"]).select(
        "model", "size", "run", "count", "left_over",
        ((F.col("count") - F.col("discount")) / F.col("total")).alias("share")))
    done, shorter = None, None
    for size in range(1, ORDER + 1):
        rows = shares.where(F.col("size") == size)
        rows = rows.withColumn("log_shorter", F.lit(-float(np.log(CHARACTERS)))) if shorter is None \
            else rows.withColumn("rest", F.expr("substring(run, 2)")).join(
                shorter.select("model", F.col("run").alias("rest"),
                               F.col("log_share").alias("log_shorter")), ["model", "rest"])
        shorter = store(rows.select(
            "model", "size", "run", "count", F.log("left_over").alias("log_left"), "log_shorter",
            F.log(F.col("share") + F.col("left_over") * F.exp("log_shorter")).alias("log_share")))
        done = shorter if done is None else done.unionByName(shorter)
    return done


def model_entries(model: DataFrame) -> DataFrame:
    """What to add up for a text's log probability: ``key, whole, part, count``.

    A place whose longest run is at hand takes its ``whole``. Any other place takes the ``part`` of
    every run that ends there and of every run just before it, as far as the model has them.
    """
    runs = model.select(
        "model", "run", F.lit(False).alias("context"), "count", F.col("log_share").alias("whole"),
        (F.col("log_share") - F.col("log_left") - F.col("log_shorter")).alias("part"), "size")
    contexts = model.groupBy("model", F.expr("left(run, size - 1)").alias("run"), "size").agg(
        F.sum("count").alias("count"), F.first("log_left").alias("part"))
    both = runs.where(F.col("size") == ORDER).unionByName(
        runs.where(F.col("size") < ORDER).withColumn("whole", F.col("part"))).unionByName(
        contexts.withColumns({"context": F.lit(True), "whole": F.col("part")}))
    return both.select(entry_key("model", "run", "context").alias("key"), "whole", "part", "count")


def split_entries(entries: DataFrame, slots: int) -> tuple[tuple[np.ndarray, ...], DataFrame]:
    """The most used entry of each slot, as arrays, and all other entries as a table.

    The arrays hold each slot's key, its value, and whether the table has entries of the slot.
    """
    entries = store(entries).withColumn("slot", F.col("key").bitwiseAND(F.lit(slots - 1)))
    used = store(entries.groupBy("slot").agg(
        F.max(F.struct("count", "key", "whole")).alias("top"), (F.count("*") > 1).alias("more"))
        .select("slot", "top.key", "top.whole", "more"))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"slot": [rows["slot"].to_numpy(np.int32).tobytes()],
                             "key": [rows["key"].to_numpy(np.int64).tobytes()],
                             "whole": [rows["whole"].to_numpy(np.float32).tobytes()],
                             "more": [rows["more"].to_numpy(bool).tobytes()]})

    keys, values, more = np.zeros(slots, np.uint64), np.zeros(slots, np.float32), np.zeros(slots, bool)
    packed = used.groupBy(F.floor(F.col("slot") / 65536).alias("part")).applyInPandas(
        pack, "slot binary, key binary, whole binary, more binary")
    for row in packed.toLocalIterator():
        at = np.frombuffer(row.slot, np.int32)
        keys[at], values[at] = np.frombuffer(row.key, np.uint64), np.frombuffer(row.whole, np.float32)
        more[at] = np.frombuffer(row.more, bool)
    rest = entries.join(used.select("key"), "key", "left_anti").select("key", "part")
    return (keys, values, more), rest


def variety(keys: np.ndarray) -> float:
    """Share of different runs within windows of the text."""
    whole = len(keys) // WINDOW * WINDOW
    windows, last = np.sort(keys[:whole].reshape(-1, WINDOW), axis=1), np.sort(keys[whole:])
    same = np.count_nonzero(windows[:, 1:] == windows[:, :-1]) + np.count_nonzero(last[1:] == last[:-1])
    return 1 - same / len(keys)


def measure(texts: DataFrame, entries: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``perplexity`` and ``variety`` of every distinct ``model`` and ``text_key`` in ``texts``."""
    at_hand, rest = split_entries(entries, slots)
    shared = texts.sparkSession.sparkContext.broadcast(at_hand)

    def read(model: np.uint64, text: str) -> tuple:
        slot_keys, values, more = shared.value
        padded = characters(text)
        runs = run_keys(padded, slice(ORDER - 1, len(padded)), ORDER)

        def look_up(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            slot = (keys & np.uint64(slots - 1)).astype(np.int64)
            return slot_keys[slot] == keys, values[slot], more[slot]

        keys = runs + model
        found, value, others = look_up(keys)
        total, wanted = value[found].sum(dtype=np.float64), [keys[~found & others]]
        places = np.flatnonzero(~found) + ORDER - 1
        total -= len(places) * np.log(CHARACTERS)
        for size in range(ORDER if len(places) else 0):
            before = run_keys(padded, places - 1, size) + model + _CONTEXT
            parts = [np.broadcast_to(before, places.shape)]
            if size:
                parts.append(run_keys(padded, places, size) + model)
            for keys in parts:
                found, value, others = look_up(keys)
                total += value[found].sum(dtype=np.float64)
                wanted.append(keys[~found & others])
        wanted, times = np.unique(np.concatenate(wanted), return_counts=True)
        return total, len(runs), variety(runs), wanted.view(np.int64), times

    def read_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names = {name: model_key(name) for name in batch["model"].unique()}
            rows = [read(names[m], t) for m, t in zip(batch["model"], batch["text"])]
            yield pd.DataFrame(rows, columns=["total", "runs", "variety", "wanted", "times"]).assign(
                model=batch["model"].to_numpy(), text_key=batch["text_key"].to_numpy())

    known = store(texts.select("model", "text_key", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        read_all, "total double, runs long, variety double, wanted array<long>, times array<long>, "
                  "model string, text_key long"))
    # The answers are stored, so no task needs the entries again.
    shared.destroy()
    asked = known.where(F.size("wanted") > 0).dropDuplicates(["model", "text_key"]).select(
        "model", "text_key", F.explode(F.arrays_zip("wanted", "times")).alias("ask"))
    answers = asked.join(rest, F.col("ask.wanted") == F.col("key")).groupBy("model", "text_key") \
        .agg(F.sum(F.col("ask.times") * F.col("part")).alias("more"))
    single = known.groupBy("model", "text_key").agg(
        *[F.first(c).alias(c) for c in ("total", "runs", "variety")])
    return single.join(answers, ["model", "text_key"], "left").select(
        "model", "text_key", "variety", F.exp(
            -(F.col("total") + F.coalesce("more", F.lit(0.0))) / F.col("runs")).alias("perplexity"))


def judge_quality(documents: DataFrame, trusted: DataFrame, quantile: float = QUANTILE,
                  slots: int = SLOTS) -> DataFrame:
    """Add ``perplexity``, ``threshold`` and ``keep`` to every document.

    ``trusted`` names the ``doc_id`` of documents to learn from, all of which are used. Columns of
    the added names in the input are replaced. NULL languages form a language of their own, NULL
    texts count as empty. Documents of a language without trusted text have no perplexity and are
    kept, as are those at the threshold, unless they repeat themselves more than trusted text does.
    Repeated rows are judged alike; an empty table stays empty. ``slots``, a power of two, bounds
    what is sent to every task and does not change the result.
    """
    given = documents.drop("perplexity", "threshold", "keep")
    language, text_key = F.coalesce("lang", F.lit("")), F.xxhash64(F.coalesce("text", F.lit("")))
    documents = given.select("doc_id", "text", language.alias("judged_by"), text_key.alias("judged_text"))
    ids = small_side(trusted.select(F.col("doc_id").alias("trusted_id")).distinct())
    known = documents.join(ids, F.col("doc_id") == F.col("trusted_id")).select(
        F.col("judged_by").alias("lang"), "text", F.col("judged_text").alias("text_key"),
        F.pmod("judged_text", F.lit(2)).cast("string").alias("half"))
    # Each text teaches its language's model and the one that judges the other half's texts.
    other = F.when(F.col("half") == "0", "1").otherwise("0")
    lessons = count_runs(known).select("run", "count", F.explode(F.array(
        F.concat(F.lit(":"), "lang"), F.concat(other, F.lit(":"), "lang"))).alias("model")) \
        .groupBy("model", "run").agg(F.sum("count").alias("count"))
    taught = known.select(F.concat("half", F.lit(":"), "lang").alias("model"), "text_key", "text")
    every = documents.select(F.concat(F.lit(":"), "judged_by").alias("model"),
                             F.col("judged_text").alias("text_key"), "text")
    measured = store(measure(every.unionByName(taught), model_entries(kneser_ney(lessons)), slots))
    thresholds = small_side(
        known.select("lang", "text_key", F.concat("half", F.lit(":"), "lang").alias("model"))
        .join(measured, ["model", "text_key"]).groupBy("lang").agg(
            F.percentile_approx("perplexity", quantile, 100_000).alias("threshold"),
            F.percentile_approx("variety", 1 - quantile, 100_000).alias("least_variety")))
    judged = measured.where(F.col("model").startswith(":")).select(
        F.expr("substring(model, 2)").alias("judged_by"), F.col("text_key").alias("judged_text"),
        "variety", "perplexity").join(thresholds.withColumnRenamed("lang", "judged_by"), "judged_by", "left") \
        .select("judged_by", "judged_text", "threshold",
                F.when(F.col("threshold").isNotNull(), F.col("perplexity")).alias("perplexity"),
                F.coalesce((F.col("perplexity") <= F.col("threshold"))
                           & (F.col("variety") >= F.col("least_variety")), F.lit(True)).alias("keep"))
    own = spare_name(given, "judgement")
    return given.join(judged.select(F.struct("*").alias(own)),
                      (language == F.col(f"{own}.judged_by")) & (text_key == F.col(f"{own}.judged_text")), "left") \
        .withColumns({name: F.col(f"{own}.{name}") for name in ("threshold", "perplexity", "keep")}).drop(own)


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Documents that every label calls good and none calls toxic."""
    return labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")) \
        .where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document and whether it is kept."""
    return judge_quality(table(spark, data_dir, "documents"),
                         trusted_ids(table(spark, data_dir, "labels"))).select(
        "doc_id", "lang", "perplexity", "threshold", "keep")

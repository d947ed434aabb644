import math
from collections import Counter

import pytest
from pyspark import Broadcast
from pyspark.sql import functions as F

from tessera.llm import text_quality
from tessera.llm.text_quality import (CHARACTERS, ORDER, count_runs, judge_quality,
                                      kneser_ney)


def plain_model(texts):
    """Modified Kneser-Ney by its definition, one dictionary per order."""
    padded = [" " * (ORDER - 1) + t + " " for t in texts]
    levels = {ORDER: Counter(t[i:i + ORDER] for t in padded for i in range(len(t) - ORDER + 1))}
    for size in range(ORDER - 1, 0, -1):
        levels[size] = Counter(run[1:] for run in levels[size + 1])

    def probability(run):
        if not run:
            return 1 / CHARACTERS
        counts = levels[len(run)]
        n = [0, *[sum(c == k for c in counts.values()) for k in range(1, 5)]]
        d = [0, 0.5, 1, 1.5]
        if all(n[1:]):
            y = n[1] / (n[1] + 2 * n[2])
            exact = [0, *[k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]]
            d = exact if min(exact[1:]) > 0 else d
        after = {r: c for r, c in counts.items() if r[:-1] == run[:-1]}
        if not after:
            return probability(run[1:])
        own, total = counts.get(run, 0), sum(after.values())
        return (own - d[min(own, 3)]) / total + sum(
            d[min(c, 3)] for c in after.values()) / total * probability(run[1:])

    return probability


# Made up for the test.
TEXTS = ["The cat sat. The hat!", "a tattered cat, 12 hats", "that is that", "Кошка и шапка, кошка"]


def test_model_matches_definition(docs):
    counts = count_runs(docs(list(enumerate(TEXTS))).withColumn("half", F.lit("0")))
    model = kneser_ney(counts.select(F.col("lang").alias("model"), "run", "count")).collect()
    exact = plain_model(TEXTS)
    assert {len(r.run) for r in model} == set(range(1, ORDER + 1))
    for r in model:
        assert math.exp(r.log_share) == pytest.approx(exact(r.run), rel=1e-6)


@pytest.mark.parametrize("slots", [4, 1 << 20])
def test_documents_meet_the_whole_model(docs, slots):
    """However little of the model is sent to every task, perplexity follows its definition."""
    new = ["The hat sat on that cat", "Шапка и кот", "zzz|zzz", ""]  # made up
    frame = docs(list(enumerate(TEXTS + new)))
    rows = judge_quality(frame, frame.where(F.col("doc_id") < len(TEXTS)).select("doc_id"), slots=slots)
    exact = plain_model(TEXTS)
    for r in rows.collect():
        padded = " " * (ORDER - 1) + r.text + " "
        runs = [padded[i:i + ORDER] for i in range(len(r.text) + 1)]
        assert r.perplexity == pytest.approx(
            math.exp(-sum(math.log(exact(run)) for run in runs) / len(runs)), rel=1e-4), r.text


def test_junk_in_other_scripts(docs):
    # Made up for the test.
    good = [(i, "Съешь же ещё этих мягких французских булок, да выпей чаю. " * (1 + i % 5), "a", "ru")
            for i in range(40)]
    junk = [(50, "ъъщ ыыжэ йцщш ъэъ ююфц щщъ ыфъ жъжъ", "a", "ru")]
    frame = docs(good + junk)
    kept = {r.doc_id: r.keep for r in judge_quality(frame, frame.where("doc_id < 40")).collect()}
    assert all(kept[i] for i in range(40)) and not kept[50]


def test_odd_rows(docs):
    # Made up for the test.
    good = [(i, "the quick brown fox jumps over the lazy dog. " * (1 + i % 5), "a", "en") for i in range(40)]
    odd = [(50, "#@!!%^ XQ ZZKW 0x9 &&& $$$ !!", "a", "en"), (51, None), (52, ""), (53, "?", "a", "xx"),
           (54, "x", "a", None), (0, good[0][1], "a", "en")]
    frame = docs(good + odd).withColumnRenamed("source", "threshold")
    rows = judge_quality(frame, frame.where("doc_id < 40").select("doc_id")).collect()
    assert len(rows) == 46
    kept = {r.doc_id: r.keep for r in rows}
    assert all(kept[i] for i in range(40)) and not kept[50] and kept[53] and kept[54]
    assert judge_quality(frame.limit(0), frame.select("doc_id")).count() == 0


def test_held_out_accuracy(spark, sf_medium):
    """Learn from half of the trusted documents; judge the labelled documents of the other half."""
    documents = spark.read.parquet(f"{sf_medium}/documents.parquet")
    labels = spark.read.parquet(f"{sf_medium}/labels.parquet").where("toxic = 0")
    learned = labels.where("quality = 1 and pmod(xxhash64(doc_id), 2) = 0").select("doc_id")
    rows = judge_quality(documents, learned).join(labels, "doc_id").join(learned, "doc_id", "left_anti")
    counts = {(r.quality, r.keep): r["count"] for r in rows.groupBy("quality", "keep").count().collect()}
    assert counts[1, True] > 0.9 * (counts[1, True] + counts.get((1, False), 0))
    assert counts[0, False] > 0.7 * (counts[0, False] + counts.get((0, True), 0))


def test_runs_are_stored_once(spark, monkeypatch):
    stored, store = [], text_quality.store
    monkeypatch.setattr(text_quality, "store", lambda frame: stored.append(store(frame)) or stored[-1])
    model = kneser_ney(spark.createDataFrame([("m", "abcd", 2), ("m", "bcda", 1)], "model string, run string, count long"))
    assert sum(f.count() for f in stored if set(f.columns) <= {"model", "run", "count", "size"}) == model.count()


def test_entries_are_freed_after_use(docs, monkeypatch):
    freed, destroy = [], Broadcast.destroy
    monkeypatch.setattr(Broadcast, "destroy", lambda self: freed.append(self) or destroy(self))
    frame = docs([(1, "some text"), (2, "more text")])
    assert judge_quality(frame, frame.select("doc_id"), slots=4).count() == 2
    assert len(freed) == 1

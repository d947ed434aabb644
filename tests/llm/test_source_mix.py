import re

import pytest
from pyspark.sql import functions as F

from tessera.llm.source_mix import mix_sources, source_targets


def fill_by_rounds(sizes, weights=(5, 2, 1), most=3):
    """Share all words by weight, round by round, as the definition says."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = {}, float(sum(sizes.values())), set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 2000, None: 50}, {"a": 0, "b": 5}, {"é": 7}, {"a": 0},
    {"a": 1, "b": 1, "c": 1, "d": 1, "e": 5000, "f": 3, None: 0}])
def test_targets_match_round_by_round_sharing(spark, sizes):
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    want = fill_by_rounds(sizes)
    assert {r.source: pytest.approx(r.target) for r in got.collect()} == want


def test_mix_meets_targets_with_whole_copies(docs):
    # Word counts vary; source "b" holds most rows.
    rows = [(i, " ".join(["w"] * (1 + i * 7919 % 60)), "b" if i % 3 else f"s{i % 5}") for i in range(1500)]
    rows += [(9001, None, "a"), (9002, " \t\n", None), (9003, "x\x0by\x1cz", None), (9004, "q", None)]
    frame = docs(rows).withColumnRenamed("lang", "target")
    mixed = mix_sources(frame).collect()
    assert len(mixed) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in mixed:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or ""))
        assert 0 <= r.copies <= 3
    for source in {r.source for r in mixed} - {None}:
        own = [r for r in mixed if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 30
    again = mix_sources(frame.repartition(7, F.rand(3))).collect()
    key = lambda r: (r.doc_id, r.copies)
    assert sorted(map(key, mixed)) == sorted(map(key, again))


def test_repeated_rows_are_drawn_together_and_empty_table(docs):
    copies = mix_sources(docs([(1, "a b")] * 4 + [(2, "c d e f", "b")])).where("doc_id = 1")
    assert copies.count() == 4 and copies.select("copies").distinct().count() == 1
    assert mix_sources(docs([])).count() == 0

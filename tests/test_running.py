"""Distributed running sums and exact AUC against brute force on random tied data."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import evaluation as ev
from tessera.operators.running import running_sums


def _rows(seed: int, n: int):
    rng = random.Random(seed)
    # Few distinct scores, so most rows tie; three groups of very different sizes.
    return [(rng.choice(["a", "a", "a", "b", "c"]), i, rng.choice([0.1, 0.2, 0.5, 0.5, 0.9]), rng.randint(0, 1))
            for i in range(n)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_running_sums_match_brute_force(spark, seed):
    data = _rows(seed, 400)
    df = spark.createDataFrame(data, "g string, id long, score double, label int")
    out = running_sums(df, [F.desc("score"), F.asc("id")], {"cum": F.col("label").cast("bigint")},
                       partition_by=["g"], num_buckets=13).collect()
    got = {(r.g, r.id): (r.cum, r.total_cum) for r in out}
    for g in "abc":
        rows = sorted([r for r in data if r[0] == g], key=lambda r: (-r[2], r[1]))
        total = sum(r[3] for r in rows)
        running = 0
        for r in rows:
            running += r[3]
            assert got[(g, r[1])] == (running, total)


@pytest.mark.parametrize("seed", [4, 5])
def test_exact_auc_matches_pair_count(spark, seed):
    data = _rows(seed, 300)
    df = spark.createDataFrame(data, "g string, id long, score double, label int")
    got = {r.g: r.auc_roc for r in ev.auc_roc(df, "score", "label", ["g"]).collect()}
    for g in "abc":
        pos = [r[2] for r in data if r[0] == g and r[3] == 1]
        neg = [r[2] for r in data if r[0] == g and r[3] == 0]
        wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
        assert got[g] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)

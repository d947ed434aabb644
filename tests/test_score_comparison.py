"""Group metrics, model comparison and calibration against direct computations."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pytest

from tessera.plans import score_comparison as S
from tessera.sources import PATIENT_SCORES_SCHEMA
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_subgroups_match_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(S.scored_subgroup_metrics(spark, data_dir).collect(), duckdb_rows(data_dir, S.SUBGROUP_SQL))


def _scores(spark, tmp_path, rows):
    spark.createDataFrame([(i, m, y, [0.0, 0.0], p if p is None else [1 - p, p], 0.0) for i, m, y, p in rows],
                          PATIENT_SCORES_SCHEMA).write.parquet(f"{tmp_path}/patient_scores.parquet")
    return str(tmp_path)


def _direct(a, b, label):
    pos, neg = label == 1, label == 0
    beats = [(s[pos][:, None] > s[neg]) + (s[pos][:, None] == s[neg]) / 2 for s in (a, b)]
    v, w = ([x.mean(axis=axis) for x in beats] for axis in (1, 0))
    error = math.sqrt(np.var(v[0] - v[1], ddof=1) / pos.sum() + np.var(w[0] - w[1], ddof=1) / neg.sum())
    return v[0].mean(), v[1].mean(), error


def test_comparison_equals_all_pairs(spark, tmp_path):
    rng = np.random.default_rng(11)
    label = rng.integers(0, 2, 80)
    a, b, c = (np.round(label * 0.2 + rng.random(80) * 0.7, 1) for _ in range(3))
    rows = [(i, m, int(y), float(s)) for m, scores in (("a", a), ("b", b), ("c", c))
            for i, (y, s) in enumerate(zip(label, scores)) if m != "c" or i < 60]
    rows += rows[:9] + [(90, "a", 1, 0.5), (91, "a", None, 0.1), (91, "b", None, 0.2), (92, "a", 1, math.nan),
                        (92, "b", 1, 0.2), (93, "a", 1, 0.3), (93, "b", 0, 0.3), (0, "lone", int(label[0]), 0.1)]
    got = {(r.model_a, r.model_b): r for r in S.scored_model_comparison(spark, _scores(spark, tmp_path, rows)).collect()}
    assert len(got) == 6
    for pair, x, y, n in ((("a", "b"), a, b, 80), (("a", "c"), a, c, 60), (("b", "c"), b, c, 60)):
        r, (auc_a, auc_b, error) = got[pair], _direct(x[:n], y[:n], label[:n])
        assert (r.n_pos, r.n_neg) == (label[:n].sum(), n - label[:n].sum())
        assert (r.auc_a, r.auc_b, r.std_error) == pytest.approx((auc_a, auc_b, error), abs=1e-12)
        assert (r.ci_low, r.ci_high) == pytest.approx((auc_a - auc_b - 1.959964 * error, auc_a - auc_b + 1.959964 * error))
    assert got["a", "lone"].std_error is None and got["a", "lone"].difference is None


def _pool(points):
    """Pool adjacent violators one after the other."""
    pools = []
    for score, labels in sorted(points.items()):
        pools.append([sum(labels), len(labels), [score]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, count, scores = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + count, pools[-1][2] + scores]
    return {s: total / count for total, count, scores in pools for s in scores}


def test_calibration_equals_sequential_pooling(spark, tmp_path, data_root):
    rows = [(i, "a", y, s) for i, (s, y) in enumerate(
        [(.9, 1), (.8, 0), (.8, 1), (.6, 1), (.4, 0), (.3, 1), (.2, 1), (.1, 0), (.5, None)])]
    got = {r.score: r.calibrated for r in S.scored_calibrated_probabilities(spark, _scores(spark, tmp_path, rows)).collect()}
    assert got == pytest.approx({.1: 0, .2: 2 / 3, .3: 2 / 3, .4: 2 / 3, .6: 2 / 3, .8: 2 / 3, .9: 1})
    data_dir = os.path.join(data_root, "odd")
    points = defaultdict(lambda: defaultdict(list))
    for r in S.usable_scores(spark, data_dir).collect():
        points[r.model][r.score].append(r.label)
    found = defaultdict(dict)
    for r in S.scored_calibrated_probabilities(spark, data_dir).collect():
        found[r.model][r.score] = r.calibrated
        assert r.n_rows == len(points[r.model][r.score])
    assert found.keys() == points.keys()
    for model in points:
        assert found[model] == pytest.approx(_pool(points[model]), abs=1e-9)


def test_no_scores(spark, tmp_path):
    data_dir = _scores(spark, tmp_path, [])
    assert S.scored_calibrated_probabilities(spark, data_dir).count() == 0
    assert S.scored_model_comparison(spark, data_dir).count() == 0

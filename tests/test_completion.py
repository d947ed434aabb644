"""Estimates equal a row-by-row expectation maximisation, and present values never change."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from tessera.operators.completion import complete_values, fit_joint_normal
from tessera.plans import patients as P
from tessera.sources import read_stage_table


def _by_rows(x, steps):
    """Plain expectation maximisation over single rows."""
    lacking = np.isnan(x)
    mean, cov = np.nanmean(x, axis=0), np.diag(np.nanvar(x, axis=0))
    for _ in range(steps):
        filled, extra = np.where(lacking, mean, x), np.zeros_like(cov)
        for i, m in enumerate(lacking):
            if m.any():
                b = cov[np.ix_(m, ~m)] @ np.linalg.inv(cov[np.ix_(~m, ~m)]) if not m.all() else np.zeros((m.sum(), 0))
                filled[i, m] = mean[m] + b @ (x[i, ~m] - mean[~m])
                extra[np.ix_(m, m)] += cov[np.ix_(m, m)] - b @ cov[np.ix_(~m, m)]
        mean = filled.mean(axis=0)
        cov = (filled - mean).T @ (filled - mean) / len(x) + extra / len(x)
    return mean, cov, filled


def test_same_as_estimating_row_by_row(spark):
    rng = np.random.default_rng(5)
    x = rng.multivariate_normal([100, 0, -3], [[9, 2, 1], [2, 1, 0.2], [1, 0.2, 4]], 300)
    x[rng.random(x.shape) < 0.2] = np.nan
    x[0] = np.nan
    rows = [(i, *[None if math.isnan(v) and i % 2 else float(v) for v in r]) for i, r in enumerate(x)]
    frame = spark.createDataFrame(rows, "id long, a double, b double, c double").repartition(3)
    model = fit_joint_normal(frame, ["a", "b", "c"])
    mean, cov, _ = _by_rows(x, 300)
    assert model.mean == pytest.approx(mean, abs=1e-8) and model.covariance == pytest.approx(cov, abs=1e-7)
    assert all(b >= a - 1e-8 * abs(a) for a, b in zip(model.likelihoods, model.likelihoods[1:]))
    _, _, filled = _by_rows(x, 300)
    got = complete_values(frame, model, ["id"]).orderBy("id").collect()
    assert np.array([r[2:] for r in got]) == pytest.approx(filled, abs=1e-7)
    assert [r.n_filled for r in got] == np.isnan(x).sum(axis=1).tolist()


def test_empty_and_constant_columns(spark):
    frame = spark.createDataFrame([(1.0, None), (1.0, None), (None, None)], "a double, b double")
    got = complete_values(frame, fit_joint_normal(frame, ["a", "b"])).collect()
    assert [(r.n_filled, r.a, r.b) for r in sorted(got)] == [(1, 1.0, 0.0), (1, 1.0, 0.0), (2, 1.0, 0.0)]
    none = frame.limit(0)
    assert complete_values(none, fit_joint_normal(none, ["a", "b"])).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_completed_profiles(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    records = {r.record_id: r for r in P.patient_records(spark, data_dir).collect()}
    got = P.patient_missing_measures_job(spark, data_dir).collect()
    assert sorted(r.record_id for r in got) == sorted(records)
    x = np.array([[np.nan if records[r.record_id][c] is None or not math.isfinite(records[r.record_id][c])
                   else records[r.record_id][c] for c in P.DISTRIBUTION_COLUMNS] for r in got])
    values = np.array([r[2:] for r in got])
    assert np.isfinite(values).all() and (values == x)[~np.isnan(x)].all()
    assert [r.n_filled for r in got] == np.isnan(x).sum(axis=1).tolist()
    _, _, filled = _by_rows(x, 40)
    assert values == pytest.approx(filled, rel=1e-6, abs=1e-6)
    assert read_stage_table(spark, "patient_measure_model").count() == len(P.DISTRIBUTION_COLUMNS)

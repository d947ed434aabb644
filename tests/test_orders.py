"""Order-profile jobs against reference SQL and a closed-form logistic optimum."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tessera.plans import orders
from tests.compare import assert_same_rows, duckdb_rows

SQL_CASES = [
    (orders.order_profile_build, orders.ORDER_PROFILE_SQL),
    (orders.order_revenue_linear_fit, orders.ORDER_REVENUE_FIT_SQL),
    (orders.order_high_value_auc, orders.ORDER_HIGH_VALUE_AUC_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir).collect(), duckdb_rows(data_dir, sql), rel=1e-7, abs_tol=1e-9)


def _newton(x: np.ndarray, y: np.ndarray, reg: float, iters: int = 100) -> np.ndarray:
    """Minimise mean log loss + reg/2 * (s * b1)^2 by Newton's method."""
    s = x.std(ddof=1)
    design = np.column_stack([np.ones_like(x), x])
    beta = np.zeros(2)
    pen = np.diag([0.0, reg * s * s])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-design @ beta))
        grad = design.T @ (p - y) / len(y) + pen @ beta
        hess = (design.T * (p * (1 - p))) @ design / len(y) + pen
        beta = beta - np.linalg.solve(hess, grad)
    return beta


def test_logistic_fit_matches_newton(spark, sf_medium):
    got = orders.order_high_value_logistic_fit(spark, sf_medium).first()
    rows = orders.order_profile(spark, sf_medium).select("total_qty", "high_value").collect()
    x = np.array([r.total_qty for r in rows], dtype=float)
    y = np.array([r.high_value for r in rows], dtype=float)
    b0, b1 = _newton(x, y, 0.01)
    assert got.intercept == pytest.approx(b0, rel=1e-5)
    assert got.coefficient == pytest.approx(b1, rel=1e-5)


def test_keyed_split_and_folds_reproduce_documented_figures(spark, sf_medium):
    """The salted-MD5 split and folds are reproducible outside Spark (same recipe in DuckDB)."""
    from pyspark.sql import functions as F

    from tessera.operators.evaluation import auc_roc
    from tessera.operators.features import hash_folds, hash_split

    profile = orders.order_profile(spark, sf_medium)
    train = hash_split(profile, ["row_id"], 0.8, 42).filter(F.col("split_name") == "train").count()
    assert train == 11768
    folds = hash_folds(profile, ["row_id"], 5, 42)
    aucs = [r.auc_roc for r in auc_roc(folds, "total_qty", "high_value", ["fold"]).collect()]
    assert sum(aucs) / 5 == pytest.approx(0.855244, abs=1e-6)
    expected = duckdb_rows(sf_medium, f"""
        SELECT count(*) FROM ({orders.ORDER_PROFILE_SQL}) p
        WHERE CAST(concat('0x', substr(md5('split:42:' || row_id), 1, 8)) AS BIGINT) < {int(0.8 * 2**32)}""")
    assert expected[0][0] == train


def test_order_figures(spark, sf_medium):
    fit = orders.order_high_value_logistic_fit(spark, sf_medium).first()
    assert fit.intercept == pytest.approx(-2.957304, abs=1e-6)
    assert fit.coefficient == pytest.approx(0.029715, abs=1e-6)
    auc = orders.order_high_value_auc(spark, sf_medium).first()
    assert (auc.n_pos, auc.n_neg) == (7394, 7349) and auc.auc_roc == pytest.approx(0.855185, abs=1e-6)

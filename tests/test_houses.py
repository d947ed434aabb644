"""House-price jobs against reference SQL, plus laws of the fitted models."""

from __future__ import annotations

import os

import pytest

from tessera.plans import houses
from tests.compare import assert_same_rows, duckdb_rows

SQL_CASES = [
    (houses.house_cast_failures, houses.CAST_FAILURES_SQL),
    (houses.house_null_counts, houses.HOUSE_NULL_COUNTS_SQL),
    (houses.house_duplicate_rows, houses.HOUSE_DUPLICATE_ROWS_SQL),
    (houses.house_id_duplicates, houses.HOUSE_ID_DUPLICATES_SQL),
    (houses.house_describe, houses.HOUSE_DESCRIBE_SQL),
    (houses.house_feature_correlation, houses.HOUSE_FEATURE_CORRELATION_SQL),
    (houses.house_scale_factors, houses.HOUSE_SCALE_FACTORS_SQL),
    (houses.house_scaled_features, houses.HOUSE_SCALED_FEATURES_SQL),
    (houses.stage_house_table, houses.STAGED_HOUSES_SQL),
    (houses.house_sales_csv_exchange_job, houses.HOUSE_SALES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir).collect(), duckdb_rows(data_dir, sql), rel=1e-6, abs_tol=1e-9)


def test_null_counts_are_ordered(spark, sf_medium):
    rows = houses.house_null_counts(spark, sf_medium).collect()
    keys = [(-r.null_count, r.column_name) for r in rows]
    assert keys == sorted(keys) and len(rows) == 21


def test_fit_quality_matches_predictions(spark, sf_medium):
    quality = houses.house_price_fit_quality(spark, sf_medium).first()
    preds = houses.house_price_predictions(spark, sf_medium)
    rows = preds.collect()
    n = len(rows)
    assert quality.n_rows == n
    mean_y = sum(float(r.price) for r in rows) / n
    sse = sum((float(r.price) - r.prediction) ** 2 for r in rows)
    sst = sum((float(r.price) - mean_y) ** 2 for r in rows)
    assert abs(sum(float(r.price) - r.prediction for r in rows) / n) < 1e-3 * mean_y
    assert quality.rmse == pytest.approx((sse / n) ** 0.5, rel=1e-9)
    assert quality.r2 == pytest.approx(1 - sse / sst, rel=1e-9)


def test_linear_fit_is_least_squares(spark, sf_medium):
    import numpy as np

    terms = {r.term: r.coefficient for r in houses.house_price_linear_fit(spark, sf_medium).collect()}
    rows = houses.house_scaled_features(spark, sf_medium).collect()
    x = np.array([[getattr(r, f + "_scaled") for f in houses.HOUSE_FEATURES] for r in rows])
    y = np.array([float(r.price) for r in rows])
    design = np.column_stack([x, np.ones(len(y))])
    exact = np.linalg.lstsq(design, y, rcond=None)[0]
    for i, f in enumerate(houses.HOUSE_FEATURES):
        assert terms[f] == pytest.approx(exact[i], rel=1e-6, abs=1e-3)
    assert terms["intercept"] == pytest.approx(exact[-1], rel=1e-6, abs=1e-3)


def test_cv_and_holdout_laws(spark, sf_medium):
    n = houses.complete_houses(spark, sf_medium).count()
    folds = houses.house_price_cv_evaluation(spark, sf_medium).orderBy("fold").collect()
    assert [r.fold for r in folds] == [1, 2, 3, 4, 5]
    assert sum(r.n_test for r in folds) == n
    assert all(r.n_train + r.n_test == n and r.rmse >= 0 and r.r2 <= 1 for r in folds)
    holdout = {r.split_name: r for r in houses.house_price_holdout_evaluation(spark, sf_medium).collect()}
    assert holdout["train"].n_rows + holdout["holdout"].n_rows == n
    again = {r.split_name: r for r in houses.house_price_holdout_evaluation(spark, sf_medium).collect()}
    assert again["holdout"].rmse == pytest.approx(holdout["holdout"].rmse, rel=1e-12)


def test_residuals_by_grade_balance(spark, sf_medium):
    rows = houses.house_price_residuals_by_grade(spark, sf_medium).collect()
    n = sum(r.n_rows for r in rows)
    assert n == houses.complete_houses(spark, sf_medium).count()
    weighted = sum(r.n_rows * r.mean_residual for r in rows) / n
    assert abs(weighted) < 1e-6 * max(abs(r.mean_price) for r in rows)
    assert all(r.rmse >= abs(r.mean_residual) - 1e-6 for r in rows)


def test_regression_job_reports_the_fit(spark, sf_small):
    report = {r.term: r.value for r in houses.house_price_regression_job(spark, sf_small).collect()}
    terms = {r.term: r.coefficient for r in houses.house_price_linear_fit(spark, sf_small).collect()}
    quality = houses.house_price_fit_quality(spark, sf_small).first()
    for term, value in terms.items():
        assert report[term] == pytest.approx(value, rel=1e-9, abs=1e-9)
    assert report["n_rows"] == quality.n_rows
    assert report["rmse"] == pytest.approx(quality.rmse, rel=1e-9)
    assert report["r2"] == pytest.approx(quality.r2, rel=1e-9)


def test_regressor_comparison_includes_baseline(spark, sf_small):
    rows = houses.house_price_regressor_comparison(spark, sf_small).collect()
    baseline = {r.split_name: r for r in rows if r.regressor == "least_squares"}
    holdout = {r.split_name: r for r in houses.house_price_holdout_evaluation(spark, sf_small).collect()}
    assert baseline["holdout"].rmse == pytest.approx(holdout["holdout"].rmse, rel=1e-6)
    assert baseline["train"].n_rows == holdout["train"].n_rows
    assert all(r.rmse >= 0 and r.r2 <= 1 for r in rows)
    assert len({r.regressor for r in rows}) >= 5


def test_holdout_train_figures_are_exact_least_squares(spark, sf_medium):
    import numpy as np
    from pyspark.sql import functions as F

    split = houses._split_houses(houses.complete_houses(spark, sf_medium))
    train = split.filter(F.col("split_name") == "train").collect()
    x = np.array([[float(getattr(r, f)) for f in houses.HOUSE_FEATURES] for r in train])
    y = np.array([float(r.price) for r in train])
    design = np.column_stack([x, np.ones(len(y))])
    beta = np.linalg.lstsq(design, y, rcond=None)[0]
    sse = float(((y - design @ beta) ** 2).sum())
    sst = float(((y - y.mean()) ** 2).sum())
    got = {r.split_name: r for r in houses.house_price_holdout_evaluation(spark, sf_medium).collect()}["train"]
    assert got.n_rows == len(y)
    assert got.rmse == pytest.approx((sse / len(y)) ** 0.5, rel=1e-6)
    assert got.r2 == pytest.approx(1 - sse / sst, rel=1e-6)

"""Patient jobs: reference SQL for profiling and encoding, laws and optima for the models."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import patients as P
from tests.compare import assert_same_rows, duckdb_rows

SQL_CASES = [
    (P.patient_null_counts, P.NULL_COUNTS_SQL, 1e-12),
    (P.patient_duplicate_groups, P.DUPLICATE_GROUPS_SQL, 1e-12),
    (P.patient_duplicate_group_count, P.DUPLICATE_GROUP_COUNT_SQL, 1e-12),
    (P.patient_value_counts, P.VALUE_COUNTS_SQL, 1e-12),
    (P.patient_clean_table_job, P.CLEAN_TABLE_SQL, 1e-12),
    (P.patient_category_codes, P.CATEGORY_CODES_SQL, 1e-12),
    (P.patient_encoded_categories, P.ENCODED_CATEGORIES_SQL, 1e-12),
    (P.stage_patient_table, P.STAGE_PATIENT_TABLE_SQL, 1e-12),
    (P.patient_describe, P.DESCRIBE_SQL, 1e-9),
    (P.patient_scale_factors, P.SCALE_FACTORS_SQL, 1e-9),
    (P.patient_assembled_features, P.ASSEMBLED_FEATURES_SQL, 1e-12),
    (P.patient_feature_table_job, P.FEATURE_TABLE_SQL, 1e-9),
    (P.patient_feature_correlation, P.FEATURE_CORRELATION_SQL, 1e-7),
    (P.patient_histograms, P.HISTOGRAMS_SQL, 1e-12),
    (P.patient_kernel_density, P.KERNEL_DENSITY_SQL, 1e-9),
    (P.patient_quarantine_counts, P.QUARANTINE_COUNTS_SQL, 1e-12),
    (P.patient_holdout_split, P.HOLDOUT_SPLIT_SQL, 1e-12),
    (P.patient_cv_folds, P.CV_FOLDS_SQL, 1e-12),
    (P.patient_histogram_density_overlay, P.HISTOGRAM_DENSITY_OVERLAY_SQL, 1e-9),
]


def _flatten(rows):
    out = []
    for r in rows:
        flat = []
        for v in r:
            flat.extend(v if isinstance(v, list) else [v])
        out.append(tuple(flat))
    return out


@pytest.mark.parametrize("job,sql,rel", SQL_CASES, ids=[j.__name__ for j, _, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql, rel):
    data_dir = os.path.join(data_root, folder)
    got = _flatten(job(spark, data_dir).collect())
    assert_same_rows(got, _flatten(duckdb_rows(data_dir, sql)), rel=rel, abs_tol=1e-12)


def test_column_report_text(spark, sf_medium):
    got = {r.column_name: r for r in P.patient_column_report(spark, sf_medium).collect()}
    exp = {r[0]: r for r in duckdb_rows(sf_medium, P.COLUMN_REPORT_SQL)}
    assert set(got) == set(exp)
    for name, row in got.items():
        assert tuple(row) == exp[name]


def test_overlay_matches_histogram_and_density(spark, sf_medium):
    overlay = P.patient_histogram_density_overlay(spark, sf_medium)
    hist = P.patient_histograms(spark, sf_medium).select("column_name", "bin", F.col("n_rows").alias("h"))
    joined = overlay.join(hist, ["column_name", "bin"]).collect()
    assert len(joined) == overlay.count() > 0
    assert all(r.n_rows == r.h and r.expected_rows >= 0 for r in joined)
    # Expected counts of a column sum to about n (the density mass inside [lo, hi]).
    totals = overlay.groupBy("column_name").agg(F.sum("n_rows").alias("n"), F.sum("expected_rows").alias("e")).collect()
    assert all(0.5 * t.n < t.e < 1.05 * t.n for t in totals)


def test_split_and_folds(spark, sf_medium):
    split = P.patient_holdout_split(spark, sf_medium)
    counts = {r.split_name: r["count"] for r in split.groupBy("split_name").count().collect()}
    total = sum(counts.values())
    assert split.select("record_id").distinct().count() <= total
    assert abs(counts["train"] / total - 0.8) <= 0.015
    folds = P.patient_cv_folds(spark, sf_medium)
    assert folds.count() == counts["train"]
    shares = [r["count"] / counts["train"] for r in folds.groupBy("fold").count().collect()]
    assert len(shares) == 5 and all(0.185 <= s <= 0.215 for s in shares)
    again = P.patient_cv_folds(spark, sf_medium)
    assert folds.exceptAll(again).isEmpty()


def _newton(x: np.ndarray, y: np.ndarray, reg: float, iters: int = 50) -> np.ndarray:
    """Mean log loss + reg/2 * sum((s_j * b_j)^2), intercept unpenalised, by Newton's method."""
    s = x.std(axis=0, ddof=1)
    design = np.column_stack([np.ones(len(y)), x])
    pen = np.diag(np.concatenate([[0.0], reg * s * s]))
    beta = np.zeros(design.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-design @ beta))
        grad = design.T @ (p - y) / len(y) + pen @ beta
        hess = (design.T * (p * (1 - p))) @ design / len(y) + pen
        beta = beta - np.linalg.solve(hess, grad)
    return beta


def test_logistic_fit_is_the_penalised_optimum(spark, sf_medium):
    got = {r.term: r.coefficient for r in P.patient_logistic_fit(spark, sf_medium).collect()}
    rows = P.patient_feature_table_job(spark, sf_medium).collect()
    x = np.array([[getattr(r, c) for c in P.SCALED_FEATURES] for r in rows])
    y = np.array([r.diagnosed_diabetes for r in rows], dtype=float)
    beta = _newton(x, y, 0.01)
    assert got["intercept"] == pytest.approx(beta[0], abs=1e-4)
    for j, name in enumerate(P.MODEL_FEATURES):
        assert got[name] == pytest.approx(beta[j + 1], abs=1e-4)


def test_mean_auc_is_that_of_the_five_folds(spark, sf_medium):
    rows = P.patient_feature_table_job(spark, sf_medium).join(
        P.patient_cv_folds(spark, sf_medium).distinct(), "record_id").toPandas()
    x, y, fold = rows[P.SCALED_FEATURES].to_numpy(float), rows[P.LABEL].to_numpy(float), rows["fold"].to_numpy()
    for result in P.patient_logistic_cv(spark, sf_medium).collect():
        aucs = []
        for held_out in range(5):
            own = fold != held_out
            spread = x[own].std(axis=0, ddof=1)
            score = x[~own] / spread @ _newton(x[own] / spread, y[own], result.reg_param)[1:]
            pos, neg = score[y[~own] == 1], score[y[~own] == 0]
            aucs.append(np.mean((pos[:, None] > neg) + (pos[:, None] == neg) / 2))
        assert result.mean_auc == pytest.approx(np.mean(aucs), abs=1e-6)


def test_classifier_laws(spark, sf_small):
    lr_cv = P.patient_logistic_cv(spark, sf_small).orderBy("setting").collect()
    assert [r.reg_param for r in lr_cv] == [0.01, 0.1, 0.5]
    assert all(0 <= r.mean_auc <= 1 for r in lr_cv)
    scores = P.patient_logistic_validation_scores(spark, sf_small).collect()
    split = [r.split_name for r in P.patient_holdout_split(spark, sf_small).collect()]
    assert len(scores) == split.count("validation")
    assert all(0 <= r.probability_1 <= 1 and r.prediction == (1.0 if r.probability_1 > 0.5 else 0.0) for r in scores)
    roc = P.patient_logistic_training_roc(spark, sf_small).orderBy("point").collect()
    assert (roc[0].fpr, roc[0].tpr) == (0.0, 0.0) and (roc[-1].fpr, roc[-1].tpr) == (1.0, 1.0)
    assert all(a.fpr <= b.fpr and a.tpr <= b.tpr for a, b in zip(roc, roc[1:]))
    auc = P.patient_logistic_training_auc(spark, sf_small).first()
    assert auc.n_rows == split.count("train") and 0.5 < auc.auc <= 1


def test_forest_laws(spark, sf_small):
    cv = P.patient_forest_cv(spark, sf_small).orderBy("setting").collect()
    assert [(r.num_trees, r.max_depth) for r in cv] == [(50, 5), (50, 10), (100, 5), (100, 10)]
    points = P.patient_forest_validation_roc_points(spark, sf_small).orderBy("position").collect()
    assert [r.position for r in points] == list(range(1, len(points) + 1))
    assert all(a.tpr <= b.tpr and a.fpr <= b.fpr for a, b in zip(points, points[1:]))
    assert (points[-1].tpr, points[-1].fpr) == (1.0, 1.0)
    keys = [(-r.probability_1, r.record_id) for r in points]
    assert keys == sorted(keys)


def test_profiling_job_stores_each_report(spark, sf_small):
    summary = {r.report: r for r in P.patient_profiling_job(spark, sf_small).collect()}
    assert summary["null_counts"].n_rows == 26
    assert summary["column_report"].n_rows == 25
    assert summary["duplicate_groups"].n_rows == P.patient_duplicate_groups(spark, sf_small).count()
    assert summary["kernel_density"].n_rows == P.patient_kernel_density(spark, sf_small).count()


def test_classification_job_laws(spark, sf_small):
    rows = P.patient_classification_job(spark, sf_small).collect()
    metrics = {(r.model, r.metric): r.value for r in rows}
    assert len(rows) == 12
    for model in ("logistic_regression", "random_forest"):
        assert all(0 <= metrics[(model, m)] <= 1 for m in
                   ("auc_roc", "auc_pr", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1"))
        assert metrics[(model, "weighted_recall")] == pytest.approx(metrics[(model, "accuracy")], abs=1e-12)
        assert metrics[(model, "auc_roc")] > 0.6
    from tessera.sources import read_stage_table

    stored = read_stage_table(spark, "validation_predictions")
    ids = {m: sorted(r.record_id for r in stored.filter(F.col("model") == m).collect())
           for m in ("logistic_regression", "random_forest")}
    assert ids["logistic_regression"] == ids["random_forest"] and ids["random_forest"]
    split = [r.record_id for r in P.patient_holdout_split(spark, sf_small).collect()
             if r.split_name == "validation"]
    assert sorted(split) == ids["random_forest"]


def test_feature_table_and_quarantine_partition_the_rows(spark, sf_small):
    from tessera.sources import read_stage_table

    kept = P.patient_feature_table_job(spark, sf_small).count()
    quarantined = read_stage_table(spark, "diabetes_quarantine").count()
    assert kept + quarantined == P.patient_records(spark, sf_small).count()
    counts = {r.column_name: r.n_rows for r in read_stage_table(spark, "diabetes_quarantine_counts").collect()}
    assert max(counts.values()) <= quarantined <= sum(counts.values())


def test_clean_table_sets_the_other_rows_aside(spark, data_root):
    from tessera.sources import read_stage_table

    odd = os.path.join(data_root, "odd")
    clean = P.patient_clean_table_job(spark, odd)
    aside = read_stage_table(spark, "patient_duplicates_set_aside")
    assert clean.count() + aside.count() == P.patient_records(spark, odd).count()
    assert aside.join(clean, aside.kept_record_id == clean.record_id, "left_anti").count() == 0
    spelled = spark.createDataFrame([("   Ünknown  Type\n　",), (None,), (" \t",)], "v string")
    assert [r[0] for r in spelled.select(P.unify_spelling(F.col("v"))).collect()] == ["ünknown  type", None, ""]


def test_missing_diagnoses_get_the_penalised_optimum(spark, sf_medium, tmp_path):
    # Takes the labels from every seventh profile, as the table may have none missing.
    P.patient_records(spark, sf_medium).withColumn("diagnosed_diabetes", F.expr(
        "if(record_id % 7 = 0, null, diagnosed_diabetes)")).write.parquet(f"{tmp_path}/patient_records.parquet")
    got = {r.record_id: r for r in P.patient_missing_diagnosis_job(spark, str(tmp_path)).collect()}
    coded = P.encode(P.patient_records(spark, str(tmp_path))).toPandas()
    unknown = coded[coded[P.LABEL].isna()]
    assert set(got) == set(unknown["record_id"])
    known = coded.dropna(subset=P.MODEL_FEATURES + [P.LABEL])
    x, y = known[P.MODEL_FEATURES].astype(float), known[P.LABEL].astype(float).to_numpy()
    spread = x.std(ddof=1)
    beta = _newton((x / spread).to_numpy(), y, next(iter(got.values())).reg_param)
    for _, row in unknown.iterrows():
        result = got[row["record_id"]]
        if row[P.MODEL_FEATURES].isna().any():
            assert result.probability_1 is None and result.prediction is None
            continue
        z = beta[0] + (row[P.MODEL_FEATURES].astype(float) / spread * beta[1:]).sum()
        assert result.probability_1 == pytest.approx(1 / (1 + np.exp(-z)), abs=1e-4)
        assert result.prediction == float(result.probability_1 > 0.5)


def test_forest_importance_ranks_all_features(spark, sf_small):
    rows = P.patient_forest_feature_importance(spark, sf_small).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 26))
    assert {r.column_name for r in rows} == set(P.MODEL_FEATURES)
    assert sum(r.importance for r in rows) == pytest.approx(1)
    assert all(a.importance >= b.importance >= 0 for a, b in zip(rows, rows[1:]))

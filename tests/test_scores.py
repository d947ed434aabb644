"""Score evaluation: reference SQL on the score table, small goldens and MLlib agreement."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.operators import evaluation as ev
from tessera.plans import scores
from tests.compare import assert_same_rows, duckdb_rows

SQL_CASES = [
    (scores.scored_probability_extract, scores.PROBABILITY_EXTRACT_SQL),
    (scores.scored_confusion_matrix, scores.CONFUSION_MATRIX_SQL),
    (scores.scored_auc_roc, scores.AUC_ROC_SQL),
    (scores.scored_auc_pr, scores.AUC_PR_SQL),
    (scores.scored_roc_thresholds, scores.ROC_THRESHOLDS_SQL),
    (scores.scored_roc_per_row, scores.ROC_PER_ROW_SQL),
    (scores.scored_top_probabilities, scores.TOP_PROBABILITIES_SQL),
    (scores.scored_accuracy, scores.ACCURACY_SQL),
    (scores.scored_weighted_precision, scores.WEIGHTED_PRECISION_SQL),
    (scores.scored_weighted_recall, scores.WEIGHTED_RECALL_SQL),
    (scores.scored_weighted_f1, scores.WEIGHTED_F1_SQL),
    (scores.scored_metrics_report, scores.METRICS_REPORT_SQL),
    (scores.patient_prediction_export_job, scores.PREDICTION_EXPORT_SQL),
    (scores.scored_calibration_bins, scores.CALIBRATION_BINS_SQL),
    (scores.scored_auc_roc_binned, scores.AUC_ROC_BINNED_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir).collect(), duckdb_rows(data_dir, sql), rel=1e-9, abs_tol=1e-12)


# (score, label) pairs with ties; expected values worked out by hand from the definitions.
EXAMPLE = [(0.9, 1), (0.8, 0), (0.8, 1), (0.6, 1), (0.4, 0), (0.3, 1), (0.2, 1), (0.1, 0)]


@pytest.fixture()
def example(spark):
    rows = [(i + 1, "m", s, lab, 1.0 if s > 0.5 else 0.0) for i, (s, lab) in enumerate(EXAMPLE)]
    return spark.createDataFrame(rows, "id long, model string, score double, label int, prediction double")


def test_example_metrics(example):
    report = {r.metric: r.value for r in ev.metrics_report(example, "score", "label", "prediction", ["model"]).collect()}
    assert report["auc_roc"] == pytest.approx(0.633333, abs=1e-6)
    assert report["auc_pr"] == pytest.approx(0.773095, abs=1e-6)
    assert report["accuracy"] == pytest.approx(0.625)
    assert report["weighted_precision"] == pytest.approx(0.65625)
    assert report["weighted_recall"] == pytest.approx(0.625)
    assert report["weighted_f1"] == pytest.approx(0.630952, abs=1e-6)


def test_example_roc_per_row(example):
    rows = ev.roc_per_row(example, "score", "label", "id", ["model"]).orderBy("position").collect()
    got = [(round(r.fpr, 6), round(r.tpr, 6)) for r in rows]
    third = round(1 / 3, 6)
    two = round(2 / 3, 6)
    assert got == [(0, .2), (third, .2), (third, .4), (third, .6), (two, .6), (two, .8), (two, 1), (1, 1)]


def test_example_roc_thresholds(example):
    rows = ev.roc_thresholds(example, "score", "label", ["model"]).orderBy("point").collect()
    got = [(round(r.fpr, 6), round(r.tpr, 6)) for r in rows]
    third, two = round(1 / 3, 6), round(2 / 3, 6)
    assert got == [(0, 0), (0, .2), (third, .4), (third, .6), (two, .6), (two, .8), (two, 1), (1, 1), (1, 1)]


def test_single_class_and_all_tied(spark):
    df = spark.createDataFrame([("m", 0.5, 1), ("m", 0.5, 1), ("n", 0.5, 1), ("n", 0.5, 0)],
                               "model string, score double, label int")
    out = {r.model: r for r in ev.auc_roc(df, "score", "label", ["model"]).collect()}
    assert out["m"].auc_roc is None and out["m"].n_neg == 0
    assert out["n"].auc_roc == pytest.approx(0.5)


def test_reversed_scores_give_complement(spark, sf_medium):
    scored = scores.with_probability(scores.patient_scores(spark, sf_medium))
    flipped = scored.withColumn("probability_1", -F.col("probability_1"))
    a = {r.model: r.auc_roc for r in ev.auc_roc(scored, "probability_1", "diagnosed_diabetes", ["model"]).collect()}
    b = {r.model: r.auc_roc for r in ev.auc_roc(flipped, "probability_1", "diagnosed_diabetes", ["model"]).collect()}
    for m in a:
        assert a[m] + b[m] == pytest.approx(1.0, abs=1e-12)


def test_auc_matches_mllib_evaluator(spark, sf_medium):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = scores.with_probability(scores.patient_scores(spark, sf_medium)).filter(
        F.col("diagnosed_diabetes").isin(0, 1))
    ours = {r.model: r.auc_roc for r in ev.auc_roc(scored, "probability_1", "diagnosed_diabetes", ["model"]).collect()}
    ours_pr = {r.model: r.auc_pr for r in ev.auc_pr(scored, "probability_1", "diagnosed_diabetes", ["model"]).collect()}
    binned = {r.model: r.auc_roc for r in ev.auc_roc_binned(scored, "probability_1", "diagnosed_diabetes", ["model"]).collect()}
    for model in ours:
        part = scored.filter(F.col("model") == model).select(
            F.col("probability_1").alias("raw"), F.col("diagnosed_diabetes").cast("double").alias("label"))
        exact = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label", numBins=0)
        assert ours[model] == pytest.approx(exact.evaluate(part), abs=1e-12)
        assert ours_pr[model] == pytest.approx(exact.setMetricName("areaUnderPR").evaluate(part), abs=1e-12)
        approx = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label", numBins=1000)
        assert binned[model] == pytest.approx(approx.evaluate(part), abs=1e-3)
        assert abs(binned[model] - ours[model]) <= 0.005


def test_single_class_groups_give_null_not_errors(spark):
    # Session runs with ANSI mode on, where a division by zero would fail the job.
    df = spark.createDataFrame(
        [("pos_only", 0.5, 1, 1.0), ("pos_only", 0.7, 1, 1.0), ("neg_only", 0.2, 0, 0.0), ("neg_only", 0.9, 0, 1.0)],
        "model string, score double, label int, prediction double")
    binned = {r.model: r.auc_roc for r in ev.auc_roc_binned(df, "score", "label", ["model"]).collect()}
    exact = {r.model: r.auc_roc for r in ev.auc_roc(df, "score", "label", ["model"]).collect()}
    pr = {r.model: r.auc_pr for r in ev.auc_pr(df, "score", "label", ["model"]).collect()}
    assert binned == {"pos_only": None, "neg_only": None} and exact == binned
    assert pr["neg_only"] is None and pr["pos_only"] == pytest.approx(1.0)
    report = {(r.model, r.metric): r.value for r in ev.metrics_report(df, "score", "label", "prediction", ["model"]).collect()}
    assert report[("neg_only", "auc_roc")] is None and report[("neg_only", "accuracy")] == pytest.approx(0.5)
    curve = ev.roc_binned_curve(df, "score", "label", ["model"]).collect()
    assert all(0.0 <= r.fpr <= 1.0 and 0.0 <= r.tpr <= 1.0 for r in curve)

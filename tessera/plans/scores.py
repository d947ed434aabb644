"""Evaluation jobs over class scores that fitted classifiers wrote out.

Each row of ``patient_scores`` holds a record's label, the class probabilities [p0, p1] and
the predicted class of one model. Every model is evaluated separately; the score is the
class-1 probability. Metrics are exact (tied scores form one threshold) and come from
grouped aggregations and distributed running sums, never from rows collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import element_or_null, scalar_columns
from tessera.operators.evaluation import (
    auc_pr,
    auc_roc,
    auc_roc_binned,
    class_metrics,
    confusion_counts,
    metrics_report,
    roc_per_row,
    roc_thresholds,
)
from tessera.sources import PATIENT_SCORES_SCHEMA, read_table, replace_table

LABEL = "diagnosed_diabetes"
SCORE = "probability_1"
BY = ["model"]

# Model names of the two exported classifiers and the table each one's rows are exported to.
EXPORT_TABLES = {"logistic_regression": "modelo1", "random_forest": "modelo2"}


def patient_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows under the declared schema."""
    return read_table(spark, data_dir, "patient_scores", PATIENT_SCORES_SCHEMA)


def with_probability(scores: DataFrame) -> DataFrame:
    """Add ``probability_1``: element 1 of ``probability`` (NULL when missing or too short)."""
    return scores.withColumn(SCORE, element_or_null("probability", 1))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_probability(patient_scores(spark, data_dir))


def _models(scored: DataFrame) -> DataFrame:
    return scored.select(*BY).distinct()


def scored_probability_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score row with its class-1 probability as a scalar column."""
    return _scored(spark, data_dir).select("record_id", "model", LABEL, "prediction", SCORE)


def scored_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per model, true label and predicted class."""
    conf = confusion_counts(patient_scores(spark, data_dir), LABEL, "prediction", BY)
    return conf.select("model", F.col("label").cast("int"), F.col("prediction").cast("double"), "n_rows")


def scored_roc_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve per model, one point per distinct class-1 probability plus both end points."""
    return roc_thresholds(_scored(spark, data_dir), SCORE, LABEL, BY)


def scored_roc_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running ROC points per model, one per row, by falling probability then record_id."""
    return roc_per_row(_scored(spark, data_dir), SCORE, LABEL, "record_id", BY)


def scored_auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the class-1 probability per model, ties earning half credit."""
    scored = _scored(spark, data_dir)
    auc = auc_roc(scored, SCORE, LABEL, BY)
    return _models(scored).join(auc, BY, "left").select(
        "model", F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"), "auc_roc")


def scored_auc_roc_binned(spark: SparkSession, data_dir: str, num_bins: int = 1000) -> DataFrame:
    """ROC AUC per model from a curve reduced to about ``num_bins`` score bins."""
    scored = _scored(spark, data_dir)
    return _models(scored).join(auc_roc_binned(scored, SCORE, LABEL, BY, num_bins), BY, "left")


def scored_auc_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact trapezoid area under the precision-recall curve per model."""
    scored = _scored(spark, data_dir)
    return _models(scored).join(auc_pr(scored, SCORE, LABEL, BY), BY, "left")


def _class_metric(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    scores = patient_scores(spark, data_dir)
    metrics = class_metrics(scores, LABEL, "prediction", BY)
    return _models(scores).join(metrics, BY, "left").select("model", *cols)


def scored_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each model's rows predicted correctly, with the number of rows kept."""
    return _class_metric(spark, data_dir, F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "accuracy")


def scored_weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision weighted by true class sizes, per model."""
    return _class_metric(spark, data_dir, "weighted_precision")


def scored_weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class recall weighted by true class sizes, per model (equals accuracy)."""
    return _class_metric(spark, data_dir, "weighted_recall")


def scored_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class F1 weighted by true class sizes, per model."""
    return _class_metric(spark, data_dir, "weighted_f1")


def scored_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six validation metrics per model as (model, metric, value)."""
    return metrics_report(_scored(spark, data_dir), SCORE, LABEL, "prediction", BY)


def scored_top_probabilities(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` rows of each model with the highest class-1 probability (ties by record_id).

    The per-model limit is applied on every task before the shuffle, so only k rows per
    model and task move, however many rows one model holds.
    """
    scored = _scored(spark, data_dir).filter(F.col(SCORE).isNotNull())
    rank = Window.partitionBy("model").orderBy(F.desc(SCORE), F.asc("record_id"))
    return (
        scored.withColumn("rank", F.row_number().over(rank))
        .filter(F.col("rank") <= k)
        .select("model", F.col("rank").cast("int"), "record_id", SCORE, LABEL, "prediction")
    )


def scored_calibration_bins(spark: SparkSession, data_dir: str, num_bins: int = 10) -> DataFrame:
    """Calibration of each model's class-1 probabilities: per equal-width probability bin, the
    number of rows, their mean predicted probability and the observed share of label 1.

    Rows need label 0 or 1 and a probability; probabilities are clipped to [0, 1] for binning
    and bin k covers [k / num_bins, (k + 1) / num_bins), the last bin closed. Only bins that
    hold rows are reported. A well-calibrated model has mean_probability close to
    observed_rate in every bin.
    """
    scored = _scored(spark, data_dir).filter(F.col(LABEL).isin(0, 1) & F.col(SCORE).isNotNull())
    clipped = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col(SCORE)))
    bin_no = F.least(F.lit(num_bins - 1), F.floor(clipped * num_bins).cast("int"))
    return (
        scored.groupBy("model", bin_no.alias("bin"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(SCORE).alias("mean_probability"),
             F.avg(F.col(LABEL).cast("double")).alias("observed_rate"))
        .select("model", F.col("bin").cast("int"), "n_rows", "mean_probability", "observed_rate")
    )


def patient_prediction_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each model's rows as scalar columns with the class-1 probability, one table per
    model (``modelo1`` logistic, ``modelo2`` forest), then read both tables back."""
    scored = with_probability(patient_scores(spark, data_dir))
    back = []
    for model, table in EXPORT_TABLES.items():
        rows = scalar_columns(scored.filter(F.col("model") == model)).select(
            "record_id", "model", LABEL, "prediction", SCORE)
        back.append(replace_table(rows, table))
    return back[0].unionByName(back[1])


# Reference SQL (DuckDB dialect, tables as views under their own names).

_SCORED_SQL = """
SELECT record_id, model, diagnosed_diabetes, prediction,
       CASE WHEN len(probability) >= 2 THEN probability[2] END AS probability_1
FROM patient_scores
"""

PROBABILITY_EXTRACT_SQL = _SCORED_SQL

CONFUSION_MATRIX_SQL = """
SELECT model, diagnosed_diabetes AS label, prediction, count(*) AS n_rows
FROM patient_scores WHERE diagnosed_diabetes IS NOT NULL AND prediction IS NOT NULL
GROUP BY ALL
"""

_THRESHOLDS_SQL = f"""
WITH s AS (SELECT model, probability_1 AS score, diagnosed_diabetes AS label FROM ({_SCORED_SQL}) x
           WHERE diagnosed_diabetes IN (0, 1) AND probability_1 IS NOT NULL),
g AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM s GROUP BY ALL),
t AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, row_number() OVER w AS k,
             sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N,
             count(*) OVER (PARTITION BY model) AS m
      FROM g WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

AUC_ROC_SQL = _THRESHOLDS_SQL + """
SELECT m.model, CAST(coalesce(a.P, 0) AS BIGINT) AS n_pos, CAST(coalesce(a.N, 0) AS BIGINT) AS n_neg, a.auc_roc
FROM (SELECT DISTINCT model FROM patient_scores) m LEFT JOIN (
  SELECT model, any_value(P) AS P, any_value(N) AS N,
         CASE WHEN any_value(P) > 0 AND any_value(N) > 0
              THEN sum(neg * (tp - pos / 2.0)) / (any_value(P) * any_value(N)) END AS auc_roc
  FROM t GROUP BY model) a USING (model)
"""

AUC_PR_SQL = _THRESHOLDS_SQL + """
SELECT m.model, a.auc_pr
FROM (SELECT DISTINCT model FROM patient_scores) m LEFT JOIN (
  SELECT model, CASE WHEN any_value(P) > 0 THEN sum(pos / P * (prec + prev) / 2.0) END AS auc_pr
  FROM (SELECT *, tp / (tp + fp) AS prec,
               CASE WHEN tp - pos + fp - neg = 0 THEN tp / (tp + fp)
                    ELSE (tp - pos) / (tp - pos + fp - neg) END AS prev FROM t)
  GROUP BY model) a USING (model)
"""

AUC_ROC_BINNED_SQL = _THRESHOLDS_SQL + """,
c AS (SELECT model, CASE WHEN floor(m / 1000) < 2 THEN k ELSE floor((k - 1) / floor(m / 1000)) END AS chunk,
             max(tp) AS tp, max(fp) AS fp, any_value(P) AS P, any_value(N) AS N
      FROM t GROUP BY ALL),
r AS (SELECT model, chunk, P, N, CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr FROM c),
seg AS (SELECT model, P, N, (fpr - coalesce(lag(fpr) OVER w, 0)) * (tpr + coalesce(lag(tpr) OVER w, 0)) / 2 AS area
        FROM r WINDOW w AS (PARTITION BY model ORDER BY chunk))
SELECT m.model, a.auc_roc
FROM (SELECT DISTINCT model FROM patient_scores) m LEFT JOIN (
  SELECT model, CASE WHEN any_value(P) > 0 AND any_value(N) > 0 THEN sum(area) END AS auc_roc
  FROM seg GROUP BY model) a USING (model)
"""

ROC_THRESHOLDS_SQL = _THRESHOLDS_SQL + """
SELECT model, 0 AS point, NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM t GROUP BY model
UNION ALL
SELECT model, CAST(k AS INTEGER), score, CASE WHEN N = 0 THEN 0.0 ELSE fp / N END,
       CASE WHEN P = 0 THEN 0.0 ELSE tp / P END FROM t
UNION ALL
SELECT model, CAST(any_value(m) + 1 AS INTEGER), NULL::DOUBLE, 1.0, 1.0 FROM t GROUP BY model
"""

ROC_PER_ROW_SQL = f"""
WITH s AS (SELECT model, record_id, probability_1 AS score, diagnosed_diabetes AS label FROM ({_SCORED_SQL}) x
           WHERE diagnosed_diabetes IN (0, 1) AND probability_1 IS NOT NULL),
c AS (SELECT *, row_number() OVER w AS position,
             sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) OVER w AS tp,
             sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) OVER w AS fp,
             sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY model) AS P,
             sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY model) AS N
      FROM s WINDOW w AS (PARTITION BY model ORDER BY score DESC, record_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT model, position, record_id, score, label,
       CASE WHEN P = 0 THEN 0.0 ELSE tp / P END AS tpr, CASE WHEN N = 0 THEN 0.0 ELSE fp / N END AS fpr
FROM c
"""

TOP_PROBABILITIES_SQL = f"""
SELECT model, CAST(rank AS INTEGER) AS rank, record_id, probability_1, diagnosed_diabetes, prediction FROM (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY probability_1 DESC, record_id) AS rank
  FROM ({_SCORED_SQL}) x WHERE probability_1 IS NOT NULL) WHERE rank <= 20
"""

_CLASS_SQL = """
WITH k AS (SELECT model, CAST(diagnosed_diabetes AS DOUBLE) AS label, prediction FROM patient_scores
           WHERE diagnosed_diabetes IN (0, 1) AND prediction IS NOT NULL),
c AS (SELECT model, label AS c, count(*) AS n_c, count(*) FILTER (WHERE prediction = label) AS tp_c FROM k GROUP BY ALL),
p AS (SELECT model, prediction AS c, count(*) AS pred_c FROM k GROUP BY ALL),
m AS (SELECT c.model, n_c, tp_c, coalesce(pred_c, 0) AS pred_c,
             CASE WHEN coalesce(pred_c, 0) = 0 THEN 0.0 ELSE tp_c / pred_c END AS prec,
             tp_c / n_c AS rec FROM c LEFT JOIN p ON c.model = p.model AND c.c = p.c),
w AS (SELECT model, sum(n_c) AS n, sum(tp_c) / sum(n_c) AS accuracy,
             sum(n_c * prec) / sum(n_c) AS weighted_precision, sum(n_c * rec) / sum(n_c) AS weighted_recall,
             sum(n_c * CASE WHEN prec + rec = 0 THEN 0.0 ELSE 2 * prec * rec / (prec + rec) END) / sum(n_c) AS weighted_f1
      FROM m GROUP BY model),
all_models AS (SELECT DISTINCT model FROM patient_scores)
"""

ACCURACY_SQL = _CLASS_SQL + "SELECT model, CAST(coalesce(n, 0) AS BIGINT) AS n_rows, accuracy FROM all_models LEFT JOIN w USING (model)"
WEIGHTED_PRECISION_SQL = _CLASS_SQL + "SELECT model, weighted_precision FROM all_models LEFT JOIN w USING (model)"
WEIGHTED_RECALL_SQL = _CLASS_SQL + "SELECT model, weighted_recall FROM all_models LEFT JOIN w USING (model)"
WEIGHTED_F1_SQL = _CLASS_SQL + "SELECT model, weighted_f1 FROM all_models LEFT JOIN w USING (model)"

METRICS_REPORT_SQL = f"""
WITH r AS ({AUC_ROC_SQL}), p AS ({AUC_PR_SQL}), c AS ({ACCURACY_SQL}), wp AS ({WEIGHTED_PRECISION_SQL}),
     wr AS ({WEIGHTED_RECALL_SQL}), wf AS ({WEIGHTED_F1_SQL})
SELECT model, 'auc_roc' AS metric, auc_roc AS value FROM r
UNION ALL SELECT model, 'auc_pr', auc_pr FROM p
UNION ALL SELECT model, 'accuracy', accuracy FROM c
UNION ALL SELECT model, 'weighted_precision', weighted_precision FROM wp
UNION ALL SELECT model, 'weighted_recall', weighted_recall FROM wr
UNION ALL SELECT model, 'weighted_f1', weighted_f1 FROM wf
"""

PREDICTION_EXPORT_SQL = _SCORED_SQL.replace(
    "FROM patient_scores", "FROM patient_scores WHERE model IN ('logistic_regression', 'random_forest')")


CALIBRATION_BINS_SQL = f"""
SELECT model, CAST(least(9, floor(least(1.0, greatest(0.0, probability_1)) * 10)) AS INTEGER) AS bin,
       count(*) AS n_rows, avg(probability_1) AS mean_probability, avg(CAST(diagnosed_diabetes AS DOUBLE)) AS observed_rate
FROM ({_SCORED_SQL}) x WHERE diagnosed_diabetes IN (0, 1) AND probability_1 IS NOT NULL
GROUP BY ALL
"""

"""Compare exported model scores: across patient groups, between models, and with what happened.

All jobs leave out rows whose label is not 0 or 1 or whose class-1 probability is NULL or NaN.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.evaluation import auc_roc, threshold_table
from tessera.plans.patients import patient_records, unify_spelling
from tessera.plans.scores import LABEL, SCORE, patient_scores, with_probability
from tessera.session import ensure_checkpoint_dir

GROUP_COLUMNS = ["gender", "ethnicity", "smoking_status", "family_history_diabetes", "hypertension_history",
                 "cardiovascular_history"]
#: Half the width of a 95% confidence interval, in standard errors.
WIDTH_95 = 1.959964


def usable_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """model, record_id, label, score and prediction of the rows that count."""
    return with_probability(patient_scores(spark, data_dir)).select(
        "model", "record_id", F.col(LABEL).alias("label"), F.col(SCORE).alias("score"), "prediction") \
        .where(F.col("label").isin(0, 1) & F.col("score").isNotNull() & ~F.isnan("score"))


def scored_subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and ROC AUC of each model within patient groups, to find groups served worse.

    Groups come from six columns of the patient's record, spelled alike; a missing value or record
    is a group of its own. Repeated score rows count, copies of a record do not.
    """
    # NULL is kept apart from all texts by the mark in front of these.
    groups = patient_records(spark, data_dir).dropDuplicates(["record_id"]).select(
        "record_id", *[F.concat(F.lit("="), unify_spelling(F.col(c).cast("string"))).alias(c) for c in GROUP_COLUMNS])
    scores = usable_scores(spark, data_dir).join(groups, "record_id", "left").select(
        "model", "label", "score", (F.col("prediction") == F.col("label")).cast("int").alias("right"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in GROUP_COLUMNS])
    rows = scores.unpivot(["model", "label", "score", "right"], GROUP_COLUMNS, "column_name", "value")
    by = ["model", "column_name", "value"]
    return rows.groupBy(*by).agg(F.count("*").alias("n_rows"), F.sum("label").cast("long").alias("n_pos"),
                                 F.avg("right").alias("accuracy")) \
        .join(auc_roc(rows, "score", "label", by).select(*by, "auc_roc"), by) \
        .withColumn("value", F.when(F.col("value") != "", F.expr("substring(value, 2)")))


def scored_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference of two models' ROC AUCs on the records both scored, with a 95% interval.

    The models judge the same patients, so their errors are related. Each patient's placement among
    those of the other class, by either model, gives the difference and its standard error.
    """
    ensure_checkpoint_dir(spark)
    scores = usable_scores(spark, data_dir).dropDuplicates(["model", "record_id"])
    a, b = (scores.select("record_id", "label", F.col("model").alias(f"model_{side}"),
                          F.col("score").alias(f"score_{side}")) for side in "ab")
    pair = ["model_a", "model_b"]
    shared = a.join(b, ["record_id", "label"]).where("model_a < model_b").select(
        *pair, "label", "score_a", "score_b").checkpoint()
    counted = shared.groupBy(*pair, "label", "score_a", "score_b").agg(F.count("*").alias("n"))
    for side in "ab":
        # Share of the other class that the row beats (label 1) or that beats it (label 0).
        placed = threshold_table(shared, f"score_{side}", "label", pair).select(
            *pair, F.col("score").alias(f"score_{side}"),
            F.try_divide(F.col("total_fp") - F.col("fp") + F.col("neg") / 2, F.col("total_fp")).alias(f"v_{side}"),
            F.try_divide(F.col("tp") - F.col("pos") / 2, F.col("total_tp")).alias(f"w_{side}"))
        counted = counted.join(placed, [*pair, f"score_{side}"])
    n, gap = F.col("n"), F.when(F.col("label") == 1, F.col("v_a") - F.col("v_b")).otherwise(F.col("w_a") - F.col("w_b"))
    classes = counted.withColumn("gap", gap).groupBy(*pair, "label").agg(
        F.sum("n").alias("n"), (F.sum(n * F.col("v_a")) / F.sum("n")).alias("auc_a"),
        (F.sum(n * F.col("v_b")) / F.sum("n")).alias("auc_b"),
        F.try_divide(F.sum(n * F.col("gap") * F.col("gap")) - F.sum(n * F.col("gap")) * F.sum(n * F.col("gap")) / F.sum("n"),
                     F.sum("n") - 1).alias("variance"))
    of = lambda label, column: F.max(F.when(F.col("label") == label, F.col(column)))
    error = F.when((F.col("n_pos") > 1) & (F.col("n_neg") > 1), F.sqrt(
        F.greatest(F.lit(0.0), F.col("var_pos")) / F.col("n_pos") + F.greatest(F.lit(0.0), F.col("var_neg")) / F.col("n_neg")))
    return classes.groupBy(*pair).agg(
        F.coalesce(of(1, "n"), F.lit(0)).alias("n_pos"), F.coalesce(of(0, "n"), F.lit(0)).alias("n_neg"),
        of(1, "auc_a").alias("auc_a"), of(1, "auc_b").alias("auc_b"),
        of(1, "variance").alias("var_pos"), of(0, "variance").alias("var_neg")) \
        .withColumn("difference", F.col("auc_a") - F.col("auc_b")).withColumn("std_error", error).select(
            *pair, "n_pos", "n_neg", "auc_a", "auc_b", "difference", "std_error",
            (F.col("difference") - WIDTH_95 * F.col("std_error")).alias("ci_low"),
            (F.col("difference") + WIDTH_95 * F.col("std_error")).alias("ci_high"))


def scored_calibrated_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observed diabetes rate at each score, by the best fit that never falls as scores rise.

    Equal scores are one point with their mean label. Neighbouring points that fall are pooled.
    """
    ensure_checkpoint_dir(spark)
    points = usable_scores(spark, data_dir).groupBy("model", "score").agg(
        F.count("*").alias("n_rows"), F.avg("label").alias("rate")).checkpoint()
    parts = []
    for (model,) in points.select("model").distinct().collect():  # a handful of exported models
        own = points.where(F.col("model") == model).withColumns({
            "weight": F.col("n_rows").cast("double"), "place": array_to_vector(F.array("score"))})
        fitted = IsotonicRegression(featuresCol="place", labelCol="rate", weightCol="weight",
                                    predictionCol="calibrated").fit(own)
        parts.append(fitted.transform(own).select("model", "score", "n_rows", "calibrated"))
    return reduce(DataFrame.unionByName, parts) if parts else \
        points.select("model", "score", "n_rows", F.col("rate").alias("calibrated"))


#: DuckDB: accuracy and ROC AUC per model and patient group, the AUC by mean ranks.
SUBGROUP_SQL = f"""
WITH records AS (SELECT DISTINCT record_id, {", ".join(GROUP_COLUMNS)} FROM patient_records),
scored AS (
  SELECT s.model, s.diagnosed_diabetes AS label, s.probability[2] AS score, s.prediction, r.*
  FROM patient_scores s LEFT JOIN records r USING (record_id)
  WHERE s.diagnosed_diabetes IN (0, 1) AND s.probability[2] IS NOT NULL AND NOT isnan(s.probability[2])),
grouped AS ({" UNION ALL ".join(f"""
  SELECT model, label, score, prediction, '{c}' AS column_name,
         lower(regexp_replace(CAST({c} AS VARCHAR), '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS value
  FROM scored""" for c in GROUP_COLUMNS)}),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY model, column_name, value ORDER BY score)
            + (count(*) OVER (PARTITION BY model, column_name, value, score) - 1) / 2.0 AS place
  FROM grouped)
SELECT model, column_name, value, count(*), sum(label), avg(CASE WHEN prediction = label THEN 1.0 ELSE 0 END),
       CASE WHEN sum(label) BETWEEN 1 AND count(*) - 1 THEN
         (sum(place) FILTER (label = 1) - sum(label) * (sum(label) + 1) / 2.0)
         / sum(label) / (count(*) - sum(label)) END
FROM ranked GROUP BY ALL
"""

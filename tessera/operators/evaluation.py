"""Evaluation of scored rows: ROC and precision-recall curves, AUCs and class-weighted metrics.

Every metric is computed from at most two aggregations of the scored table: a grouped count
by (label, prediction) and a grouped count by distinct score followed by distributed running
sums. Results are exact: tied scores form one threshold and earn half credit.
``by`` names low-cardinality grouping columns (for example the model name); each group is
evaluated separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import safe_rate
from tessera.operators.running import running_sums


def binary_rows(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows usable for score metrics: label 0 or 1 and a non-NULL score."""
    return df.filter(F.col(label).isin(0, 1) & F.col(score).isNotNull()).select(
        *by, F.col(score).cast("double").alias("score"), F.col(label).cast("int").alias("label"))


def threshold_table(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per group and distinct score, highest first, with cumulative counts.

    Columns: by..., score, pos, neg (rows at this score), tp, fp (rows scoring >= score),
    k (1-based threshold index), total_tp (P), total_fp (N), total_k (distinct scores).
    """
    by = list(by)
    counts = binary_rows(df, score, label, by).groupBy(*by, "score").agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).cast("bigint").alias("neg"),
    )
    return running_sums(
        counts,
        order_by=[F.desc("score")],
        sums={"tp": F.col("pos"), "fp": F.col("neg"), "k": F.lit(1).cast("bigint")},
        partition_by=by,
    )


def _auc_roc_from(t: DataFrame, by: list[str]) -> DataFrame:
    return t.groupBy(*by).agg(
        F.coalesce(F.first("total_tp"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.first("total_fp"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.try_divide(F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)),
                     F.first("total_tp").cast("double") * F.first("total_fp")).alias("auc_roc"),
    ).select(*by, "n_pos", "n_neg",
             F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("auc_roc")).alias("auc_roc"))


def _auc_pr_from(t: DataFrame, by: list[str]) -> DataFrame:
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    prev_tp, prev_fp = F.col("tp") - F.col("pos"), F.col("fp") - F.col("neg")
    prev_precision = F.when(prev_tp + prev_fp == 0, precision).otherwise(prev_tp / (prev_tp + prev_fp))
    area = F.try_divide(F.col("pos"), F.col("total_tp")) * (precision + prev_precision) / 2.0
    return t.groupBy(*by).agg(F.sum(area).alias("auc_pr"), F.first("total_tp").alias("_p")).select(
        *by, F.when(F.col("_p") > 0, F.col("auc_pr")).alias("auc_pr"))


def auc_roc(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC per group: (by..., n_pos, n_neg, auc_roc).

    auc = (pairs with the positive scored higher + half the tied pairs) / (P * N), which is the
    trapezoid area under the curve with one point per distinct score. NULL when P or N is 0.
    """
    by = list(by)
    return _auc_roc_from(threshold_table(df, score, label, by), by)


def auc_pr(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Trapezoid area under the precision-recall curve per group: (by..., auc_pr).

    Points are taken at every distinct score, highest first; the curve starts at recall 0 with
    the first point's precision. This is not average precision. NULL when there is no positive.
    """
    by = list(by)
    return _auc_pr_from(threshold_table(df, score, label, by), by)


def auc_roc_binned(df: DataFrame, score: str, label: str, by: Sequence[str] = (), num_bins: int = 1000) -> DataFrame:
    """ROC AUC from a curve reduced to about ``num_bins`` points, as MLlib evaluators do.

    Consecutive distinct scores are grouped into chunks of ``distinct // num_bins`` (no grouping
    when that is below 2); each chunk contributes the point at its last score.
    """
    by = list(by)
    t = threshold_table(df, score, label, by)
    grouping = F.floor(F.col("total_k") / num_bins)
    chunk = F.when(grouping < 2, F.col("k")).otherwise(F.floor((F.col("k") - 1) / grouping))
    points = t.groupBy(*by, chunk.alias("chunk")).agg(
        F.max("tp").alias("tp"), F.max("fp").alias("fp"),
        F.first("total_tp").alias("P"), F.first("total_fp").alias("N"))
    order = Window.partitionBy(*by).orderBy("chunk")
    # A class absent from a group gives NULL rates here (and a NULL AUC below), not an error.
    fpr, tpr = F.try_divide(F.col("fp"), F.col("N")), F.try_divide(F.col("tp"), F.col("P"))
    seg = points.select(
        *by, "P", "N",
        ((fpr - F.coalesce(F.lag(fpr).over(order), F.lit(0.0)))
         * (tpr + F.coalesce(F.lag(tpr).over(order), F.lit(0.0))) / 2.0).alias("area"))
    return seg.groupBy(*by).agg(F.sum("area").alias("auc_roc"), F.first("P").alias("P"), F.first("N").alias("N")).select(
        *by, F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("auc_roc")).alias("auc_roc"))


def roc_thresholds(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """ROC curve with one point per distinct score plus both end points.

    Output (by..., point, threshold, fpr, tpr): point 0 is (0, 0), then one point per distinct
    score from the highest, counting rows at or above it; the last point is (1, 1). Rates are
    0 when a class is absent.
    """
    by = list(by)
    t = threshold_table(df, score, label, by)
    middle = t.select(
        *by,
        F.col("k").cast("int").alias("point"),
        F.col("score").alias("threshold"),
        safe_rate("fp", "total_fp").alias("fpr"),
        safe_rate("tp", "total_tp").alias("tpr"),
    )
    ends = t.groupBy(*by).agg(F.first("total_k").alias("m"))
    first = ends.select(*by, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    last = ends.select(*by, (F.col("m") + 1).cast("int").alias("point"), F.lit(None).cast("double").alias("threshold"),
                       F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr"))
    return first.unionByName(middle).unionByName(last)


def roc_binned_curve(df: DataFrame, score: str, label: str, by: Sequence[str] = (), num_bins: int = 100) -> DataFrame:
    """ROC curve reduced to about ``num_bins`` thresholds, with (0, 0) first and (1, 1) last.

    Output (by..., point, fpr, tpr). The size of the output is bounded by ``num_bins``
    whatever the number of rows.
    """
    by = list(by)
    t = threshold_table(df, score, label, by)
    grouping = F.floor(F.col("total_k") / num_bins)
    chunk = F.when(grouping < 2, F.col("k")).otherwise(F.floor((F.col("k") - 1) / grouping) + 1)
    points = t.groupBy(*by, chunk.alias("chunk")).agg(
        F.max("tp").alias("tp"), F.max("fp").alias("fp"),
        F.first("total_tp").alias("P"), F.first("total_fp").alias("N"))
    middle = points.select(*by, F.col("chunk").cast("int").alias("point"),
                           safe_rate("fp", "N").alias("fpr"), safe_rate("tp", "P").alias("tpr"))
    ends = points.groupBy(*by).agg(F.max("chunk").alias("m"))
    first = ends.select(*by, F.lit(0).alias("point"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    last = ends.select(*by, (F.col("m") + 1).cast("int").alias("point"), F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr"))
    return first.unionByName(middle).unionByName(last)


def roc_per_row(df: DataFrame, score: str, label: str, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Running ROC points with one point per row, ordered by score descending then ``key``.

    Output (by..., position, key, score, label, tpr, fpr); ties are not merged and there is no
    (0, 0) point. Rates are 0 when a class is absent.
    """
    by = list(by)
    rows = df.filter(F.col(label).isin(0, 1) & F.col(score).isNotNull()).select(
        *by, F.col(key), F.col(score).cast("double").alias("score"), F.col(label).cast("int").alias("label"))
    cum = running_sums(
        rows,
        order_by=[F.desc("score"), F.asc(key)],
        sums={
            "position": F.lit(1).cast("bigint"),
            "tp": (F.col("label") == 1).cast("bigint"),
            "fp": (F.col("label") == 0).cast("bigint"),
        },
        partition_by=by,
    )
    return cum.select(
        *by, F.col("position"), F.col(key), "score", "label",
        safe_rate("tp", "total_tp").alias("tpr"), safe_rate("fp", "total_fp").alias("fpr"))


def confusion_counts(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., label, prediction, n_rows) for rows whose label and prediction are present."""
    return (
        df.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull())
        .groupBy(*by, F.col(label).alias("label"), F.col(prediction).alias("prediction"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def class_metrics(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1 per group.

    Rows with a label other than 0 or 1, or a NULL prediction, are left out. Weights are the
    true class sizes; a class never predicted has precision 0; F1 is 0 when precision and
    recall are both 0. Output (by..., n_rows, accuracy, weighted_precision, weighted_recall,
    weighted_f1); the metrics are NULL for a group without kept rows.
    """
    by = list(by)
    kept = df.filter(F.col(label).isin(0, 1) & F.col(prediction).isNotNull())
    conf = confusion_counts(kept, label, prediction, by)
    lab, pred = F.col("label").cast("double"), F.col("prediction").cast("double")
    hit = F.when(lab == pred, F.col("n_rows")).otherwise(F.lit(0))
    contrib = conf.select(
        *by,
        F.inline(F.array(
            F.struct(lab.alias("c"), F.col("n_rows").alias("n_c"), hit.alias("tp_c"), F.lit(0).cast("bigint").alias("pred_c")),
            F.struct(pred.alias("c"), F.lit(0).cast("bigint").alias("n_c"), F.lit(0).cast("bigint").alias("tp_c"), F.col("n_rows").alias("pred_c")),
        )),
    )
    per_class = contrib.groupBy(*by, "c").agg(
        F.sum("n_c").alias("n_c"), F.sum("tp_c").alias("tp_c"), F.sum("pred_c").alias("pred_c")
    ).filter(F.col("n_c") > 0)
    precision = safe_rate("tp_c", "pred_c")
    recall = F.col("tp_c") / F.col("n_c")
    f1 = F.when(precision + recall == 0, F.lit(0.0)).otherwise(2 * precision * recall / (precision + recall))
    n = F.sum("n_c")
    return per_class.groupBy(*by).agg(
        n.alias("n_rows"),
        (F.sum("tp_c") / n).alias("accuracy"),
        (F.sum(F.col("n_c") * precision) / n).alias("weighted_precision"),
        (F.sum(F.col("n_c") * recall) / n).alias("weighted_recall"),
        (F.sum(F.col("n_c") * f1) / n).alias("weighted_f1"),
    )


def best_f1_threshold(df: DataFrame, score: str, label: str) -> DataFrame:
    """The score above which predicting class 1 gives the highest class-weighted F1.

    Tries 0, 0.5 and every distinct score; of equally good ones the closest to 0.5 wins, then the
    lower. Returns one row: n_rows, threshold, weighted_f1 and weighted_f1_at_half (at 0.5). Both
    F1 are NULL without rows.
    """
    t = threshold_table(df, score, label)

    def rows(count: str, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col(count))), F.lit(0))

    found = t.select(F.col("score").alias("threshold"), (F.col("tp") - F.col("pos")).alias("tp"),
                     (F.col("fp") - F.col("neg")).alias("fp"), F.col("total_tp").alias("p"),
                     F.col("total_fp").alias("n"))
    for fixed in (0.0, 0.5):
        above = F.col("score") > fixed
        found = found.unionByName(t.agg(
            F.lit(fixed).alias("threshold"), rows("pos", above).alias("tp"), rows("neg", above).alias("fp"),
            rows("pos", F.lit(True)).alias("p"), rows("neg", F.lit(True)).alias("n")))
    tp, fp, p, n = (F.col(c).cast("double") for c in ("tp", "fp", "p", "n"))
    f1_of_1 = F.coalesce(F.try_divide(2 * tp, tp + fp + p), F.lit(0.0))
    f1_of_0 = F.coalesce(F.try_divide(2 * (n - fp), (n - fp) + (p - tp) + n), F.lit(0.0))
    rated = found.withColumn("f1", F.try_divide(p * f1_of_1 + n * f1_of_0, p + n))
    # Rounded, so that equal scores reached by different counts tie.
    rank = F.struct(-F.round("f1", 12), F.abs(F.col("threshold") - 0.5), F.col("threshold"))
    return rated.agg(
        F.max(F.col("p") + F.col("n")).cast("bigint").alias("n_rows"),
        F.min_by("threshold", rank).alias("threshold"), F.min_by("f1", rank).alias("weighted_f1"),
        F.max(F.when(F.col("threshold") == 0.5, F.col("f1"))).alias("weighted_f1_at_half"))


METRIC_NAMES = ["auc_roc", "auc_pr", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1"]


def metrics_report(df: DataFrame, score: str, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """Six metrics per group as (by..., metric, value): ROC AUC, PR AUC, accuracy and the
    class-weighted precision, recall and F1. Undefined metrics are NULL."""
    by = list(by)
    keys = by or ["_all"]
    if not by:
        df = df.withColumn("_all", F.lit(0))
    groups = df.select(*keys).distinct()
    thresholds = threshold_table(df, score, label, keys)
    roc = _auc_roc_from(thresholds, keys).select(*keys, "auc_roc")
    pr = _auc_pr_from(thresholds, keys)
    cls = class_metrics(df, label, prediction, keys).drop("n_rows")
    wide = groups.join(roc, keys, "left").join(pr, keys, "left").join(cls, keys, "left")
    return wide.select(
        *by,
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRIC_NAMES])),
    )


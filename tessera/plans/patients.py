"""Patient-profile jobs: profile raw records, encode and scale the 25 model features, and
tune, score and evaluate two classifiers of diagnosed diabetes.

Category codes are fitted on all rows (most frequent value 0.0, ties in code-point order).
Complete rows have all 25 features and the label present and not NaN; scaling divides each
feature by its sample deviation over complete rows, without centring. One seeded split
(80% training) is shared by both classifiers; training rows are divided into five folds.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.classification import logistic, spread
from tessera.operators.completion import complete_values, fit_joint_normal
from tessera.operators.evaluation import (
    auc_roc,
    best_f1_threshold,
    metrics_report,
    roc_binned_curve,
    roc_per_row,
)
from tessera.operators.features import (
    apply_codes,
    category_codes,
    hash_folds,
    hash_split,
    scale_columns,
    scale_factor_table,
    scale_factors,
)
from tessera.operators.forests import fit_forests, held_out_aucs
from tessera.operators.linking import link_records
from tessera.operators.logistic_models import fit_logistic_models, held_out_auc, pack_rows
from tessera.operators.profile import (
    column_bounds,
    column_report,
    complete_rows,
    correlation_matrix,
    describe,
    duplicate_groups,
    duplicate_summary,
    histogram,
    histogram_density_overlay,
    kernel_density,
    null_counts,
    value_counts,
)
from tessera.session import ensure_checkpoint_dir
from tessera.sources import PATIENT_RECORDS_SCHEMA, read_table, replace_table

LABEL = "diagnosed_diabetes"
CATEGORICAL = ["gender", "ethnicity", "smoking_status"]
# The 21 numeric profile columns that enter the models, in table order.
NUMERIC = [
    "alcohol_consumption_per_week", "physical_activity_minutes_per_week", "diet_score",
    "sleep_hours_per_day", "screen_time_hours_per_day", "family_history_diabetes",
    "hypertension_history", "cardiovascular_history", "bmi", "waist_to_hip_ratio", "systolic_bp",
    "diastolic_bp", "heart_rate", "cholesterol_total", "hdl_cholesterol", "ldl_cholesterol",
    "triglycerides", "glucose_fasting", "glucose_postprandial", "insulin_level", "hba1c",
]
HISTORY_FLAGS = ["family_history_diabetes", "hypertension_history", "cardiovascular_history"]
CODED = [f"{c}_num" for c in CATEGORICAL]
MODEL_FEATURES = ["age"] + CODED + NUMERIC
MODELLED_COLUMNS = ["age"] + CATEGORICAL + NUMERIC + [LABEL]
VALUE_COUNT_COLUMNS = CATEGORICAL + HISTORY_FLAGS + [LABEL]
DISTRIBUTION_COLUMNS = ["age"] + [c for c in NUMERIC if c not in HISTORY_FLAGS]
SCALED_FEATURES = [f"{c}_scaled" for c in MODEL_FEATURES]

SPELLED_COLUMNS = ["gender", "ethnicity", "education_level", "income_level", "employment_status", "smoking_status"]

SEED = 42
NUM_FOLDS = 5
LOGISTIC_REG_PARAMS = (0.01, 0.1, 0.5)
FOREST_TREES = (50, 100)
FOREST_DEPTHS = (5, 10)


def patient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw patient profiles under the declared 32-column schema."""
    return read_table(spark, data_dir, "patient_records", PATIENT_RECORDS_SCHEMA)


# Cleaning -------------------------------------------------------------------------------

def unify_spelling(text: Column) -> Column:
    """Lower case, without white space (no-break spaces included) at either end."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|(?<!\s)\s+\z", ""))


def patient_clean_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unify category spellings and keep one row of each group of duplicates.

    Rows are duplicates when they agree in the 26 modelled columns; the one with the lowest
    ``record_id`` stays. Replaces ``patient_clean`` with the rows kept and
    ``patient_duplicates_set_aside`` with all others, each with the ``kept_record_id`` of its
    group; returns the clean table as read back.
    """
    ensure_checkpoint_dir(spark)
    raw = patient_records(spark, data_dir)
    # Stored, so that row numbers, which tell identical rows apart, stay the same.
    rows = (raw.withColumns({c: unify_spelling(F.col(c)) for c in SPELLED_COLUMNS})
            .withColumn("row_number", F.monotonically_increasing_id()).checkpoint())
    first = F.min(F.struct("record_id", "row_number", *[c for c in raw.columns if c != "record_id"]))
    kept = rows.groupBy(*[F.col(c).alias(f"group_{c}") for c in MODELLED_COLUMNS]).agg(first.alias("row"))
    kept = replace_table(kept, "patient_duplicate_representatives")
    same_group = F.lit(True)
    for c in MODELLED_COLUMNS:
        same_group = same_group & F.col(c).eqNullSafe(F.col(f"group_{c}"))
    aside = rows.join(kept, same_group).where(F.col("row_number") != F.col("row.row_number"))
    replace_table(aside.select(*raw.columns, F.col("row.record_id").alias("kept_record_id")),
                  "patient_duplicates_set_aside")
    return replace_table(kept.select(*[f"row.{c}" for c in raw.columns]), "patient_clean")


# Profiling of raw records ---------------------------------------------------------------

def patient_person_link_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people entered under several record numbers, even where some values differ.

    Records match if at least 20 of the 26 modelled columns agree, whatever the spelling. Records
    joined by a chain of matches are one person, named by the lowest ``record_id``. Replaces the table
    ``patient_persons``.
    """
    records = patient_records(spark, data_dir).dropDuplicates(["record_id"])
    compared = records.select("record_id", *[
        unify_spelling(F.col(c)).alias(c) if c in CATEGORICAL else
        F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in MODELLED_COLUMNS])
    compared = replace_table(compared, "patient_records_compared")
    persons = link_records(compared, "record_id", MODELLED_COLUMNS, 20).withColumnRenamed("first_key", "person_id")
    sizes = persons.groupBy("person_id").agg(F.count("*").alias("n_records"))
    return replace_table(persons.join(sizes, "person_id").select("record_id", "person_id", "n_records"),
                         "patient_persons")


def patient_missing_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete profiles: missing measures become the values to expect from the patient's others.

    Means and covariances of the 19 measures are estimated from every present value, incomplete
    profiles included, and stored in ``patient_measure_model`` (one row per measure). Copies of a
    record count once. Replaces ``patient_measures`` with one row per ``record_id``.
    """
    records = replace_table(patient_records(spark, data_dir).select("record_id", *DISTRIBUTION_COLUMNS)
                            .dropDuplicates(["record_id"]), "patient_measures_as_delivered")
    model = fit_joint_normal(records, DISTRIBUTION_COLUMNS)
    replace_table(spark.createDataFrame(
        [(c, float(m), row.tolist()) for c, m, row in zip(model.columns, model.mean, model.covariance)],
        "column_name string, mean double, covariances array<double>"), "patient_measure_model")
    return replace_table(complete_values(records, model, ["record_id"]), "patient_measures")


def patient_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in the 26 modelled columns from one pass, largest count first."""
    return null_counts(patient_records(spark, data_dir), MODELLED_COLUMNS)


def patient_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of the 26 modelled columns found in more than one row."""
    return duplicate_groups(patient_records(spark, data_dir), MODELLED_COLUMNS)


def patient_duplicate_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of duplicate groups of the modelled columns and the surplus rows they hold."""
    return duplicate_summary(patient_records(spark, data_dir), MODELLED_COLUMNS)


def patient_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency tables of seven categorical columns, the label's class balance included."""
    return value_counts(patient_records(spark, data_dir), VALUE_COUNT_COLUMNS)


def patient_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins for each of the 19 numeric distribution columns."""
    return histogram(patient_records(spark, data_dir), DISTRIBUTION_COLUMNS, 20)


def patient_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of the 19 numeric columns at 200 points from min to max."""
    return kernel_density(patient_records(spark, data_dir), DISTRIBUTION_COLUMNS, 200)


def patient_histogram_density_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed 20-bin counts next to the counts the kernel density expects in each bin."""
    return histogram_density_overlay(patient_records(spark, data_dir), DISTRIBUTION_COLUMNS, 20)


# Category codes and staging ---------------------------------------------------------------

def patient_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-rank codes of gender, ethnicity and smoking status."""
    return category_codes(patient_records(spark, data_dir), CATEGORICAL)


def encode(raw: DataFrame) -> DataFrame:
    """Raw records plus gender_num, ethnicity_num and smoking_status_num fitted on all rows."""
    return apply_codes(raw, category_codes(raw, CATEGORICAL), CATEGORICAL)


def patient_encoded_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id with the three category codes of every row (NULL for NULL values)."""
    return encode(patient_records(spark, data_dir)).select("record_id", *CODED)


def stage_patient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace stage table ``diabetes`` with the coded records and return them as read back."""
    return replace_table(encode(patient_records(spark, data_dir)), "diabetes")


def patient_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, stddev, min and max of the 25 features over every row; NaN is skipped."""
    return describe(encode(patient_records(spark, data_dir)), MODEL_FEATURES, skip_nan=True)


def patient_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary statistics of the 25 features as text with separators and two decimals."""
    return column_report(patient_describe(spark, data_dir))


def patient_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of the 25 features over rows where all of them are present."""
    return correlation_matrix(encode(patient_records(spark, data_dir)), MODEL_FEATURES, nan_is_missing=True)


# Feature table --------------------------------------------------------------------------

def complete_patients(coded: DataFrame) -> DataFrame:
    """Rows with all 25 features and the label present and not NaN."""
    return complete_rows(coded, MODEL_FEATURES + [LABEL], nan_is_missing=True)


def patient_scale_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's sample deviation over complete rows and the factor applied to it."""
    return scale_factor_table(complete_patients(encode(patient_records(spark, data_dir))), MODEL_FEATURES)


def scaled_features(complete: DataFrame) -> DataFrame:
    """record_id, label and the 25 features divided by their deviation over ``complete``."""
    factors = scale_factors(complete, MODEL_FEATURES)
    return complete.select("record_id", LABEL, *scale_columns(complete, factors))


def patient_assembled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id, the 25 features of each complete row as an ordered array, and the label."""
    complete = complete_patients(encode(patient_records(spark, data_dir)))
    return complete.select("record_id", F.array(*[F.col(c).cast("double") for c in MODEL_FEATURES]).alias("features"), LABEL)


def _quarantine(coded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with a NULL or NaN model value, and per column the number of such rows."""
    missing = [F.col(c).isNull() | (F.isnan(F.col(c)) if dict(coded.dtypes)[c] in ("double", "float") else F.lit(False))
               for c in MODEL_FEATURES + [LABEL]]
    bad = F.lit(False)
    for m in missing:
        bad = bad | m
    rows = coded.filter(bad)
    counts = coded.agg(*[F.count_if(m).alias(c) for m, c in zip(missing, MODEL_FEATURES + [LABEL])]).unpivot(
        [], MODEL_FEATURES + [LABEL], "column_name", "n_rows")
    return rows, counts


def patient_quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per modelled column (25 features and the label), the rows whose value is NULL or NaN.

    A row is quarantined from the feature table when any of these counts includes it.
    """
    return _quarantine(encode(patient_records(spark, data_dir)))[1].select(
        "column_name", F.col("n_rows").cast("bigint"))


def patient_feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode, quarantine, scale and store the flat model table ``diabetes_scaled``.

    Steps: replace stage table ``diabetes`` with the coded records; write rows with a NULL or
    NaN model value to ``diabetes_quarantine`` and their per-column counts to
    ``diabetes_quarantine_counts``; scale the complete rows and replace ``diabetes_scaled``;
    return it as read back.
    """
    coded = stage_patient_table(spark, data_dir)
    bad_rows, bad_counts = _quarantine(coded)
    replace_table(bad_rows, "diabetes_quarantine")
    replace_table(bad_counts, "diabetes_quarantine_counts")
    return replace_table(scaled_features(complete_patients(coded)), "diabetes_scaled")


# Split, folds and models ----------------------------------------------------------------

def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled complete rows with split name, fold (training rows) and a feature vector."""
    table = scaled_features(complete_patients(encode(patient_records(spark, data_dir))))
    return _prepare(table)


def _prepare(table: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Split, fold and assemble the scaled rows, then checkpoint them in the shared folder.

    Tuning reads these rows once per fold and setting; the checkpoint cuts the lineage (scan,
    code join, scaling, repartition) so it is neither recomputed nor lost with an executor.
    """
    ensure_checkpoint_dir(table.sparkSession)
    split = hash_split(table, ["record_id"], train_fraction, SEED)
    folded = hash_folds(split, ["record_id"], NUM_FOLDS, SEED)
    assembled = VectorAssembler(inputCols=SCALED_FEATURES, outputCol="features").transform(folded)
    rows = spread(assembled.select("record_id", LABEL, "split_name", "fold", "features"), "record_id")
    return rows.checkpoint(eager=True)


def patient_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id and 'train' or 'validation' for every complete row (seed 42, about 80/20)."""
    table = complete_patients(encode(patient_records(spark, data_dir))).select("record_id")
    return hash_split(table, ["record_id"], 0.8, SEED).select("record_id", "split_name")


def patient_cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id and fold (0 to 4) for every training row of the split."""
    table = complete_patients(encode(patient_records(spark, data_dir))).select("record_id")
    train = hash_split(table, ["record_id"], 0.8, SEED).filter(F.col("split_name") == "train")
    return hash_folds(train, ["record_id"], NUM_FOLDS, SEED).select("record_id", "fold")


def patient_logistic_fit(spark: SparkSession, data_dir: str, reg_param: float = 0.01) -> DataFrame:
    """L2 logistic regression of the label on the 25 scaled features over all complete rows."""
    rows = model_rows(spark, data_dir)
    if rows.isEmpty():
        return spark.createDataFrame([], "term string, coefficient double")
    model = logistic("features", LABEL, reg_param, max_iter=500, tol=1e-10).fit(rows)
    terms = [(f, float(c)) for f, c in zip(MODEL_FEATURES, model.coefficients.toArray())]
    terms.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(terms, "term string, coefficient double")


class _TunedForest:
    """Cross-validation results of random forests on the shared split; all folds are fitted together."""

    def __init__(self, rows: DataFrame):
        train = rows.filter(F.col("split_name") == "train")
        self.validation = rows.filter(F.col("split_name") == "validation")
        self.grid = [(trees, depth) for trees in FOREST_TREES for depth in FOREST_DEPTHS]
        (*held_out, whole), blocks = fit_forests(train, "features", LABEL, "fold", "record_id", [*range(NUM_FOLDS), None],
                                                 max(FOREST_TREES), max(FOREST_DEPTHS), SEED)
        self.mean_aucs = held_out_aucs(blocks, held_out, self.grid).mean(axis=1).tolist()
        # The first of the best settings.
        self.best = whole.top(*self.grid[self.mean_aucs.index(max(self.mean_aucs))])

    def settings(self) -> list[tuple]:
        return [(i, {"numTrees": trees, "maxDepth": depth}, auc)
                for i, ((trees, depth), auc) in enumerate(zip(self.grid, self.mean_aucs), start=1)]

    def validation_scores(self) -> DataFrame:
        return self.validation.select("record_id", LABEL, self.best.probability("features").alias("probability_1")) \
            .withColumn("prediction", (F.col("probability_1") > 0.5).cast("double"))


class _TunedLogistic:
    """Cross-validation results of logistic regression; all folds and penalties are fitted together."""

    def __init__(self, rows: DataFrame):
        self.train = rows.filter(F.col("split_name") == "train")
        self.validation = rows.filter(F.col("split_name") == "validation")
        blocks = pack_rows(self.train, "features", LABEL, "fold")
        held_out = [(reg_param, fold) for reg_param in LOGISTIC_REG_PARAMS for fold in range(NUM_FOLDS)]
        models = fit_logistic_models(blocks, held_out + [(reg_param, None) for reg_param in LOGISTIC_REG_PARAMS])
        aucs = held_out_auc(blocks, models[:len(held_out)])
        self.mean_aucs = [sum(aucs[i:i + NUM_FOLDS]) / NUM_FOLDS for i in range(0, len(aucs), NUM_FOLDS)]
        # The first of the best settings.
        self.best = models[len(held_out) + self.mean_aucs.index(max(self.mean_aucs))]

    def settings(self) -> list[tuple]:
        return [(i, {"regParam": reg_param}, auc)
                for i, (reg_param, auc) in enumerate(zip(LOGISTIC_REG_PARAMS, self.mean_aucs), start=1)]

    def _scores(self, rows: DataFrame) -> DataFrame:
        return rows.select("record_id", LABEL, self.best.probability("features").alias("probability_1")) \
            .withColumn("prediction", (F.col("probability_1") > 0.5).cast("double"))

    def validation_scores(self) -> DataFrame:
        return self._scores(self.validation)

    def training_scores(self) -> DataFrame:
        return self._scores(self.train)


def _tuned(spark: SparkSession, data_dir: str, family: str) -> _TunedForest | _TunedLogistic:
    return (_TunedLogistic if family == "logistic" else _TunedForest)(model_rows(spark, data_dir))


def patient_logistic_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 5-fold ROC AUC of logistic regression for regParam 0.01, 0.1 and 0.5."""
    t = _tuned(spark, data_dir, "logistic")
    rows = [(i, float(v["regParam"]), auc) for i, v, auc in t.settings()]
    return spark.createDataFrame(rows, "setting int, reg_param double, mean_auc double")


def patient_logistic_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows scored by the best logistic model refit on all training rows."""
    return _tuned(spark, data_dir, "logistic").validation_scores()


def patient_logistic_training_roc(spark: SparkSession, data_dir: str, num_bins: int = 100) -> DataFrame:
    """ROC curve of the best logistic model on its training rows, about 100 thresholds."""
    scores = _tuned(spark, data_dir, "logistic").training_scores()
    return roc_binned_curve(scores, "probability_1", LABEL, (), num_bins).select("point", "fpr", "tpr")


def patient_logistic_training_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of training rows and the ROC AUC of the best logistic model on them."""
    scores = _tuned(spark, data_dir, "logistic").training_scores()
    return auc_roc(scores, "probability_1", LABEL).select(
        (F.col("n_pos") + F.col("n_neg")).alias("n_rows"), F.col("auc_roc").alias("auc"))


def patient_logistic_calibrated_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability above which calling a validation row diabetic gives the best weighted F1,
    next to the F1 at 0.5."""
    return best_f1_threshold(_tuned(spark, data_dir, "logistic").validation_scores(), "probability_1", LABEL)


def patient_missing_diagnosis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tuned logistic model on labelled profiles and score every profile without a label.

    The penalty is tuned by five folds over all complete labelled rows and the model refit on all
    of them. Category codes (``diagnosis_category_codes``), the mean AUC of each penalty
    (``diagnosis_cv_results``) and the model as weights of unscaled features
    (``diagnosis_model``) are stored, and scoring reads only those. Returns one row for each
    unlabelled ``record_id``; its probability and prediction are NULL if a feature is missing.
    Without labelled rows there is no model and all of them are NULL.
    """
    raw = patient_records(spark, data_dir)
    codes = replace_table(category_codes(raw, CATEGORICAL), "diagnosis_category_codes")
    coded = apply_codes(raw, codes, CATEGORICAL)
    complete = complete_patients(coded)
    factors = scale_factors(complete, MODEL_FEATURES)
    rows = _prepare(complete.select("record_id", LABEL, *scale_columns(complete, factors)), train_fraction=1.0)
    weights = []
    if not rows.isEmpty():
        tuned = _TunedLogistic(rows)
        results = [(float(v["regParam"]), auc) for _, v, auc in tuned.settings()]
        replace_table(spark.createDataFrame(results, "reg_param double, mean_auc double"), "diagnosis_cv_results")
        weights = [(f, float(w) * factors[f][1]) for f, w in zip(MODEL_FEATURES, tuned.best.coefficients)]
        weights += [("intercept", tuned.best.intercept), ("reg_param", tuned.best.reg_param)]
    stored = replace_table(spark.createDataFrame(weights, "term string, value double"), "diagnosis_model")
    return score_diagnosis(coded.where(F.col(LABEL).isNull()), stored)


def score_diagnosis(coded: DataFrame, model: DataFrame) -> DataFrame:
    """record_id, reg_param, probability_1 and prediction by a stored model (``term``, ``value``)."""
    terms = {r.term: r.value for r in model.collect()}  # 27 rows
    total = F.lit(terms.get("intercept")).cast("double")
    for feature in MODEL_FEATURES:
        value = F.col(feature).cast("double")
        total = total + F.nanvl(value, F.lit(None).cast("double")) * F.lit(terms.get(feature)).cast("double")
    return (coded.select("record_id", F.lit(terms.get("reg_param")).cast("double").alias("reg_param"),
                         (1 / (1 + F.exp(-total))).alias("probability_1"))
            .dropDuplicates(["record_id"])
            .withColumn("prediction", (F.col("probability_1") > 0.5).cast("double")))


def patient_forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 features by their share of the impurity that the tuned forest's splits remove."""
    shares = _tuned(spark, data_dir, "forest").best.importances()
    ranked = sorted(zip(MODEL_FEATURES, map(float, shares)), key=lambda pair: -pair[1])
    return spark.createDataFrame([(rank, *pair) for rank, pair in enumerate(ranked, start=1)],
                                 "rank int, column_name string, importance double")


def patient_forest_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 5-fold ROC AUC of random forests of 50 or 100 trees and depth 5 or 10."""
    t = _tuned(spark, data_dir, "forest")
    rows = [(i, int(v["numTrees"]), int(v["maxDepth"]), auc) for i, v, auc in t.settings()]
    return spark.createDataFrame(rows, "setting int, num_trees int, max_depth int, mean_auc double")


def patient_forest_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows scored by the best forest refit on all training rows."""
    return _tuned(spark, data_dir, "forest").validation_scores()


def patient_forest_validation_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row ROC points of the best forest on the validation rows."""
    scores = _tuned(spark, data_dir, "forest").validation_scores()
    return roc_per_row(scores, "probability_1", LABEL, "record_id").select(
        "position", "record_id", F.col("score").alias("probability_1"), "tpr", "fpr")


def patient_classification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and stage the feature table, tune both classifiers and evaluate them.

    Steps: build ``diabetes_scaled`` (see ``patient_feature_table_job``) and read it back; split
    80/20 and tune logistic regression and random forest by 5-fold ROC AUC; store the mean AUC
    of every setting (``classifier_cv_results``), both models' validation predictions
    (``validation_predictions``) and the best logistic model's training ROC curve
    (``logistic_training_roc``). Returns six validation metrics per model.
    """
    table = patient_feature_table_job(spark, data_dir)
    rows = _prepare(table)
    tuned = {"logistic_regression": _TunedLogistic(rows), "random_forest": _TunedForest(rows)}
    cv_rows = [(name, i, str(v), auc) for name, t in tuned.items() for i, v, auc in t.settings()]
    replace_table(spark.createDataFrame(cv_rows, "model string, setting int, params string, mean_auc double"),
                  "classifier_cv_results")
    preds = None
    for name, t in tuned.items():
        part = t.validation_scores().withColumn("model", F.lit(name))
        preds = part if preds is None else preds.unionByName(part)
    stored = replace_table(preds, "validation_predictions")
    roc = roc_binned_curve(tuned["logistic_regression"].training_scores(), "probability_1", LABEL, (), 100)
    replace_table(roc, "logistic_training_roc")
    return metrics_report(stored, "probability_1", LABEL, "prediction", ["model"])


def patient_profiling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw patient records before modelling and store each report as a table.

    Reports: null counts, duplicate groups and their count, category frequencies, 20-bin
    histograms with the kernel density's expected counts, the density curves, and the formatted
    summary statistics of the coded features. Returns (report, table, n_rows) for each stored
    report.
    """
    raw = patient_records(spark, data_dir)
    bounds = column_bounds(raw, DISTRIBUTION_COLUMNS)
    reports = {
        "null_counts": null_counts(raw, MODELLED_COLUMNS),
        "duplicate_groups": duplicate_groups(raw, MODELLED_COLUMNS),
        "duplicate_group_count": duplicate_summary(raw, MODELLED_COLUMNS),
        "value_counts": value_counts(raw, VALUE_COUNT_COLUMNS),
        "histogram_density_overlay": histogram_density_overlay(raw, DISTRIBUTION_COLUMNS, 20, bounds),
        "kernel_density": kernel_density(raw, DISTRIBUTION_COLUMNS, 200, bounds),
        "column_report": column_report(describe(encode(raw), MODEL_FEATURES, skip_nan=True)),
    }
    summary = []
    for name, report in reports.items():
        table = f"patient_profile_{name}"
        stored = replace_table(report, table)
        summary.append((name, table, stored.count()))
    return spark.createDataFrame(summary, "report string, table string, n_rows bigint")


# Reference SQL (DuckDB dialect, tables as views under their own names).

def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _num(c: str) -> str:
    return f"CAST({c} AS DOUBLE)"


def _finite(c: str) -> str:
    return f"CASE WHEN isfinite({_num(c)}) THEN {_num(c)} END"


NULL_COUNTS_SQL = _union([
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM patient_records"
    for c in MODELLED_COLUMNS])

_WHITE_SPACE = "' ' || " + " || ".join(
    f"chr({code})" for code in [*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
                               0x202F, 0x205F, 0x3000])

_UNIFIED_SQL = "SELECT * REPLACE (" + ", ".join(
    f"lower(trim({c}, {_WHITE_SPACE})) AS {c}" for c in SPELLED_COLUMNS) + ") FROM patient_records"

CLEAN_TABLE_SQL = f"""
SELECT * FROM ({_UNIFIED_SQL}) u
QUALIFY row_number() OVER (PARTITION BY {', '.join(MODELLED_COLUMNS)} ORDER BY record_id) = 1
"""

DUPLICATE_GROUPS_SQL = (f"SELECT {', '.join(MODELLED_COLUMNS)}, count(*) AS n_rows FROM patient_records "
                        f"GROUP BY {', '.join(MODELLED_COLUMNS)} HAVING count(*) > 1")

DUPLICATE_GROUP_COUNT_SQL = f"""
SELECT count(*) AS n_groups, CAST(coalesce(sum(n_rows - 1), 0) AS BIGINT) AS n_surplus_rows
FROM ({DUPLICATE_GROUPS_SQL}) g
"""

VALUE_COUNTS_SQL = "SELECT column_name, value, count(*) AS n_rows FROM (" + _union([
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM patient_records" for c in VALUE_COUNT_COLUMNS
]) + ") GROUP BY ALL"

CATEGORY_CODES_SQL = """
SELECT column_name, value, n_rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value) - 1 AS DOUBLE) AS code
FROM (SELECT column_name, value, count(*) AS n_rows FROM (
        SELECT 'gender' AS column_name, gender AS value FROM patient_records
        UNION ALL SELECT 'ethnicity', ethnicity FROM patient_records
        UNION ALL SELECT 'smoking_status', smoking_status FROM patient_records)
      WHERE value IS NOT NULL GROUP BY ALL)
"""

_CODED_SQL = f"""
WITH codes AS ({CATEGORY_CODES_SQL})
SELECT p.*, g.code AS gender_num, e.code AS ethnicity_num, s.code AS smoking_status_num
FROM patient_records p
LEFT JOIN codes g ON g.column_name = 'gender' AND g.value = p.gender
LEFT JOIN codes e ON e.column_name = 'ethnicity' AND e.value = p.ethnicity
LEFT JOIN codes s ON s.column_name = 'smoking_status' AND s.value = p.smoking_status
"""

ENCODED_CATEGORIES_SQL = f"SELECT record_id, gender_num, ethnicity_num, smoking_status_num FROM ({_CODED_SQL}) c"

STAGE_PATIENT_TABLE_SQL = _CODED_SQL

DESCRIBE_SQL = _union([
    f"SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, "
    f"max(v) AS max FROM (SELECT CASE WHEN NOT isnan({_num(c)}) THEN {_num(c)} END AS v FROM ({_CODED_SQL}) c) t"
    for c in MODEL_FEATURES])

_COMPLETE_SQL = f"(SELECT * FROM ({_CODED_SQL}) c WHERE " + " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan({_num(c)})" for c in MODEL_FEATURES + [LABEL]) + ")"

_FEATURES_PRESENT_SQL = f"(SELECT * FROM ({_CODED_SQL}) c WHERE " + " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan({_num(c)})" for c in MODEL_FEATURES) + ")"

SCALE_FACTORS_SQL = _union([
    f"SELECT '{c}' AS column_name, stddev_samp({_num(c)}) AS stddev, CASE WHEN stddev_samp({_num(c)}) > 0 "
    f"THEN 1.0 / stddev_samp({_num(c)}) ELSE 0.0 END AS scale FROM {_COMPLETE_SQL} t"
    for c in MODEL_FEATURES])

ASSEMBLED_FEATURES_SQL = (f"SELECT record_id, [{', '.join(_num(c) for c in MODEL_FEATURES)}] AS features, {LABEL} "
                          f"FROM {_COMPLETE_SQL} t")

FEATURE_TABLE_SQL = (
    f"WITH t AS {_COMPLETE_SQL}, s AS (SELECT "
    + ", ".join(f"stddev_samp({_num(c)}) AS s_{c}" for c in MODEL_FEATURES)
    + f" FROM t) SELECT record_id, {LABEL}, "
    + ", ".join(f"CASE WHEN s_{c} > 0 THEN {_num(c)} / s_{c} ELSE 0.0 END AS {c}_scaled" for c in MODEL_FEATURES)
    + " FROM t, s"
)

FEATURE_CORRELATION_SQL = _union([
    (f"SELECT '{a}' AS col_a, '{b}' AS col_b, 1.0::DOUBLE AS r FROM {_FEATURES_PRESENT_SQL} t HAVING count(*) > 0"
     if a == b else
     f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN var_samp({_num(a)}) > 0 AND var_samp({_num(b)}) > 0 THEN "
     f"greatest(-1.0, least(1.0, covar_samp({_num(a)}, {_num(b)}) / sqrt(var_samp({_num(a)}) * var_samp({_num(b)})))) END AS r "
     f"FROM {_FEATURES_PRESENT_SQL} t HAVING count(*) > 0")
    for a in MODEL_FEATURES for b in MODEL_FEATURES])

HISTOGRAMS_SQL = _union([f"""
SELECT '{c}' AS column_name, CAST(b.bin AS INTEGER) AS bin,
       CASE WHEN s.lo = s.hi THEN s.lo ELSE s.lo + (b.bin - 1) * ((s.hi - s.lo) / 20) END AS bin_lo,
       CASE WHEN s.lo = s.hi THEN s.lo ELSE s.lo + b.bin * ((s.hi - s.lo) / 20) END AS bin_hi,
       (SELECT count(*) FROM (SELECT {_finite(c)} AS x FROM patient_records) v WHERE v.x IS NOT NULL AND
          CASE WHEN s.lo = s.hi THEN 1 ELSE least(20, 1 + floor(20 * (v.x - s.lo) / (s.hi - s.lo))) END = b.bin) AS n_rows
FROM (SELECT min({_finite(c)}) AS lo, max({_finite(c)}) AS hi FROM patient_records) s,
     generate_series(1, 20) b(bin)
WHERE s.lo IS NOT NULL AND (s.lo < s.hi OR b.bin = 1)""" for c in DISTRIBUTION_COLUMNS])

KERNEL_DENSITY_SQL = _union([f"""
SELECT '{c}' AS column_name, CAST(g.k AS INTEGER) AS point, s.lo + (g.k * (s.hi - s.lo)) / 199 AS x,
       sum(exp(-0.5 * pow((s.lo + (g.k * (s.hi - s.lo)) / 199 - v.x) / s.h, 2))) / (s.n * s.h * sqrt(2 * pi())) AS density
FROM (SELECT count(x) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(x), -0.2) AS h
      FROM (SELECT {_finite(c)} AS x FROM patient_records)) s,
     generate_series(0, 199) g(k),
     (SELECT {_finite(c)} AS x FROM patient_records) v
WHERE v.x IS NOT NULL AND s.n >= 2 AND s.h > 0
GROUP BY g.k, s.lo, s.hi, s.n, s.h""" for c in DISTRIBUTION_COLUMNS])

QUARANTINE_COUNTS_SQL = _union([
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR isnan({_num(c)})) AS n_rows FROM ({_CODED_SQL}) c"
    for c in MODEL_FEATURES + [LABEL]])

def _overlay_sql(c: str) -> str:
    return f"""SELECT * FROM (
WITH v AS (SELECT {_finite(c)} AS x FROM patient_records),
s AS (SELECT count(x) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) AS sd, (max(x) - min(x)) / 20 AS w,
             stddev_samp(x) * pow(count(x), -0.2) AS h FROM v),
g AS (SELECT t.bin, s.lo + (t.bin - 0.5) * s.w AS gx FROM s, generate_series(1, 20) t(bin)),
d AS (SELECT g.bin, g.gx, sum(exp(-0.5 * pow((g.gx - v.x) / s.h, 2))) / (s.n * s.h * sqrt(2 * pi())) AS dens
      FROM g, v, s WHERE v.x IS NOT NULL GROUP BY g.bin, g.gx, s.n, s.h),
c AS (SELECT least(20, 1 + floor(20 * (v.x - s.lo) / (s.hi - s.lo))) AS bin, count(*) AS n_rows
      FROM v, s WHERE v.x IS NOT NULL GROUP BY 1)
SELECT '{c}' AS column_name, CAST(d.bin AS INTEGER) AS bin, d.gx AS x, coalesce(c.n_rows, 0) AS n_rows,
       d.dens * s.n * s.w AS expected_rows
FROM d CROSS JOIN s LEFT JOIN c ON c.bin = d.bin
WHERE s.n >= 2 AND s.sd > 0)"""


HISTOGRAM_DENSITY_OVERLAY_SQL = _union([_overlay_sql(c) for c in DISTRIBUTION_COLUMNS])

STREAM_STAGE_SQL = "SELECT * FROM patient_records"


def _hash_sql(salt: str, key: str) -> str:
    return f"CAST(concat('0x', substr(md5('{salt}:' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT)"


HOLDOUT_SPLIT_SQL = (
    f"SELECT record_id, CASE WHEN {_hash_sql('split:42', 'record_id')} < {int(0.8 * 2**32)} "
    f"THEN 'train' ELSE 'validation' END AS split_name FROM {_COMPLETE_SQL} t"
)

CV_FOLDS_SQL = (
    f"SELECT record_id, CAST({_hash_sql('fold:42', 'record_id')} % 5 AS INTEGER) AS fold "
    f"FROM ({HOLDOUT_SPLIT_SQL}) s WHERE split_name = 'train'"
)

COLUMN_REPORT_SQL = f"""
SELECT column_name, format('{{:,.2f}}', CAST(count AS DOUBLE)) AS count, format('{{:,.2f}}', mean) AS mean,
       format('{{:,.2f}}', stddev) AS stddev, format('{{:,.2f}}', min) AS min, format('{{:,.2f}}', max) AS max
FROM ({DESCRIBE_SQL}) d
"""

"""House-price jobs: stage raw sales, check their quality, profile them and fit price by
least squares on seven scaled features.

Raw sales arrive with prices and floor counts as text. Staging converts both with a guarded
parse (NULL instead of a failed job), keeps the eight model columns and replaces the stage
table ``houses``. Models are fitted on complete staged rows (all eight values present).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import parse_decimal, parse_float
from tessera.operators.dependencies import column_dependencies
from tessera.operators.features import hash_folds, hash_split, scale_columns, scale_factor_table, scale_factors
from tessera.operators.profile import complete_rows, correlation_matrix, describe, duplicate_groups, null_counts
from tessera.operators.regression import (
    cross_validate_linear,
    fit_linear,
    linear_pipeline,
    linear_terms,
    predict,
    regression_metrics,
)
from tessera.sources import (
    HOUSE_SALES_SCHEMA,
    csv_export,
    exact_csv_scan,
    new_version,
    read_table,
    replace_table,
)

# The seven model features, in model order, and the label.
HOUSE_FEATURES = ["bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors", "condition", "yr_built"]
HOUSE_LABEL = "price"
STAGED_COLUMNS = HOUSE_FEATURES + [HOUSE_LABEL]


def house_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw house sales under the declared 21-column schema."""
    return read_table(spark, data_dir, "house_sales", HOUSE_SALES_SCHEMA)


def stage_houses(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The eight model columns with floors as float and price as decimal(10,0).

    Text that is not a decimal number after trimming white space, or a price that does not
    fit ten digits after rounding half up, becomes NULL; no row is dropped. ``keep`` names raw
    columns carried along in front.
    """
    return raw.select(
        *keep,
        "bedrooms", "bathrooms", "sqft_living", "sqft_lot",
        parse_float("floors", "float").alias("floors"),
        "condition", "yr_built",
        parse_decimal("price", 10, 0).alias("price"),
    )


def complete_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows with all eight values present; repeated rows count each time."""
    return complete_rows(stage_houses(house_sales(spark, data_dir)), STAGED_COLUMNS, nan_is_missing=False)


def stage_house_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace stage table ``houses`` with the staged rows and return them as read back."""
    return replace_table(stage_houses(house_sales(spark, data_dir)), "houses")


def house_sales_csv_exchange_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export raw sales as CSV to the shared folder and return them as read back, unchanged.

    Each run writes a new version of ``house_sales_csv`` for partners who take CSV.
    """
    path = new_version(spark, "house_sales_csv")
    csv_export(house_sales(spark, data_dir), path)
    return exact_csv_scan(spark, path, HOUSE_SALES_SCHEMA)


def house_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose price or floors text is present but not a number, for quarantine.

    One row per failing (sale, column): id, date, column_name and the text exactly as stored.
    """
    raw = house_sales(spark, data_dir)
    checks = [("price", parse_decimal("price", 10, 0)), ("floors", parse_float("floors", "float"))]
    cells = F.array(*[
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("raw_value"),
            (F.col(name).isNotNull() & parsed.isNull()).alias("_failed"),
        )
        for name, parsed in checks
    ])
    return (
        raw.select("id", "date", F.inline(cells))
        .filter("_failed")
        .select("id", "date", "column_name", "raw_value")
    )


def house_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per raw column, largest count first."""
    return null_counts(house_sales(spark, data_dir))


def house_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical raw rows (all 21 columns) with their sizes."""
    raw = house_sales(spark, data_dir)
    return duplicate_groups(raw, raw.columns)


def house_id_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """House numbers found in more than one row, with row and distinct-row counts.

    n_rows > n_distinct_rows means repeated deliveries; n_distinct_rows > 1 means resales.
    Both aggregations combine partially before their shuffles, so a heavily repeated house
    number or row costs one row per task.
    """
    raw = house_sales(spark, data_dir)
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        distinct_rows.groupBy("id")
        .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
        .filter(F.col("n_rows") >= 2)
        .select("id", F.col("n_rows").cast("bigint"), F.col("n_distinct_rows").cast("bigint"))
    )


def house_column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, alone or in pairs, that determine another: they tell facts of a house from facts of a sale."""
    sales = house_sales(spark, data_dir)
    return column_dependencies(sales, sales.columns)


def house_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, stddev, min and max of the eight staged columns over every staged row."""
    return describe(stage_houses(house_sales(spark, data_dir)), STAGED_COLUMNS)


def house_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of the seven features over complete rows, one row per ordered pair."""
    return correlation_matrix(complete_houses(spark, data_dir), HOUSE_FEATURES, nan_is_missing=False)


def house_scale_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's sample deviation over complete rows and the factor applied to it."""
    return scale_factor_table(complete_houses(spark, data_dir), HOUSE_FEATURES)


def house_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows with each feature divided by its deviation (not centred), and price."""
    rows = complete_houses(spark, data_dir)
    factors = scale_factors(rows, HOUSE_FEATURES)
    return rows.select(*scale_columns(rows, factors), HOUSE_LABEL)


def _no_rows(df: DataFrame) -> bool:
    return df.isEmpty()


def house_price_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares coefficients of price on the scaled features, plus the intercept."""
    rows = complete_houses(spark, data_dir)
    if _no_rows(rows):
        return spark.createDataFrame([], "term string, coefficient double")
    return linear_terms(spark, fit_linear(rows, HOUSE_FEATURES, HOUSE_LABEL), HOUSE_FEATURES)


def house_price_fit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training n_rows, RMSE and R² of the least squares fit over all complete rows."""
    rows = complete_houses(spark, data_dir)
    if _no_rows(rows):
        return spark.createDataFrame([(0, None, None)], "n_rows bigint, rmse double, r2 double")
    model = fit_linear(rows, HOUSE_FEATURES, HOUSE_LABEL)
    return regression_metrics(predict(model, rows), HOUSE_LABEL)


def house_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete row with the fitted price of the model fitted on all complete rows."""
    rows = complete_houses(spark, data_dir)
    if _no_rows(rows):
        return rows.withColumn("prediction", F.lit(None).cast("double"))
    model = fit_linear(rows, HOUSE_FEATURES, HOUSE_LABEL)
    return predict(model, rows).select(*STAGED_COLUMNS, F.col("prediction").cast("double"))


def house_price_residuals_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the least squares price model is biased: residuals per build grade.

    The model is the seven-feature fit over all complete staged rows; each complete row keeps
    its raw build grade. Output per grade (NULL grade included): n_rows, mean_price,
    mean_residual (price - prediction) and rmse. mean_residual weighted by n_rows sums to 0.
    """
    rows = complete_rows(stage_houses(house_sales(spark, data_dir), keep=("grade",)), STAGED_COLUMNS,
                         nan_is_missing=False)
    if _no_rows(rows):
        return spark.createDataFrame([], "grade int, n_rows bigint, mean_price double, mean_residual double, rmse double")
    model = fit_linear(rows, HOUSE_FEATURES, HOUSE_LABEL)
    price = F.col(HOUSE_LABEL).cast("double")
    residual = price - F.col("prediction")
    return predict(model, rows).groupBy("grade").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(price).alias("mean_price"),
        F.avg(residual).alias("mean_residual"),
        F.sqrt(F.avg(residual * residual)).alias("rmse"),
    )


def _split_houses(rows: DataFrame, seed: int = 42) -> DataFrame:
    # The key is the staged row itself: identical rows always fall on the same side.
    return hash_split(rows, STAGED_COLUMNS, 0.8, seed, names=("train", "holdout"))


def house_price_holdout_evaluation(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Fit on about 80% of complete rows, then store RMSE and R² on training and holdout rows.

    The results replace table ``house_price_holdout_evaluation``; the rows read back are returned.
    """
    rows = _split_houses(complete_houses(spark, data_dir), seed)
    train = rows.filter(F.col("split_name") == "train")
    names = spark.createDataFrame([("train",), ("holdout",)], "split_name string")
    if _no_rows(train):
        metrics = names.select("split_name", F.lit(0).cast("bigint").alias("n_rows"),
                               F.lit(None).cast("double").alias("rmse"), F.lit(None).cast("double").alias("r2"))
    else:
        model = fit_linear(train, HOUSE_FEATURES, HOUSE_LABEL)
        scored = regression_metrics(predict(model, rows), HOUSE_LABEL, by=["split_name"])
        metrics = names.join(scored, "split_name", "left").select(
            "split_name", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "rmse", "r2")
    return replace_table(metrics, "house_price_holdout_evaluation")


def house_price_cv_evaluation(spark: SparkSession, data_dir: str, num_folds: int = 5, seed: int = 42) -> DataFrame:
    """Five-fold cross-validation of the least squares model: RMSE and R² on each held-out fold.

    Fold counts, means and co-moments come from one grouped aggregate; the results replace
    table ``house_price_cv_folds`` and are returned as read back.
    """
    rows = hash_folds(complete_houses(spark, data_dir), STAGED_COLUMNS, num_folds, seed)
    results = cross_validate_linear(rows, HOUSE_FEATURES, HOUSE_LABEL, "fold", num_folds)
    table = spark.createDataFrame(
        [(r["fold"], r["n_train"], r["n_test"], r["rmse"], r["r2"]) for r in results],
        "fold int, n_train bigint, n_test bigint, rmse double, r2 double",
    )
    return replace_table(table, "house_price_cv_folds")


def house_price_regressor_comparison(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Other regressors and settings against least squares on the same holdout split.

    Output (regressor, setting, split_name, n_rows, rmse, r2) for training and holdout rows of
    each candidate: least squares, ridge and lasso penalties, a decision tree, a random forest
    and gradient-boosted trees.
    """
    rows = _split_houses(complete_houses(spark, data_dir), seed).persist()
    train = rows.filter(F.col("split_name") == "train")
    if _no_rows(train):
        rows.unpersist()
        return spark.createDataFrame(
            [], "regressor string, setting string, split_name string, n_rows bigint, rmse double, r2 double")
    assembler = VectorAssembler(inputCols=HOUSE_FEATURES, outputCol="_features")
    candidates = [
        ("least_squares", "regParam=0", linear_pipeline(HOUSE_FEATURES, HOUSE_LABEL)),
        ("ridge", "regParam=0.1", linear_pipeline(HOUSE_FEATURES, HOUSE_LABEL, reg_param=0.1)),
        ("ridge", "regParam=1.0", linear_pipeline(HOUSE_FEATURES, HOUSE_LABEL, reg_param=1.0)),
        ("lasso", "regParam=100", linear_pipeline(HOUSE_FEATURES, HOUSE_LABEL, reg_param=100.0, elastic_net=1.0)),
        ("decision_tree", "maxDepth=8", Pipeline(stages=[assembler, DecisionTreeRegressor(
            featuresCol="_features", labelCol=HOUSE_LABEL, maxDepth=8, seed=seed)])),
        ("random_forest", "numTrees=50,maxDepth=8", Pipeline(stages=[assembler, RandomForestRegressor(
            featuresCol="_features", labelCol=HOUSE_LABEL, numTrees=50, maxDepth=8, seed=seed)])),
        ("gradient_boosted_trees", "maxIter=30,maxDepth=5", Pipeline(stages=[assembler, GBTRegressor(
            featuresCol="_features", labelCol=HOUSE_LABEL, maxIter=30, maxDepth=5, seed=seed)])),
    ]
    labelled = train.withColumn(HOUSE_LABEL, F.col(HOUSE_LABEL).cast("double"))
    reports = []
    for name, setting, pipeline in candidates:
        model = pipeline.fit(labelled)
        scored = model.transform(rows)
        reports.append(
            regression_metrics(scored, HOUSE_LABEL, by=["split_name"]).select(
                F.lit(name).alias("regressor"), F.lit(setting).alias("setting"), "split_name", "n_rows", "rmse", "r2")
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    result = replace_table(out, "house_price_regressor_comparison")
    rows.unpersist()
    return result


def house_price_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw sales, report on them and fit price by least squares on the scaled features.

    Steps: replace stage table ``houses`` and read it back; store summary statistics of the
    staged columns (``houses_describe``) and the feature correlation matrix
    (``houses_correlation``); scale and fit on all complete rows. Returns (term, value): the
    coefficients, 'intercept', 'rmse', 'r2' and 'n_rows'. Without complete rows only
    'n_rows' is returned.
    """
    staged = stage_house_table(spark, data_dir)
    replace_table(describe(staged, STAGED_COLUMNS), "houses_describe")
    rows = complete_rows(staged, STAGED_COLUMNS, nan_is_missing=False)
    replace_table(correlation_matrix(rows, HOUSE_FEATURES, nan_is_missing=False), "houses_correlation")
    if _no_rows(rows):
        return spark.createDataFrame([("n_rows", 0.0)], "term string, value double")
    model = fit_linear(rows, HOUSE_FEATURES, HOUSE_LABEL)
    terms = linear_terms(spark, model, HOUSE_FEATURES).withColumnRenamed("coefficient", "value")
    quality = regression_metrics(predict(model, rows), HOUSE_LABEL).select(
        F.inline(F.array(
            F.struct(F.lit("rmse").alias("term"), F.col("rmse").alias("value")),
            F.struct(F.lit("r2").alias("term"), F.col("r2").alias("value")),
            F.struct(F.lit("n_rows").alias("term"), F.col("n_rows").cast("double").alias("value")),
        )))
    return terms.unionByName(quality)


# Reference SQL (DuckDB dialect, tables as views under their own names) for the results that
# plain SQL can state; tests compare the jobs above with them.

_TEXT = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_NUMBER = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _parsed_sql(c: str, target: str) -> str:
    text = _TEXT.format(c=c)
    return f"CASE WHEN regexp_full_match({text}, {_NUMBER}) THEN TRY_CAST({text} AS {target}) END"


_RAW_COLUMNS = [f.name for f in HOUSE_SALES_SCHEMA.fields]

STAGED_HOUSES_SQL = f"""
SELECT bedrooms, bathrooms, sqft_living, sqft_lot, {_parsed_sql('floors', 'FLOAT')} AS floors,
       condition, yr_built, {_parsed_sql('price', 'DECIMAL(10,0)')} AS price
FROM house_sales
"""

_COMPLETE_SQL = f"(SELECT * FROM ({STAGED_HOUSES_SQL}) s WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in STAGED_COLUMNS) + ")"

HOUSE_SALES_SQL = "SELECT * FROM house_sales"

CAST_FAILURES_SQL = f"""
SELECT id, date, 'price' AS column_name, price AS raw_value FROM house_sales
WHERE price IS NOT NULL AND ({_parsed_sql('price', 'DECIMAL(10,0)')}) IS NULL
UNION ALL
SELECT id, date, 'floors', floors FROM house_sales
WHERE floors IS NOT NULL AND ({_parsed_sql('floors', 'FLOAT')}) IS NULL
"""

HOUSE_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM house_sales"
    for c in _RAW_COLUMNS
)

HOUSE_DUPLICATE_ROWS_SQL = (
    f"SELECT {', '.join(_RAW_COLUMNS)}, count(*) AS n_rows FROM house_sales "
    f"GROUP BY {', '.join(_RAW_COLUMNS)} HAVING count(*) > 1"
)

HOUSE_ID_DUPLICATES_SQL = f"""
SELECT id, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows
FROM (SELECT {', '.join(_RAW_COLUMNS)}, count(*) AS copies FROM house_sales GROUP BY {', '.join(_RAW_COLUMNS)})
GROUP BY id HAVING sum(copies) >= 2
"""

HOUSE_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max "
    f"FROM ({STAGED_HOUSES_SQL}) s"
    for c in STAGED_COLUMNS
)

HOUSE_FEATURE_CORRELATION_SQL = "\nUNION ALL\n".join(
    (f"SELECT '{a}' AS col_a, '{b}' AS col_b, 1.0::DOUBLE AS r FROM {_COMPLETE_SQL} c HAVING count(*) > 0"
     if a == b else
     f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN var_samp({a}) > 0 AND var_samp({b}) > 0 "
     f"THEN greatest(-1.0, least(1.0, covar_samp({a}, {b}) / sqrt(var_samp({a}) * var_samp({b})))) END AS r "
     f"FROM {_COMPLETE_SQL} c HAVING count(*) > 0")
    for a in HOUSE_FEATURES for b in HOUSE_FEATURES
)

HOUSE_SCALE_FACTORS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, stddev_samp({c}) AS stddev, "
    f"CASE WHEN stddev_samp({c}) > 0 THEN 1.0 / stddev_samp({c}) ELSE 0.0 END AS scale FROM {_COMPLETE_SQL} c"
    for c in HOUSE_FEATURES
)

HOUSE_SCALED_FEATURES_SQL = (
    "WITH c AS " + _COMPLETE_SQL + ", s AS (SELECT "
    + ", ".join(f"stddev_samp({f}) AS s_{f}" for f in HOUSE_FEATURES)
    + " FROM c) SELECT "
    + ", ".join(f"CASE WHEN s_{f} > 0 THEN {f} / s_{f} ELSE 0.0 END AS {f}_scaled" for f in HOUSE_FEATURES)
    + ", price FROM c, s"
)

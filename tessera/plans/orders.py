"""Order-profile jobs: one row per order with category, numeric, regression and label columns,
and the models that ask how well ordered quantity predicts an order's revenue.

The profile joins orders to customers and to per-order line-item aggregates. Line items are
aggregated before the join (partial aggregation on every task, one row per order after the
shuffle), and the join strategy is left to the optimizer: adaptive execution broadcasts a side
only when its measured size is below the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.classification import logistic
from tessera.operators.evaluation import auc_roc
from tessera.operators.regression import simple_regression
from tessera.sources import read_table

HIGH_VALUE_REVENUE = 200000


def order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order with a matching customer and at least one line item.

    n_lines counts line items (repeats included); total_qty sums l_quantity; max_discount is
    the largest l_discount; revenue sums l_extendedprice after rounding each value half up to
    cents, exactly in decimal arithmetic; high_value is 1 above 200000 revenue, NULL when
    revenue is NULL.
    """
    orders = read_table(spark, data_dir, "orders").select(
        "o_orderkey", "o_custkey", "o_orderpriority", "o_orderstatus")
    customers = read_table(spark, data_dir, "customer").select("c_custkey", "c_mktsegment", "c_acctbal")
    lines = read_table(spark, data_dir, "lineitem").groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("l_quantity").alias("total_qty"),
        F.max("l_discount").alias("max_discount"),
        F.sum(F.col("l_extendedprice").cast("decimal(18,2)")).cast("double").alias("revenue"),
    )
    joined = orders.join(customers, orders.o_custkey == customers.c_custkey).join(
        lines, orders.o_orderkey == lines.l_orderkey)
    revenue = F.col("revenue")
    return joined.select(
        F.col("o_orderkey").alias("row_id"),
        F.col("c_mktsegment").alias("segment"),
        F.col("o_orderpriority").alias("priority"),
        F.col("o_orderstatus").alias("status"),
        F.col("c_acctbal").alias("acctbal"),
        F.col("n_lines").cast("bigint"),
        "total_qty",
        "max_discount",
        "revenue",
        F.when(revenue.isNull(), F.lit(None)).when(revenue > HIGH_VALUE_REVENUE, F.lit(1)).otherwise(F.lit(0))
        .cast("int").alias("high_value"),
    )


def order_profile_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order profile table."""
    return order_profile(spark, data_dir)


def order_revenue_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares fit of revenue on scaled total quantity, with RMSE and R².

    coefficient is the slope on the scaled quantity (the unscaled slope times the deviation).
    With one predictor the fit follows exactly from one aggregate of means, variances and the
    covariance, so the profile is scanned once. With fewer than two rows or a constant quantity
    only n_rows and the intercept are given.
    """
    rows = order_profile(spark, data_dir).filter(F.col("total_qty").isNotNull() & F.col("revenue").isNotNull())
    return simple_regression(rows, "total_qty", "revenue")


def order_high_value_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of total quantity as a score for high-value orders."""
    rows = order_profile(spark, data_dir).filter(F.col("total_qty").isNotNull() & F.col("high_value").isNotNull())
    return auc_roc(rows, "total_qty", "high_value")


def order_high_value_logistic_fit(spark: SparkSession, data_dir: str, reg_param: float = 0.01) -> DataFrame:
    """L2 logistic regression of high_value on unscaled total quantity: intercept and coefficient.

    The penalty (reg_param / 2) * (s * b1)² uses the sample deviation s of the quantity; the
    intercept is not penalised.
    """
    from pyspark.ml.feature import VectorAssembler

    rows = order_profile(spark, data_dir).filter(F.col("total_qty").isNotNull() & F.col("high_value").isNotNull())
    schema = "intercept double, coefficient double"
    if rows.isEmpty():
        return spark.createDataFrame([], schema)
    data = VectorAssembler(inputCols=["total_qty"], outputCol="_features").transform(rows)
    model = logistic("_features", "high_value", reg_param, max_iter=1000, tol=1e-12).fit(data)
    return spark.createDataFrame([(float(model.intercept), float(model.coefficients[0]))], schema)


# Reference SQL (DuckDB dialect, tables as views under their own names).

ORDER_PROFILE_SQL = """
SELECT o_orderkey AS row_id, c_mktsegment AS segment, o_orderpriority AS priority,
       o_orderstatus AS status, c_acctbal AS acctbal, n_lines, total_qty, max_discount, revenue,
       CAST(CASE WHEN revenue IS NULL THEN NULL WHEN revenue > 200000 THEN 1 ELSE 0 END AS INTEGER) AS high_value
FROM orders
JOIN customer ON c_custkey = o_custkey
JOIN (SELECT l_orderkey, COUNT(*) AS n_lines, SUM(l_quantity) AS total_qty,
             MAX(l_discount) AS max_discount,
             CAST(SUM(CAST(l_extendedprice AS DECIMAL(18,2))) AS DOUBLE) AS revenue
      FROM lineitem GROUP BY l_orderkey) li ON l_orderkey = o_orderkey
"""

ORDER_REVENUE_FIT_SQL = f"""
SELECT count(*) AS n_rows,
       regr_slope(revenue, total_qty) * stddev_samp(total_qty) AS coefficient,
       regr_intercept(revenue, total_qty) AS intercept,
       sqrt(var_pop(revenue) * (1 - regr_r2(revenue, total_qty))) AS rmse,
       regr_r2(revenue, total_qty) AS r2
FROM ({ORDER_PROFILE_SQL}) p WHERE total_qty IS NOT NULL AND revenue IS NOT NULL
"""

ORDER_HIGH_VALUE_AUC_SQL = f"""
WITH g AS (SELECT total_qty AS score, count(*) FILTER (WHERE high_value = 1) AS pos,
                  count(*) FILTER (WHERE high_value = 0) AS neg
           FROM ({ORDER_PROFILE_SQL}) p WHERE total_qty IS NOT NULL AND high_value IS NOT NULL GROUP BY total_qty),
t AS (SELECT *, sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp FROM g)
SELECT CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (tp - pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc_roc
FROM t
"""

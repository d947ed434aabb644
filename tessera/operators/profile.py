"""Profiling operators.

Each operator answers for many columns at once from one or two distributed passes: a wide
aggregate (partial aggregation on every executor, a single small row to the driver) and,
where needed, an unpivot followed by a grouped count. Only results bounded by the number of
columns, bins or grid points ever reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tessera.functions import finite_or_null, format_stat


def _values(c: str, skip_nan: bool) -> Column:
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x) if skip_nan else x


def complete_rows(df: DataFrame, cols: Sequence[str], nan_is_missing: bool = True) -> DataFrame:
    """Rows whose ``cols`` are all present (not NULL, and not NaN when ``nan_is_missing``)."""
    cond = F.lit(True)
    for c in cols:
        present = F.col(c).isNotNull()
        if nan_is_missing and isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
            present = present & ~F.isnan(F.col(c))
        cond = cond & present
    return df.filter(cond)


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """(column_name, null_count) for every column in one pass, largest count first.

    NaN, empty and blank text are values, not NULL.
    """
    cols = list(cols or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot([], cols, "column_name", "null_count")
    return long.orderBy(F.desc("null_count"), F.asc("column_name"))


def duplicate_groups(df: DataFrame, keys: Sequence[str], count_col: str = "n_rows") -> DataFrame:
    """Key combinations that occur in more than one row, with their row counts.

    NULL keys group together and NaN equals NaN. No row is removed. The grouped count is
    partially aggregated before the shuffle, so a heavily repeated key costs one row per task.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .filter(F.col(count_col) > 1)
    )


def duplicate_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: n_groups (duplicate groups, not rows) and n_surplus_rows (rows deduplication removes)."""
    groups = duplicate_groups(df, keys)
    return groups.agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.coalesce(F.sum(F.col("n_rows") - 1), F.lit(0)).cast("bigint").alias("n_surplus_rows"),
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency table (column_name, value, n_rows) for several columns from one grouped count.

    Values are compared as text exactly (case and white space matter); NULL is a category.
    Ordered by column, then most frequent first.
    """
    cols = list(cols)
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    long = as_text.unpivot([], cols, "column_name", "value")
    return (
        long.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy(F.asc("column_name"), F.desc("n_rows"), F.asc_nulls_first("value"))
    )


_DESCRIBE_SCHEMA = ["column_name", "count", "mean", "stddev", "min", "max"]


def describe(df: DataFrame, cols: Sequence[str], skip_nan: bool = False) -> DataFrame:
    """Non-NULL count, mean, sample standard deviation, min and max per column, as numbers.

    One aggregate pass for all columns. ``skip_nan`` treats NaN as missing. stddev is NULL
    below two values; mean, min and max are NULL without values. Vector columns are not
    summarised: pass scalar columns only.
    """
    cols = list(cols)
    aggs = []
    for i, c in enumerate(cols):
        x = _values(c, skip_nan)
        aggs += [
            F.count(x).alias(f"_n{i}"),
            F.avg(x).alias(f"_m{i}"),
            F.stddev_samp(x).alias(f"_s{i}"),
            F.min(x).alias(f"_lo{i}"),
            F.max(x).alias(f"_hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_n{i}").cast("bigint").alias("count"),
                F.col(f"_m{i}").cast("double").alias("mean"),
                F.col(f"_s{i}").cast("double").alias("stddev"),
                F.col(f"_lo{i}").cast("double").alias("min"),
                F.col(f"_hi{i}").cast("double").alias("max"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.inline(rows))


def column_report(summary: DataFrame, digits: int = 2) -> DataFrame:
    """Turn a ``describe`` result into text: thousands separators and ``digits`` decimals."""
    return summary.select(
        "column_name",
        *[format_stat(F.col(s), digits).alias(s) for s in _DESCRIBE_SCHEMA[1:]],
    )


def column_bounds(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple]:
    """(n, stddev, lo, hi) of the finite values of each column, from one aggregate row.

    Histogram, density and overlay accept this result so one pass serves all three.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = finite_or_null(c)
        aggs += [F.count(x).alias(f"_n{i}"), F.stddev_samp(x).alias(f"_s{i}"),
                 F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"_n{i}"], row[f"_s{i}"], row[f"_lo{i}"], row[f"_hi{i}"]) for i, c in enumerate(cols)}


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 20, bounds: dict | None = None) -> DataFrame:
    """Equal-width histogram of each column: (column_name, bin, bin_lo, bin_hi, n_rows).

    Two distributed passes for all columns: bounds, then one grouped count of bin numbers.
    Values that are NULL, NaN or infinite are skipped. A value x falls in bin
    ``min(bins, 1 + floor(bins * (x - lo) / (hi - lo)))`` so the last bin is closed; empty
    bins are emitted with 0. A constant column gives one bin; a column without usable values none.
    """
    cols = list(cols)
    spark = df.sparkSession
    bounds = bounds or column_bounds(df, cols)
    bin_exprs, grid = [], []
    for c in cols:
        n, _, lo, hi = bounds[c]
        if not n:
            continue
        x = finite_or_null(c)
        if lo == hi:
            bin_exprs.append(F.when(x.isNotNull(), F.lit(1)).alias(c))
            grid.append((c, 1, float(lo), float(lo)))
            continue
        width = (hi - lo) / bins
        # least() skips NULLs, so a missing value must stay NULL explicitly.
        b = F.least(F.lit(bins), (F.lit(1) + F.floor(F.lit(float(bins)) * (x - F.lit(lo)) / F.lit(hi - lo))).cast("int"))
        bin_exprs.append(F.when(x.isNotNull(), b).cast("int").alias(c))
        grid += [(c, k, lo + (k - 1) * width, lo + k * width) for k in range(1, bins + 1)]
    grid_schema = StructType([
        StructField("column_name", StringType()), StructField("bin", IntegerType()),
        StructField("bin_lo", DoubleType()), StructField("bin_hi", DoubleType()),
    ])
    grid_df = spark.createDataFrame(grid, grid_schema)
    if not bin_exprs:
        return grid_df.withColumn("n_rows", F.lit(0).cast("bigint"))
    names = [c for c in cols if bounds[c][0]]
    counts = (
        df.select(*bin_exprs)
        .unpivot([], names, "column_name", "bin")
        .filter(F.col("bin").isNotNull())
        .groupBy("column_name", "bin")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    # Both sides hold at most columns x bins rows.
    return (
        grid_df.join(F.broadcast(counts), ["column_name", "bin"], "left")
        .select("column_name", "bin", "bin_lo", "bin_hi",
                F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))
    )


def scott_bandwidth(n: int, stddev: float) -> float:
    """Scott's rule of thumb for a Gaussian kernel: h = s * n^(-1/5)."""
    return stddev * n ** (-0.2)


def _density_at(df: DataFrame, params: list[tuple[str, int, float, list[float]]]) -> DataFrame:
    """Gaussian kernel density of columns at given points: (column_name, point, x, density).

    ``params`` holds (column, n, bandwidth, points). Equal values are grouped first and
    weighted by their count, so the kernel is evaluated once per distinct value and point;
    each task then pre-sums its contributions per point before the small final shuffle.
    """
    spark = df.sparkSession
    names = [p[0] for p in params]
    pschema = StructType([
        StructField("column_name", StringType()), StructField("_n", LongType()),
        StructField("_h", DoubleType()), StructField("_grid", ArrayType(DoubleType())),
    ])
    pdf = spark.createDataFrame([(c, int(n), float(h), [float(v) for v in g]) for c, n, h, g in params], pschema)
    weighted = (
        df.select(*[finite_or_null(c).alias(c) for c in names])
        .unpivot([], names, "column_name", "_x")
        .filter(F.col("_x").isNotNull())
        .groupBy("column_name", "_x")
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    # The parameter table has one row per column: a proven small broadcast.
    contrib = weighted.join(F.broadcast(pdf), "column_name").select(
        "column_name",
        F.posexplode(
            F.transform(
                "_grid",
                lambda g: F.col("_w") * F.exp(F.lit(-0.5) * F.pow((g - F.col("_x")) / F.col("_h"), 2)),
            )
        ).alias("point", "_k"),
    )
    sums = contrib.groupBy("column_name", "point").agg(F.sum("_k").alias("_sum"))
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2.0 * math.pi))
    return sums.join(F.broadcast(pdf), "column_name").select(
        "column_name",
        F.col("point").cast("int").alias("point"),
        F.col("_grid")[F.col("point")].alias("x"),
        (F.col("_sum") / norm).alias("density"),
        F.col("_n").alias("_n"),
    )


def kernel_density(df: DataFrame, cols: Sequence[str], points: int = 200, bounds: dict | None = None) -> DataFrame:
    """Gaussian kernel density of each column at ``points`` evenly spaced points from min to max.

    Bandwidth by Scott's rule over the finite values. Output (column_name, point, x, density);
    columns with fewer than two values or zero deviation give no rows.
    """
    cols = list(cols)
    bounds = bounds or column_bounds(df, cols)
    params = []
    for c in cols:
        n, s, lo, hi = bounds[c]
        if not n or n < 2 or not s or s <= 0:
            continue
        grid = [lo + (k * (hi - lo)) / (points - 1) for k in range(points)]
        params.append((c, n, scott_bandwidth(n, s), grid))
    if not params:
        return df.sparkSession.createDataFrame([], "column_name string, point int, x double, density double")
    return _density_at(df, params).select("column_name", "point", "x", "density")


def histogram_density_overlay(df: DataFrame, cols: Sequence[str], bins: int = 20,
                              bounds: dict | None = None) -> DataFrame:
    """Observed histogram counts next to the counts a Gaussian kernel density expects per bin.

    expected_rows = density(bin centre) * n * bin width; columns with fewer than two values or
    zero deviation give no rows.
    """
    cols = list(cols)
    bounds = bounds or column_bounds(df, cols)
    params = []
    for c in cols:
        n, s, lo, hi = bounds[c]
        if not n or n < 2 or not s or s <= 0:
            continue
        w = (hi - lo) / bins
        params.append((c, n, scott_bandwidth(n, s), [lo + (b - 0.5) * w for b in range(1, bins + 1)]))
    if not params:
        return df.sparkSession.createDataFrame(
            [], "column_name string, bin int, x double, n_rows bigint, expected_rows double")
    used = [p[0] for p in params]
    widths = {c: (bounds[c][3] - bounds[c][2]) / bins for c in used}
    dens = _density_at(df, params)
    width_col = F.create_map(*[x for c in used for x in (F.lit(c), F.lit(widths[c]))])
    hist = histogram(df, used, bins, {c: bounds[c] for c in used}).select("column_name", "bin", "n_rows")
    expected = dens.select(
        "column_name",
        (F.col("point") + 1).alias("bin"),
        "x",
        (F.col("density") * F.col("_n") * width_col[F.col("column_name")]).alias("expected_rows"),
    )
    return expected.join(hist, ["column_name", "bin"]).select(
        "column_name", "bin", "x", "n_rows", "expected_rows")


def correlation_matrix(df: DataFrame, cols: Sequence[str], nan_is_missing: bool = True) -> DataFrame:
    """Pearson correlation of every ordered pair of columns over complete rows: (col_a, col_b, r).

    MLlib's ``Correlation.corr`` builds the small Gram matrix with one tree aggregation over
    the assembled rows, whatever the number of pairs; only the k x k matrix reaches the
    driver. r is 1 on the diagonal; off it r is NULL when either column is constant. No
    complete row, no output.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    cols = list(cols)
    spark = df.sparkSession
    schema = "col_a string, col_b string, r double"
    rows = complete_rows(df.select(*cols), cols, nan_is_missing).select(
        *[F.col(c).cast("double").alias(c) for c in cols])
    found = rows.limit(2).count()
    if found < 2:  # one row has no spread: every column is constant
        return spark.createDataFrame(
            [(a, b, 1.0 if a == b else None) for a in cols for b in cols] if found else [], schema)
    vectors = VectorAssembler(inputCols=cols, outputCol="_v").transform(rows).select("_v")
    matrix = Correlation.corr(vectors, "_v", "pearson").first()[0].toArray()
    out = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                out.append((a, b, 1.0))
                continue
            r = float(matrix[i, j])
            out.append((a, b, None if math.isnan(r) else max(-1.0, min(1.0, r))))
    return spark.createDataFrame(out, schema)

"""Feature preparation: category codes, scaling, keyed splits and folds.

Fitted state (category dictionaries, deviations) is computed by one distributed aggregate;
only results bounded by the number of columns reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.running import running_sums
from tessera.sources import replace_table


def category_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fit frequency-rank codes: (column_name, value, n_rows, code).

    Per column, distinct non-NULL values are ranked by row count descending, ties by value in
    code-point order; the first gets 0.0. Text matches exactly (case and white space matter).
    One grouped count for all columns; distinct values are then ranked by a distributed running
    count, so a column of free text is not ranked in one task.
    """
    cols = list(cols)
    long = (
        df.select(*[F.col(c).cast("string").alias(c) for c in cols])
        .unpivot([], cols, "column_name", "value")
        .filter(F.col("value").isNotNull())
    )
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = running_sums(counts, [F.desc("n_rows"), F.asc("value")],
                          {"position": F.lit(1).cast("bigint")}, ["column_name"])
    return ranked.select("column_name", "value", "n_rows", (F.col("position") - 1).cast("double").alias("code"))


def apply_codes(df: DataFrame, codes: DataFrame, cols: Sequence[str], suffix: str = "_num") -> DataFrame:
    """Add ``<col><suffix>``, the fitted code of each value (NULL for NULL or unseen values).

    The dictionary is stored first, so the optimizer knows its size and sends it to every task
    if it is small; a large one is joined with a shuffle.
    """
    table = replace_table(codes.select("column_name", "value", "code"), "category_codes")
    out = df
    for c in cols:
        lookup = table.filter(F.col("column_name") == c).select(
            F.col("value").alias(f"_key_{c}"), F.col("code").alias(f"{c}{suffix}"))
        out = out.join(lookup, out[c].cast("string") == lookup[f"_key_{c}"], "left").drop(f"_key_{c}")
    return out.select(*df.columns, *[f"{c}{suffix}" for c in cols])


def scale_factors(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float]]:
    """Sample standard deviation of each column and the factor applied to it (1/stddev, or 0
    when the deviation is 0 or undefined), from one aggregate row."""
    cols = list(cols)
    row = df.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(f"_s{i}") for i, c in enumerate(cols)]).first()
    out = {}
    for i, c in enumerate(cols):
        s = row[f"_s{i}"]
        out[c] = (s, (1.0 / s) if s else 0.0)
    return out


def scale_factor_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, stddev, scale) for each column: the not-centred scaling of a model."""
    factors = scale_factors(df, cols)
    return df.sparkSession.createDataFrame(
        [(c, factors[c][0], factors[c][1]) for c in cols], "column_name string, stddev double, scale double")


def scale_columns(df: DataFrame, factors: dict[str, tuple[float | None, float]], suffix: str = "_scaled") -> list[Column]:
    """``<col><suffix>`` = value / stddev (not centred), or 0 when the deviation is 0 or undefined."""
    exprs = []
    for c, (s, _) in factors.items():
        x = F.col(c).cast("double")
        exprs.append((x / F.lit(s) if s else F.lit(0.0) * x).alias(f"{c}{suffix}"))
    return exprs


def _key_text(keys: Sequence[str | Column]) -> Column:
    parts = [F.col(k) if isinstance(k, str) else k for k in keys]
    if len(parts) == 1:
        return parts[0].cast("string")
    return F.to_json(F.struct(*parts))


def hash_unit(keys: Sequence[str | Column], salt: str) -> Column:
    """A pseudo-random 32-bit integer fixed by the row's key and a salt.

    The first 32 bits of MD5('<salt>:<key>'). It does not depend on partitioning or row
    order, so a split or fold assignment is the same on every run and after a lost executor.
    """
    text = F.concat(F.lit(f"{salt}:"), _key_text(keys))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_split(df: DataFrame, keys: Sequence[str | Column], train_fraction: float = 0.8, seed: int = 42,
               name_col: str = "split_name", names: tuple[str, str] = ("train", "validation")) -> DataFrame:
    """Tag each row with one of two split names, about ``train_fraction`` in the first.

    Rows with equal keys land on the same side, so repeated copies never straddle the split.
    """
    u = hash_unit(keys, f"split:{seed}")
    bound = int(train_fraction * 2**32)
    return df.withColumn(name_col, F.when(u < F.lit(bound), F.lit(names[0])).otherwise(F.lit(names[1])))


def hash_folds(df: DataFrame, keys: Sequence[str | Column], k: int = 5, seed: int = 42, fold_col: str = "fold") -> DataFrame:
    """Assign each row to one of ``k`` unstratified folds (0 .. k-1) by a salted hash of its key."""
    return df.withColumn(fold_col, F.pmod(hash_unit(keys, f"fold:{seed}"), F.lit(k)).cast("int"))

"""Scalar column functions.

Everything here is a composition of built-in expressions, so it stays inside whole-stage
code generation and never ships rows to a Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, NumericType, StructType, UserDefinedType

# A plain decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Spark's own casts also accept forms such as '1.5d', 'NaN'
# or 'Infinity'; text is checked against this pattern before it is converted.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Strip leading and trailing white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def _guarded(c: Column | str, target: str) -> Column:
    text = trim_space(c)
    return F.when(text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast(target))


def parse_decimal(c: Column | str, precision: int = 10, scale: int = 0) -> Column:
    """Convert number text to ``decimal(precision, scale)``, rounding half up.

    White space around the number is ignored; text that is not a decimal number (an
    exponent is allowed) or a value that does not fit the precision gives NULL instead of
    failing the job, whatever the session's ANSI setting.
    """
    return _guarded(c, f"decimal({precision},{scale})")


def parse_float(c: Column | str, target: str = "float") -> Column:
    """Convert number text to a floating-point type; anything but a decimal number gives NULL."""
    return _guarded(c, target)


def parse_day(c: Column | str) -> Column:
    """The date of text written ``YYYYMMDDT000000`` or ``YYYY-MM-DD``; anything else gives NULL."""
    text = _col(c)
    dashed = F.regexp_replace(text, r"\A([0-9]{4})([0-9]{2})([0-9]{2})T000000\z", "$1-$2-$3")
    return F.when(dashed.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), dashed.try_cast("date"))


def finite_or_null(c: Column | str) -> Column:
    """The value as a double, or NULL when it is NULL, NaN or infinite."""
    x = _col(c).cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def vector_as_array(c: Column | str) -> Column:
    """Convert an ML vector column (dense or sparse) to ``array<double>``."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(_col(c))


def element_or_null(c: Column | str, index: int) -> Column:
    """Zero-based element ``index`` of an array, NULL when the array is NULL or too short."""
    arr = _col(c)
    return F.when(F.size(arr) > index, arr.getItem(index))


def class_probability(c: Column | str, dtype: DataType, index: int = 1) -> Column:
    """Probability of class ``index`` from a probability column of any stored shape.

    ``dtype`` is the column's type from the schema: an ML vector, an array of doubles or a
    plain number (taken as the probability itself). NULL input gives NULL.
    """
    col = _col(c)
    if isinstance(dtype, ArrayType):
        return element_or_null(col, index).cast("double")
    if isinstance(dtype, NumericType):
        return col.cast("double")
    return element_or_null(vector_as_array(col), index)


def format_stat(c: Column | str, digits: int = 2) -> Column:
    """Format a number with comma thousands separators and ``digits`` decimals.

    Text that is not a number passes through unchanged; NULL stays NULL.
    """
    col = _col(c)
    return F.coalesce(F.format_number(col.try_cast("double"), digits), col.cast("string"))


def safe_rate(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double, 0.0 when the denominator is 0 or NULL."""
    num, den = _col(numerator), _col(denominator)
    return F.when(F.coalesce(den, F.lit(0)) == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def expand_array(c: Column | str, names: Sequence[str], suffix: str = "") -> list[Column]:
    """One named column per zero-based element of an array (or ML vector) column.

    Returns the column expressions; select them in one projection rather than adding them one
    at a time.
    """
    col = _col(c)
    return [col.getItem(i).alias(f"{name}{suffix}") for i, name in enumerate(names)]


def scalar_columns(df: DataFrame) -> DataFrame:
    """Keep only the columns a relational table can store: drop arrays, maps, structs and vectors."""
    keep = [f.name for f in df.schema.fields
            if not isinstance(f.dataType, (ArrayType, MapType, StructType, UserDefinedType))]
    return df.select(*keep)

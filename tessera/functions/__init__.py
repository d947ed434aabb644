"""Column expressions. All of them compile to built-in Spark expressions (no Python UDF)."""

from tessera.functions.columns import (
    DECIMAL_TEXT_PATTERN,
    class_probability,
    element_or_null,
    expand_array,
    finite_or_null,
    format_stat,
    parse_day,
    parse_decimal,
    parse_float,
    safe_rate,
    scalar_columns,
    trim_space,
    vector_as_array,
)

__all__ = [
    "DECIMAL_TEXT_PATTERN",
    "class_probability",
    "element_or_null",
    "expand_array",
    "finite_or_null",
    "format_stat",
    "parse_day",
    "parse_decimal",
    "parse_float",
    "safe_rate",
    "scalar_columns",
    "trim_space",
    "vector_as_array",
]

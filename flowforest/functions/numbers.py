"""Spark SQL expression strings for parsing, validating and rounding numbers.

These expressions are applied to dozens of columns at a time. Building them as strings sends a whole
projection to the JVM in one call instead of one call per operator.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

WHOLE_NUMERAL = "[+-]?+[0-9]++"
DECIMAL_NUMERAL = "[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def all_of(conditions: Iterable[str]) -> str:
    """Combine ``conditions`` with AND, returning ``true`` if there are none."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def matches_numeral(value: str, pattern: str) -> str:
    """Check whether ``value`` fully matches the numeric ``pattern``, ignoring leading and trailing spaces."""
    return rf"{value} RLIKE r'\A *+{pattern} *+\z'"


def as_double(value: str, data_type: DataType) -> str:
    """Convert ``value`` to a double or null. Unlike a plain cast, this rejects strings like ``1d`` or ``NaN``."""
    if isinstance(data_type, StringType):
        return f"IF({matches_numeral(value, DECIMAL_NUMERAL)}, CAST({value} AS DOUBLE), NULL)"
    if isinstance(data_type, DoubleType):
        return value
    if isinstance(data_type, NumericType | BooleanType):
        return f"CAST({value} AS DOUBLE)"
    return "CAST(NULL AS DOUBLE)"


def is_present(value: str, data_type: DataType) -> str:
    """Check whether ``value`` is neither null nor NaN."""
    if isinstance(data_type, DoubleType | FloatType):
        return f"{value} IS NOT NULL AND NOT isnan({value})"
    return f"{value} IS NOT NULL"


def is_finite(value: str) -> str:
    """Check whether ``value`` is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"abs({value}) < double('Infinity')"


def is_number(value: str, data_type: DataType) -> str:
    """Check whether :func:`as_double` converts ``value`` to a non-null, non-NaN double."""
    if isinstance(data_type, StringType):
        return matches_numeral(value, DECIMAL_NUMERAL)
    return (
        is_present(value, data_type)
        if isinstance(data_type, NumericType | BooleanType)
        else "false"
    )


def is_finite_number(value: str, data_type: DataType) -> str:
    """Check whether :func:`as_double` converts ``value`` to a finite double."""
    if isinstance(data_type, DoubleType | FloatType | StringType):
        return is_finite(as_double(value, data_type))
    return is_number(value, data_type)

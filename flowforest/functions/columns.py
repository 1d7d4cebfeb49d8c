"""Small expressions over text, time, ratios and scores. None depends on a session setting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    expr,
    floor,
    get,
    lit,
    lower,
    nullif,
    shiftrightunsigned,
    timestamp_micros,
    timestamp_seconds,
    trim,
    trunc,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
)

from flowforest.schema import CLASSES, FEATURES

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def ratio(numerator: Column, denominator: Column) -> Column:
    """The quotient, or 0 if there is nothing to divide by."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def to_decimal(count: Column | str) -> Column:
    """A count as a decimal, so that products of counts neither overflow nor lose digits."""
    return (col(count) if isinstance(count, str) else count).cast("decimal(19, 0)")


def is_binary_label(column: str) -> Column:
    """Whether a label or prediction is 0 or 1."""
    return col(column).isin(*CLASSES)


def normalize_text(column: str) -> Column:
    """Text without outer spaces and in lower case; null if nothing is left."""
    return nullif(lower(trim(column)), lit(""))


def normalize_text_or_unknown(column: str) -> Column:
    """Like :func:`tidy`, with ``unknown`` for missing text."""
    return coalesce(normalize_text(column), lit("unknown"))


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """The number of whole periods of ``seconds`` between the epoch and ``timestamp``."""
    return floor(unix_seconds(timestamp) / seconds)


def add_seconds(timestamp: Column, seconds: int) -> Column:
    """``timestamp`` moved by elapsed time, whatever local clocks do in between."""
    return timestamp_micros(unix_micros(timestamp) + seconds * 1_000_000)


def utc_hour(timestamp: str) -> Column:
    """The beginning of the UTC hour."""
    return timestamp_seconds(time_bucket(timestamp, HOUR) * HOUR)


def utc_date(timestamp: str) -> Column:
    """The UTC calendar day."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_week(timestamp: str) -> Column:
    """The Monday of the UTC week."""
    return trunc(utc_date(timestamp), "week")


def stored_score() -> Column:
    """The attack probability of a stored prediction; null unless it exists and lies in [0, 1]."""
    score = get("probability", 1)
    return when(score.between(0, 1), score)


def feature_name(index: Column | str) -> Column:
    """The name of the feature at ``index``; null if there is none."""
    names = ", ".join(f"'{name}'" for name in FEATURES)
    return get(expr(f"array({names})"), index)


def uniform_draw(key: str, seed: int) -> Column:
    """A number in [0, 1) that looks random but depends only on ``key`` and ``seed``."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)

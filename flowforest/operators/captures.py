"""Validation and parsing of capture file lines.

Each line is stripped of a leading byte-order mark and a trailing carriage return, then split on every
comma, and each field is trimmed of spaces. A line is accepted if its field count matches the features
file and every non-empty field is valid for its type.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowforest.functions.numbers import (
    DECIMAL_NUMERAL,
    WHOLE_NUMERAL,
    is_finite,
    quoted,
    matches_numeral,
)
from flowforest.sources.catalog import Field

LINE_KEY = ("file_name", "line_no")

_MAX_EPOCH_SECONDS = 253_402_300_799
_SPLIT_FIELDS_SQL = r"""
    split(
        IF(startswith(line_text, '\uFEFF') OR endswith(line_text, '\r'),
           regexp_replace(line_text, r'\A\uFEFF|\r\z', ''),
           line_text),
        ',', -1)
"""

_SQL_TYPES = {
    "nominal": "string",
    "integer": "bigint",
    "binary": "bigint",
    "timestamp": "bigint",
    "float": "double",
}

# Values matching these patterns are always valid, because they are too short to overflow their type.
_FAST_PATH_PATTERNS = {
    "nominal": "[^,]*+",
    "integer": "[0-9]{0,18}+",
    "binary": "[0-9]{0,18}+",
    "timestamp": "[0-9]{0,11}+",
    "float": "[0-9]{0,99}+(?:[.][0-9]++)?+",
}


def accepted_sessions(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Filter to valid lines and parse them with :func:`parse_sessions`."""
    return parse_sessions(lines.filter(is_accepted(fields)), fields)


def rejected_lines(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Filter to invalid lines and annotate them using :func:`with_rejection_reasons`."""
    return with_rejection_reasons(lines.filter(~is_accepted(fields)), fields)


def parse_sessions(accepted_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse accepted lines into ``session_id``, ``file_name``, ``line_no`` and one typed column per field.

    The id is a hash of the file name and line number, so it is deterministic across loads.
    Empty nominal fields stay empty; other empty fields become null.
    """
    # Cast fields of the same type together to keep the generated code small.
    raw_exprs_by_type: dict[str, list[str]] = {}
    column_exprs = []
    for position, field in enumerate(fields):
        raw_exprs = raw_exprs_by_type.setdefault(_SQL_TYPES[field.type], [])
        value_expr = f"get({_SQL_TYPES[field.type]}s, {len(raw_exprs)})"
        raw_exprs.append(f"texts[{position}]")
        typed_expr = (
            f"timestamp_seconds({value_expr})"
            if field.type == "timestamp"
            else value_expr
        )
        column_exprs.append(f"{typed_expr} AS {quoted(field.column)}")
    typed_arrays_sql = ", ".join(
        f"transform(array({', '.join(raw_exprs)}), text -> {_cast_sql('trim(text)', sql_type)}) AS {sql_type}s"
        for sql_type, raw_exprs in raw_exprs_by_type.items()
    )
    # Cast inside a generator to block predicate pushdown, which would evaluate the casts again.
    return (
        accepted_df.selectExpr(*LINE_KEY, f"{_SPLIT_FIELDS_SQL} AS texts")
        .selectExpr(*LINE_KEY, f"inline(array(struct({typed_arrays_sql})))")
        .selectExpr(
            "xxhash64(file_name, line_no) AS session_id", *LINE_KEY, *column_exprs
        )
    )


def with_rejection_reasons(
    rejected_df: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Add the ``reason``, the ``field_count`` and the first ``bad_field`` to rejected lines."""
    field_names_sql = ", ".join(_sql_literal(field.column) for field in fields)
    return (
        rejected_df.selectExpr(*LINE_KEY, "line_text", f"{_SPLIT_FIELDS_SQL} AS texts")
        .selectExpr("*", f"{_rejection_reason_sql('texts', fields)} AS reason")
        .selectExpr(
            *LINE_KEY,
            "reason",
            "size(texts) AS field_count",
            f"IF(reason = 'bad_value', elt({_first_invalid_field_sql('texts', fields)}, {field_names_sql}), NULL) AS bad_field",
            "line_text",
        )
    )


def is_accepted(fields: Sequence[Field]) -> Column:
    """Build a predicate that validates ``line_text`` with a regex fast path, falling back to per-field checks."""
    line_pattern = ",".join(_FAST_PATH_PATTERNS[field.type] for field in fields)
    # Require a comma so that null and blank lines fall through to full validation.
    matches_fast_path = rf"contains(line_text, ',') IS TRUE AND line_text RLIKE r'\A{line_pattern}\r?\z'"
    return F.expr(
        f"{matches_fast_path} OR {_rejection_reason_sql(_SPLIT_FIELDS_SQL, fields)} IS NULL"
    )


def _rejection_reason_sql(values_expr: str, fields: Sequence[Field]) -> str:
    return f"""
        CASE WHEN line_text IS NULL OR size({values_expr}) = 1 AND trim({values_expr}[0]) = '' THEN 'blank'
             WHEN size({values_expr}) != {len(fields)} THEN 'field_count'
             WHEN {_first_invalid_field_sql(values_expr, fields)} > 0 THEN 'bad_value' END
    """


def _first_invalid_field_sql(values_expr: str, fields: Sequence[Field]) -> str:
    """Build SQL for the 1-based position of the first value that is invalid for its type, or 0 if all are valid."""
    field_types_sql = ", ".join(f"'{field.type}'" for field in fields)
    bigint_expr = (
        f"IF({matches_numeral('text', WHOLE_NUMERAL)}, try_cast(text AS BIGINT), NULL)"
    )
    is_valid = f"""
        CASE WHEN type = 'nominal' OR trim(text) = '' THEN true
             WHEN type = 'float' THEN {matches_numeral("text", DECIMAL_NUMERAL)} AND {is_finite("try_cast(text AS DOUBLE)")}
             WHEN type = 'timestamp' THEN {bigint_expr} >= 0 AND {bigint_expr} <= {_MAX_EPOCH_SECONDS}
             ELSE {bigint_expr} IS NOT NULL END
    """
    return f"int(array_position(zip_with({values_expr}, array({field_types_sql}), (text, type) -> ({is_valid}) IS TRUE), false))"


def _cast_sql(expr: str, sql_type: str) -> str:
    return (
        expr
        if sql_type == "string"
        else f"try_cast(IF({expr} = '', NULL, {expr}) AS {sql_type})"
    )


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

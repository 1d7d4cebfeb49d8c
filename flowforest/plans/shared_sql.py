"""Common table expressions shared by the DuckDB reference queries of several plans.

The queries favour clear correctness over performance, and share no logic with the operators.
"""

from flowforest.schema import FEATURES

FEATURE_COLUMNS = ", ".join(FEATURES)
FEATURE_NAMES = str(list(FEATURES))
DECIMAL_PATTERN = "' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'"
INTEGER_PATTERN = "'[+-]?[0-9]+'"
TEXT_FEATURES = ("proto", "state", "ct_ftp_cmd")
SCORE_EXPR = "CASE WHEN probability[2] BETWEEN 0 AND 1 THEN probability[2] END"

# Capture line fields in positional order, followed by the non-integer subsets.
_LINE_FIELDS = (
    *("srcip", "sport", "dstip", "dsport", *FEATURES[:9], "service", *FEATURES[9:23]),
    *("stime", "ltime", *FEATURES[23:], "attack_cat", "label"),
)
_NOMINAL_FIELDS = (
    "srcip",
    "sport",
    "dstip",
    "dsport",
    "proto",
    "state",
    "service",
    "attack_cat",
)
_FLOAT_FIELDS = (
    "dur",
    "sload",
    "dload",
    "sjit",
    "djit",
    "sintpkt",
    "dintpkt",
    "tcprtt",
    "synack",
    "ackdat",
)


def number(expr: str) -> str:
    """Return SQL that parses the string expression ``expr`` as a double, or null if it is not numeric."""
    return f"CASE WHEN regexp_full_match({expr}, {DECIMAL_PATTERN}) THEN TRY_CAST(trim({expr}, ' ') AS DOUBLE) END"


def round_half_up(expr: str, scale: int) -> str:
    """Return SQL that rounds a double half up, based on its shortest decimal representation."""
    rounded = f"round(TRY_CAST(({expr})::VARCHAR AS DECIMAL(38, 22)), {scale})::VARCHAR::DOUBLE"
    return f"CASE WHEN abs({expr}) < 1e15 THEN {rounded} ELSE {expr} END"


def utc_day(timestamp: str) -> str:
    """Return SQL that converts a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def _as_double(name: str) -> str:
    return f"{number(f'{name}::VARCHAR') if name in TEXT_FEATURES else f'{name}::DOUBLE'} AS {name}"


def _cast_field(position: int, name: str) -> str:
    expr = f"texts[{position}]"
    if name in ("proto", "state"):
        code_query = f"SELECT min(code)::VARCHAR FROM category_codes WHERE field_name = '{name}' AND category = lower({expr})"
        return f"coalesce(({code_query}), {expr}) AS {name}"
    if name in _NOMINAL_FIELDS:
        return f"{expr} AS {name}"
    if name in ("stime", "ltime"):
        return f"to_timestamp(TRY_CAST({expr} AS BIGINT)) AS {name}"
    return f"TRY_CAST({expr} AS {'DOUBLE' if name in _FLOAT_FIELDS else 'BIGINT'}) AS {name}"


FEATURES_AS_DOUBLES = ", ".join(map(_as_double, FEATURES))
FEATURES_ROUNDED = ", ".join(f"{round_half_up(name, 3)} AS {name}" for name in FEATURES)
# Check the features as one list. With per-column predicates, DuckDB's Parquet scan can fail to filter out a NaN.
FEATURES_ARE_FINITE = (
    f"list_bool_and(list_transform([{FEATURE_COLUMNS}], lambda x: isfinite(x) IS TRUE))"
)

SESSION_CTES = f"""
numeric_sessions AS (SELECT * REPLACE ({FEATURES_AS_DOUBLES}, label::DOUBLE AS label) FROM network_sessions),
complete AS (
    SELECT * FROM numeric_sessions
    WHERE COLUMNS(*) IS NOT NULL AND NOT list_bool_or(list_transform([{FEATURE_COLUMNS}], lambda x: isnan(x)))
),
deduplicated AS (
    SELECT min(session_id) AS session_id, * EXCLUDE (session_id), count(*) AS copies
    FROM (SELECT * REPLACE ({FEATURES_ROUNDED}) FROM complete)
    GROUP BY ALL
),
scorable AS (
    SELECT session_id AS id, label, [{FEATURE_COLUMNS}] AS features
    FROM (SELECT * REPLACE ({FEATURES_ROUNDED}) FROM numeric_sessions WHERE {FEATURES_ARE_FINITE})
),
feature_values AS (
    SELECT * FROM (
        SELECT session_id, label, stime, unnest({FEATURE_NAMES}) AS feature, unnest([{FEATURE_COLUMNS}]) AS value
        FROM numeric_sessions)
    WHERE isfinite(value)
)"""

VALIDATED_LINES_CTES = f"""
fields AS (
    SELECT row_number() OVER (ORDER BY field_no) AS place,
           replace(lower(field_name), ' ', '') AS name, lower(field_type) AS kind
    FROM feature_catalog
),
lines AS (
    SELECT DISTINCT file_name, line_no,
           list_transform(string_split(regexp_replace(line_text, '^\\x{{FEFF}}|\\r$', '', 'g'), ','),
                          lambda text: trim(text, ' ')) AS texts
    FROM capture_lines
),
misfits AS (
    SELECT file_name, line_no, arg_min(name, place) AS bad_field
    FROM (SELECT file_name, line_no, unnest(texts) AS text, generate_subscripts(texts, 1) AS place FROM lines)
    JOIN fields USING (place)
    WHERE text <> '' AND kind <> 'nominal' AND CASE kind
        WHEN 'float' THEN isfinite({number("text")})
        WHEN 'timestamp' THEN
            regexp_full_match(text, {INTEGER_PATTERN}) AND TRY_CAST(text AS BIGINT) BETWEEN 0 AND 253402300799
        ELSE regexp_full_match(text, {INTEGER_PATTERN}) AND TRY_CAST(text AS BIGINT) IS NOT NULL END IS NOT TRUE
    GROUP BY ALL
),
checked AS (
    SELECT *, CASE WHEN texts = [''] THEN 'blank'
                   WHEN len(texts) <> (SELECT count(*) FROM fields) THEN 'field_count'
                   WHEN bad_field IS NOT NULL THEN 'bad_value' END AS reason
    FROM lines LEFT JOIN misfits USING (file_name, line_no)
)"""

LOADED_LINES_CTES = f"""{VALIDATED_LINES_CTES},
loaded AS (
    SELECT file_name, line_no, {", ".join(_cast_field(*field) for field in enumerate(_LINE_FIELDS, start=1))}
    FROM checked WHERE reason IS NULL
)"""

# Traverses every tree for each row of the ``scorable`` CTE. The query must begin WITH RECURSIVE.
TREE_TRAVERSAL_CTES = """
cells AS MATERIALIZED (
    SELECT id, generate_subscripts(features, 1) - 1 AS feature_index, unnest(features) AS value FROM scorable
),
visits AS (
    SELECT id, unnest((SELECT list(DISTINCT tree_no) FROM forest_nodes)) AS tree_no, 1 AS node_no FROM scorable
    UNION ALL
    SELECT id, tree_no, 2 * node_no + (value > threshold)::INT
    FROM visits JOIN forest_nodes USING (tree_no, node_no) JOIN cells USING (id, feature_index)
),
reached AS (
    SELECT id, tree_no, node_no,
           weight0 / (weight0 + weight1) AS normal_share, weight1 / (weight0 + weight1) AS attack_share
    FROM visits JOIN forest_nodes USING (tree_no, node_no)
    WHERE feature_index = -1
)"""

CONFUSION_COUNT_EXPRS = """
count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 1 AND prediction = 0) AS fn,
count(*) FILTER (label = 0 AND prediction = 1) AS fp, count(*) FILTER (label = 0 AND prediction = 0) AS tn"""

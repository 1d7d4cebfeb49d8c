"""DuckDB reference queries for the preparation plans."""

from flowforest.plans.shared_sql import (
    FEATURE_COLUMNS,
    FEATURE_NAMES,
    FEATURES_ARE_FINITE,
    SESSION_CTES,
    TEXT_FEATURES,
    number,
)

NUMERIC_SESSIONS = f"WITH {SESSION_CTES} SELECT * FROM numeric_sessions"

CLEAN_SESSIONS = f"WITH {SESSION_CTES} SELECT * FROM complete"

DEDUPLICATED_SESSIONS = f"WITH {SESSION_CTES} SELECT * FROM deduplicated"

CLEANING_COUNTS = f"""
WITH {SESSION_CTES}
SELECT (SELECT count(*) FROM network_sessions) AS raw_rows,
       (SELECT count(*) FROM complete) AS complete_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (session_id) FROM complete)) AS distinct_rows,
       (SELECT count(*) FROM deduplicated) AS deduplicated_rows
"""

COLUMN_LOSS_REPORT = f"""
WITH texts AS (
    SELECT session_id, label = 1 AS is_attack, COLUMNS(* EXCLUDE (session_id))::VARCHAR FROM network_sessions
),
faults AS (
    SELECT session_id, is_attack, column_name,
           CASE WHEN text IS NULL THEN 'null'
                WHEN column_name IN {TEXT_FEATURES} THEN IF({number("text")} IS NULL, 'unparsable', NULL)
                WHEN column_name IN {FEATURE_NAMES} AND text IN ('nan', '-nan') THEN 'nan' END AS fault
    FROM texts UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (session_id, is_attack))))
)
SELECT column_name, count(*) FILTER (fault = 'null') AS null_rows, count(*) FILTER (fault = 'nan') AS nan_rows,
       count(*) FILTER (fault = 'unparsable') AS unparsable_rows,
       count(fault) FILTER (row_faults = 1) AS sole_cause_rows, count(fault) FILTER (is_attack) AS attack_rows
FROM (SELECT *, count(fault) OVER (PARTITION BY session_id) AS row_faults FROM faults)
GROUP BY column_name
"""

AUDIT_FEATURE_TWINS = f"""
WITH {SESSION_CTES},
counted AS (
    SELECT session_id, label, min(session_id) OVER twins AS group_id,
           count(*) FILTER (label = 0) OVER twins AS normal_rows, count(*) FILTER (label = 1) OVER twins AS attack_rows
    FROM (SELECT * FROM deduplicated WHERE {FEATURES_ARE_FINITE}) WHERE label IN (0, 1)
    WINDOW twins AS (PARTITION BY {FEATURE_COLUMNS})
)
SELECT * EXCLUDE (own, other),
       CASE WHEN other = 0 THEN 'unanimous' WHEN own > other THEN 'majority' WHEN own < other THEN 'minority'
            ELSE 'tied' END AS standing
FROM (SELECT *, IF(label = 0, normal_rows, attack_rows) AS own, normal_rows + attack_rows - own AS other FROM counted)
WHERE own + other > 1
"""

_CLASS_WEIGHT_EXPR = """
(SELECT count(*) FROM deduplicated WHERE label IN (0, 1)) / (2 * IF(label = 0,
    (SELECT count(*) FROM deduplicated WHERE label = 0), (SELECT count(*) FROM deduplicated WHERE label = 1)))"""

CLASS_WEIGHTS = f"""
WITH {SESSION_CTES}
SELECT label, count(*) AS row_count, count(*) / (SELECT count(*) FROM deduplicated) AS share, {_CLASS_WEIGHT_EXPR} AS weight
FROM deduplicated GROUP BY label
"""

PREPARE_TRAINING_TABLE = f"""
WITH {SESSION_CTES}
SELECT session_id, label, {_CLASS_WEIGHT_EXPR} AS weight, [{FEATURE_COLUMNS}] AS features FROM deduplicated
"""

"""DuckDB reference queries for the results of the streaming plans after all input has been processed."""

from flowforest.plans.shared_sql import (
    CONFUSION_COUNT_EXPRS,
    FEATURE_COLUMNS,
    FEATURES_ARE_FINITE,
    FEATURES_AS_DOUBLES,
    FEATURES_ROUNDED,
    LOADED_LINES_CTES,
    TREE_TRAVERSAL_CTES,
    SCORE_EXPR,
    SESSION_CTES,
    utc_day,
)

STREAM_CAPTURE_LOAD = f"""
WITH {LOADED_LINES_CTES}
SELECT file_name, count(*) - count(reason) AS accepted_lines, count(reason) AS rejected_lines,
       count(*) FILTER (label = 1) AS attack_lines, min(stime) AS first_stime, max(stime) AS last_stime
FROM checked LEFT JOIN loaded USING (file_name, line_no)
GROUP BY file_name
"""

STREAM_DETECT_ATTACKS = f"""
WITH RECURSIVE {LOADED_LINES_CTES},
numeric_lines AS (SELECT * REPLACE ({FEATURES_AS_DOUBLES}), line_no || ':' || file_name AS id FROM loaded),
scorable AS (
    SELECT id, [{FEATURE_COLUMNS}] AS features
    FROM (SELECT * REPLACE ({FEATURES_ROUNDED}) FROM numeric_lines WHERE {FEATURES_ARE_FINITE})
),
{TREE_TRAVERSAL_CTES}
SELECT file_name, line_no, srcip, dstip, stime, avg(attack_share) AS score
FROM reached JOIN numeric_lines USING (id)
GROUP BY ALL HAVING score > 0.5
"""

STREAM_DEDUPLICATE_SESSIONS = f"""
WITH {SESSION_CTES}
SELECT {utc_day("stime")} AS session_date, label, count(*) AS session_count FROM deduplicated GROUP BY ALL
"""

STREAM_HOURLY_CONFUSION = f"""
SELECT run_id, to_timestamp(floor(epoch(scored_at) / 3600) * 3600) AS hour_start, count(*) AS row_count,
       count(*) FILTER (prediction = 1) AS alert_count, {CONFUSION_COUNT_EXPRS}
FROM model_outputs GROUP BY ALL
"""

STREAM_LATEST_VERDICTS = f"""
SELECT session_id, output_id, run_id, scored_at, prediction, {SCORE_EXPR} AS score
FROM model_outputs WHERE session_id IS NOT NULL AND prediction IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY scored_at DESC, output_id DESC) = 1
"""

STREAM_ALERT_INCIDENTS = """
WITH alerts AS (
    SELECT run_id, srcip, dstip, scored_at,
           epoch_us(scored_at) - lag(epoch_us(scored_at)) OVER (PARTITION BY run_id, srcip ORDER BY scored_at) AS pause
    FROM model_outputs JOIN network_sessions USING (session_id)
    WHERE prediction = 1 AND srcip IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY run_id, srcip ORDER BY scored_at) AS incident
    FROM alerts
)
SELECT run_id, srcip, min(scored_at) AS first_alert, max(scored_at) AS last_alert, count(*) AS alert_count,
       count(DISTINCT dstip) AS target_count
FROM numbered GROUP BY run_id, srcip, incident
"""

STREAM_ALERT_REVIEWS = """
SELECT output_id, run_id, a.session_id, review_id, reviewed_at,
       CASE r.label WHEN 1 THEN 'confirmed' WHEN 0 THEN 'dismissed' ELSE 'unreviewed' END AS outcome
FROM model_outputs a LEFT JOIN label_reviews r
    ON r.session_id = a.session_id AND r.label IN (0, 1)
    AND epoch_us(reviewed_at) - epoch_us(scored_at) BETWEEN 0 AND 86400000000
WHERE prediction = 1
QUALIFY row_number() OVER (PARTITION BY output_id ORDER BY reviewed_at, review_id) = 1
"""

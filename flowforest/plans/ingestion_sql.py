"""DuckDB reference queries for the ingestion plans."""

from flowforest.plans.shared_sql import VALIDATED_LINES_CTES, number

REJECTED_CAPTURE_LINES = f"""
WITH {VALIDATED_LINES_CTES}
SELECT file_name, line_no, reason, len(texts)::INT AS field_count,
       CASE WHEN reason = 'bad_value' THEN bad_field END AS bad_field
FROM checked WHERE reason IS NOT NULL
"""

EXTEND_CATEGORY_CODES = f"""
WITH {VALIDATED_LINES_CTES},
seen AS (
    SELECT name AS field_name, lower(text) AS category, count(*) AS line_count
    FROM (SELECT unnest(texts) AS text, generate_subscripts(texts, 1) AS place FROM checked WHERE reason IS NULL)
    JOIN fields USING (place)
    WHERE name IN ('proto', 'state') AND text <> ''
    GROUP BY ALL
)
SELECT field_name, category,
       coalesce(listed, coalesce(max(listed) OVER (PARTITION BY field_name), -1)
                        + row_number() OVER (PARTITION BY field_name, listed IS NULL ORDER BY category))::INT AS code,
       listed IS NULL AS is_new, coalesce(line_count, 0) AS line_count
FROM seen FULL JOIN (SELECT field_name, category, code AS listed FROM category_codes) USING (field_name, category)
"""

_DOCUMENT_VALUES_CTES = """
readable AS MATERIALIZED (
    SELECT * FROM session_documents WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
),
entries AS (
    SELECT DISTINCT ON (document_id, entry.key) document_id, entry.key AS field_name, entry.value ->> '$' AS text,
           CASE WHEN entry.type IN ('BIGINT', 'UBIGINT')
                    THEN IF(TRY_CAST(entry.value::VARCHAR AS BIGINT) IS NULL, 'double', 'bigint')
                WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN entry.type <> 'NULL' THEN lower(entry.type) END AS kind
    FROM readable, json_each(body) AS entry
)"""

INFER_DOCUMENT_SCHEMA = f"""
WITH {_DOCUMENT_VALUES_CTES}
SELECT field_name, count(*) AS present_count, count(*) - count(kind) AS null_count,
       (SELECT count(*) FROM readable) - count(*) AS missing_count,
       coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS kinds,
       CASE WHEN count(DISTINCT kind) = 1 THEN kinds WHEN kinds = 'bigint,double' THEN 'double' ELSE 'string' END
           AS inferred_type
FROM entries GROUP BY field_name
"""

READ_SESSION_DOCUMENTS = f"""
WITH {_DOCUMENT_VALUES_CTES},
wanted AS (
    SELECT document_id, unnest((
        SELECT list(field_name) FROM feature_catalog
        WHERE field_name NOT IN ('srcip', 'sport', 'dstip', 'dsport', 'service', 'Stime', 'Ltime', 'attack_cat')
    )) AS field_name
    FROM readable
),
numbers AS (
    SELECT document_id, field_no, field_name,
           CASE WHEN kind = 'boolean' THEN (text = 'true')::DOUBLE
                WHEN kind IN ('bigint', 'double', 'string') THEN {number("text")} END AS value
    FROM wanted JOIN feature_catalog USING (field_name) LEFT JOIN entries USING (document_id, field_name)
),
parsed AS (
    SELECT document_id, IF(count(value) = count(*), 'complete', 'incomplete') AS status,
           max(value) FILTER (field_name = 'Label') AS label,
           list(value ORDER BY field_no) FILTER (field_name <> 'Label') AS features
    FROM numbers GROUP BY document_id
)
SELECT document_id, coalesce(status, 'unreadable') AS status, label, features
FROM session_documents LEFT JOIN parsed USING (document_id)
"""

APPLY_LABEL_REVIEWS = """
WITH winners AS (
    SELECT * FROM label_reviews WHERE label IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY reviewed_at DESC, review_id DESC) = 1
)
SELECT session_id, coalesce(w.label, s.label) AS label,
       IF(review_id IS NULL, s.attack_cat, w.attack_cat) AS attack_cat, review_id,
       coalesce(w.label, s.label) IS DISTINCT FROM s.label AS label_changed
FROM network_sessions s LEFT JOIN winners w USING (session_id)
"""

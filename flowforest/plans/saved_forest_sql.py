"""DuckDB reference queries for the saved forest plans."""

from flowforest.plans.shared_sql import (
    CONFUSION_COUNT_EXPRS,
    FEATURE_COLUMNS,
    FEATURE_NAMES,
    FEATURES_ARE_FINITE,
    TREE_TRAVERSAL_CTES,
    SESSION_CTES,
    round_half_up,
)

SCORE_SESSIONS = f"""
WITH RECURSIVE {SESSION_CTES}, {TREE_TRAVERSAL_CTES}
SELECT id AS session_id, sum(normal_share) AS normal_votes, sum(attack_share) AS attack_votes,
       avg(attack_share) AS attack_probability, (attack_votes > normal_votes)::DOUBLE AS prediction
FROM reached GROUP BY id
"""

_TOP_FEATURES_CTES = f"""
impure AS (SELECT *, 2 * weight0 * weight1 / (weight0 + weight1) AS impurity FROM forest_nodes),
gains AS (
    SELECT n.tree_no, n.feature_index, sum(n.impurity - l.impurity - r.impurity) AS gain
    FROM impure n
    JOIN impure l ON l.tree_no = n.tree_no AND l.node_no = 2 * n.node_no
    JOIN impure r ON r.tree_no = n.tree_no AND r.node_no = 2 * n.node_no + 1
    WHERE n.feature_index <> -1
    GROUP BY ALL
),
shares AS (
    SELECT feature_index, sum(gain / total) AS share
    FROM (SELECT *, sum(gain) OVER (PARTITION BY tree_no) AS total FROM gains)
    WHERE total > 0 GROUP BY ALL
),
top_features AS (
    SELECT feature_index, feature, coalesce(share / sum(share) OVER (), 0) AS importance,
           (row_number() OVER (ORDER BY coalesce(share, 0) DESC, feature_index))::INT AS feature_rank
    FROM (SELECT unnest({FEATURE_NAMES}) AS feature, unnest(range(40))::INT AS feature_index)
    LEFT JOIN shares USING (feature_index)
    QUALIFY feature_rank <= 20
)"""

SAVED_FOREST_TOP_FEATURES = f"""
WITH {_TOP_FEATURES_CTES}
SELECT feature_rank, feature_index, feature, {round_half_up("importance", 5)} AS importance FROM top_features
"""

SLICE_TOP_FEATURES = f"""
WITH {SESSION_CTES}, {_TOP_FEATURES_CTES}
SELECT session_id, label,
       list_select([{FEATURE_COLUMNS}], (SELECT list(feature_index + 1 ORDER BY feature_rank) FROM top_features))
           AS top_features
FROM (SELECT * FROM deduplicated WHERE {FEATURES_ARE_FINITE})
WHERE label IN (0, 1)
"""

FOREST_SIZE_CURVE = f"""
WITH RECURSIVE {SESSION_CTES}, {TREE_TRAVERSAL_CTES},
verdicts AS (
    SELECT label, (row_number() OVER so_far)::INT AS tree_count,
           (avg(attack_share) OVER so_far > 0.5)::INT AS prediction
    FROM reached JOIN scorable USING (id)
    WINDOW so_far AS (PARTITION BY id ORDER BY tree_no)
)
SELECT tree_count, {CONFUSION_COUNT_EXPRS} FROM verdicts GROUP BY tree_count
"""

REFRESH_FOREST_LEAVES = f"""
WITH RECURSIVE {SESSION_CTES}, {TREE_TRAVERSAL_CTES},
leaves AS (
    SELECT tree_no, node_no, count(*) FILTER (label = 0) AS normal_rows, count(*) FILTER (label = 1) AS attack_rows,
           weight1 / (weight0 + weight1) AS saved_share
    FROM forest_nodes LEFT JOIN reached USING (tree_no, node_no) LEFT JOIN scorable USING (id)
    WHERE feature_index = -1
    GROUP BY ALL
),
balanced AS (
    SELECT *, attack_rows / (SELECT greatest(count(*), 1) FROM scorable WHERE label = 1) AS a,
              normal_rows / (SELECT greatest(count(*), 1) FROM scorable WHERE label = 0) AS b
    FROM leaves
)
SELECT * EXCLUDE (a, b), IF(a + b = 0, saved_share, a / (a + b)) AS refreshed_share FROM balanced
"""

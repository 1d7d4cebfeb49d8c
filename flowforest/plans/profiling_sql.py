"""DuckDB reference queries for the profiling plans."""

from flowforest.plans.shared_sql import (
    FEATURE_COLUMNS,
    FEATURE_NAMES,
    FEATURES_ARE_FINITE,
    SESSION_CTES,
    utc_day,
)

FEATURE_STATISTICS = f"""
WITH {SESSION_CTES},
expected AS (SELECT feature, unnest([0, 1]) AS label FROM (SELECT unnest({FEATURE_NAMES}) AS feature))
SELECT feature, expected.label, count(value) AS value_count, count(*) FILTER (value = 0) AS zero_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS stddev_value
FROM expected LEFT JOIN feature_values USING (feature, label)
GROUP BY ALL
"""

FEATURE_CORRELATIONS = f"""
WITH {SESSION_CTES},
used AS (
    SELECT [{FEATURE_COLUMNS}, label] AS numbers
    FROM (SELECT * FROM numeric_sessions WHERE {FEATURES_ARE_FINITE})
    WHERE label IN (0, 1)
),
names AS (SELECT unnest({FEATURE_NAMES} || ['label']) AS name, unnest(range(1, 42)) AS place)
SELECT a.name AS column_a, b.name AS column_b, count(numbers) AS row_count,
       CASE WHEN min(numbers[a.place]) < max(numbers[a.place]) AND min(numbers[b.place]) < max(numbers[b.place])
            THEN corr(numbers[a.place], numbers[b.place]) END AS correlation
FROM names a JOIN names b ON a.place < b.place LEFT JOIN used ON true
GROUP BY ALL
"""

BEST_SINGLE_SPLITS = f"""
WITH {SESSION_CTES},
thresholds AS (
    SELECT feature, value AS threshold,
           count(*) FILTER (label = 0) OVER below AS normal_below, count(*) FILTER (label = 0) OVER whole AS normals,
           count(*) FILTER (label = 1) OVER below AS attack_below, count(*) FILTER (label = 1) OVER whole AS attacks
    FROM feature_values WHERE label IN (0, 1)
    WINDOW whole AS (PARTITION BY feature), below AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, threshold, abs(gap) / normals / attacks AS separation, IF(gap < 0, 'below', 'above') AS attack_side,
       normal_below, attack_below
FROM (SELECT *, normal_below::HUGEINT * attacks - attack_below::HUGEINT * normals AS gap FROM thresholds)
WHERE normals > 0 AND attacks > 0
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY abs(gap) DESC, threshold) = 1
"""

FEATURE_DRIFT = f"""
WITH {SESSION_CTES},
dated AS (
    SELECT *, session_date < (SELECT min({utc_day("stime")}) + 7 FROM network_sessions) AS in_baseline
    FROM (SELECT feature, value, {utc_day("stime")} AS session_date FROM feature_values WHERE stime IS NOT NULL)
),
edges AS (
    SELECT feature,
           list_distinct(list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10])) AS cuts
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM dated WHERE in_baseline GROUP BY feature)
),
binned AS (
    SELECT feature, session_date, in_baseline, len(list_filter(cuts, lambda cut: cut < value)) AS own_bin,
           unnest(range(len(cuts) + 1)) AS bin
    FROM dated JOIN edges USING (feature)
),
baseline AS (
    SELECT feature, bin, greatest(avg((bin = own_bin)::INT), 1e-4) AS b FROM binned WHERE in_baseline GROUP BY ALL
),
days AS (
    SELECT session_date, feature, bin, count(*) AS value_count, greatest(avg((bin = own_bin)::INT), 1e-4) AS a
    FROM binned WHERE NOT in_baseline GROUP BY ALL
)
SELECT session_date, feature, value_count, sum((a - b) * ln(a / b)) AS stability_index
FROM days JOIN baseline USING (feature, bin)
GROUP BY ALL
"""

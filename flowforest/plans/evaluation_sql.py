"""DuckDB reference queries for the evaluation plans."""

from flowforest.plans.shared_sql import (
    CONFUSION_COUNT_EXPRS,
    SCORE_EXPR,
    round_half_up,
    utc_day,
)

_OUTPUT_CTES = f"""
judged AS (SELECT * FROM model_outputs WHERE label IN (0, 1) AND prediction IN (0, 1)),
classes AS (
    SELECT run_id, class, count(*) FILTER (label = class) AS support, count(*) FILTER (prediction = class) AS predicted,
           count(*) FILTER (label = class AND prediction = class) AS correct
    FROM (SELECT *, unnest([0, 1]) AS class FROM judged)
    GROUP BY ALL
),
scores AS (SELECT run_id, label, {SCORE_EXPR} AS score FROM model_outputs WHERE label IN (0, 1) AND score IS NOT NULL)"""

EVALUATE_EXPORTED_PREDICTIONS = f"""
WITH {_OUTPUT_CTES}
SELECT run_id, sum(support)::BIGINT AS row_count, sum(correct) / row_count AS accuracy,
       sum(support * p) / row_count AS weighted_precision, sum(support * r) / row_count AS weighted_recall,
       sum(support * IF(p + r = 0, 0, 2 * p * r / (p + r))) / row_count AS f1
FROM (SELECT *, correct / greatest(predicted, 1) AS p, correct / greatest(support, 1) AS r FROM classes)
GROUP BY run_id
"""

CONFUSION_MATRIX = f"""
WITH {_OUTPUT_CTES}
SELECT run_id, class AS label, prediction, IF(prediction = class, correct, support - correct) AS row_count,
       row_count / greatest(support, 1) AS share_of_label
FROM (SELECT *, unnest([0, 1]) AS prediction FROM classes)
"""

PER_CLASS_METRICS = f"""
WITH {_OUTPUT_CTES}
SELECT run_id, class AS label, support, {round_half_up("p", 4)} AS class_precision, {round_half_up("r", 4)} AS class_recall,
       {round_half_up("2 * p * r / (p + r + 1e-10)", 4)} AS class_f1
FROM (SELECT *, correct / (predicted + 1e-10) AS p, correct / (support + 1e-10) AS r FROM classes)
"""

DAILY_MODEL_METRICS = f"""
WITH {_OUTPUT_CTES},
days AS (SELECT run_id, {utc_day("scored_at")} AS score_date, {CONFUSION_COUNT_EXPRS} FROM judged GROUP BY ALL)
SELECT run_id, score_date, tp + fn + fp + tn AS row_count,
       tp / nullif(tp + fn, 0) AS recall, fp / nullif(fp + tn, 0) AS false_alarm_rate,
       sum(tp) OVER week / nullif(sum(tp + fn) OVER week, 0) AS recall_7d,
       sum(fp) OVER week / nullif(sum(fp + tn) OVER week, 0) AS false_alarm_rate_7d
FROM days
WINDOW week AS (PARTITION BY run_id ORDER BY score_date RANGE INTERVAL 6 DAYS PRECEDING)
"""

COMPARE_RUNS = f"""
WITH {_OUTPUT_CTES},
latest AS (
    SELECT run_id, session_id, label = prediction AS is_right FROM judged
    QUALIFY row_number() OVER (PARTITION BY run_id, session_id ORDER BY scored_at DESC, output_id DESC) = 1
)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS shared_sessions,
       count(*) FILTER (a.is_right AND b.is_right) AS both_right,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
       count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
       count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
       (only_a_right - only_b_right) ** 2 / greatest(only_a_right + only_b_right, 1) AS mcnemar
FROM latest a JOIN latest b ON a.session_id = b.session_id AND a.run_id < b.run_id
GROUP BY run_a, run_b
"""

RANKING_QUALITY = f"""
WITH {_OUTPUT_CTES},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id ORDER BY score)
                  + (count(*) OVER (PARTITION BY run_id, score) - 1) / 2 AS mid_rank,
              avg(label) OVER (PARTITION BY run_id ORDER BY score DESC) AS precision_here
    FROM scores
)
SELECT run_id, count(*) FILTER (label = 1) AS attack_rows, count(*) FILTER (label = 0) AS normal_rows,
       (sum(mid_rank * label) - attack_rows * (attack_rows + 1) / 2) / nullif(attack_rows * normal_rows, 0) AS roc_auc,
       avg(precision_here) FILTER (label = 1) AS average_precision
FROM ranked GROUP BY run_id
"""

THRESHOLD_SWEEP = f"""
WITH {_OUTPUT_CTES},
verdicts AS (
    SELECT *, (score > threshold_percent / 100)::INT AS prediction
    FROM (SELECT *, unnest(range(101))::INT AS threshold_percent FROM scores)
)
SELECT run_id, threshold_percent, tp, fp, fn, tn, tp / greatest(tp + fp, 1) AS attack_precision,
       tp / greatest(tp + fn, 1) AS attack_recall, fp / greatest(fp + tn, 1) AS false_alarm_rate
FROM (SELECT run_id, threshold_percent, {CONFUSION_COUNT_EXPRS} FROM verdicts GROUP BY ALL)
"""

FALSE_ALARM_BUDGET_THRESHOLDS = f"""
WITH {_OUTPUT_CTES},
options AS (
    SELECT run_id, score,
           count(*) FILTER (label = 0) OVER whole AS normals, count(*) FILTER (label = 1) OVER whole AS attacks,
           count(*) FILTER (label = 0) OVER above AS false_alarms,
           count(*) FILTER (label = 1) OVER above AS detected_rows
    FROM scores
    WINDOW whole AS (PARTITION BY run_id),
           above AS (PARTITION BY run_id ORDER BY score DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
SELECT run_id, budget_per_mille, score AS threshold, false_alarms, detected_rows, detected_rows / attacks AS recall
FROM (SELECT *, unnest([1, 10, 50]) AS budget_per_mille FROM options)
WHERE normals > 0 AND attacks > 0 AND 1000 * false_alarms <= budget_per_mille * normals
QUALIFY row_number() OVER (PARTITION BY run_id, budget_per_mille ORDER BY score) = 1
"""

CALIBRATION_REPORT = f"""
WITH {_OUTPUT_CTES}
SELECT run_id, least(floor(10 * score), 9)::INT AS bin_no, count(*) AS row_count, avg(score) AS mean_score,
       avg(label) AS attack_rate, avg((score - label) ** 2) AS brier,
       avg(-ln(greatest(IF(label = 1, score, 1 - score), 1e-15))) AS log_loss
FROM scores GROUP BY ALL
"""

MISCLASSIFIED_SESSIONS = f"""
WITH {_OUTPUT_CTES}
SELECT output_id, run_id, session_id, IF(prediction = 1, 'false_positive', 'false_negative') AS outcome,
       {SCORE_EXPR} AS score, srcip, dstip, service, stime, attack_cat
FROM judged LEFT JOIN network_sessions USING (session_id)
WHERE judged.label <> prediction
"""

RECALL_BY_ATTACK_CATEGORY = f"""
WITH {_OUTPUT_CTES}
SELECT run_id, coalesce(nullif(lower(trim(attack_cat, ' ')), ''), 'unknown') AS category, count(*) AS attack_rows,
       count(*) FILTER (prediction = 1) AS detected_rows, avg(prediction) AS recall
FROM judged LEFT JOIN network_sessions USING (session_id)
WHERE judged.label = 1
GROUP BY ALL
"""

NOISIEST_SOURCES = f"""
WITH {_OUTPUT_CTES},
sources AS (
    SELECT run_id, srcip, count(*) AS normal_rows, count(*) FILTER (prediction = 1) AS false_alarms
    FROM judged JOIN network_sessions USING (session_id)
    WHERE judged.label = 0 AND srcip IS NOT NULL
    GROUP BY ALL
)
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY false_alarms DESC, srcip))::INT AS source_rank,
       srcip, normal_rows, false_alarms, false_alarms / normal_rows AS false_alarm_rate,
       false_alarms / sum(false_alarms) OVER (PARTITION BY run_id) AS share_of_alarms
FROM sources WHERE false_alarms > 0
QUALIFY source_rank <= 20
"""

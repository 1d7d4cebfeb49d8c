"""What the export plans return, stated for DuckDB."""

from flowforest.plans.shared_sql import FEATURE_NAMES, SESSION_CTES

PUBLISH_LATEST_RUN = """
SELECT output_id, run_id, prediction, label, features, probability, raw_prediction
FROM model_outputs
WHERE run_id = (SELECT run_id FROM model_runs ORDER BY trained_at DESC, run_id DESC LIMIT 1)
"""

# DuckDB prints the shortest digits too, but switches to an exponent at other magnitudes.
EXPORT_PREDICTIONS_CSV = """
WITH elements AS (
    SELECT output_id, field, generate_subscripts(numbers, 1) AS place, unnest(numbers) AS number
    FROM (SELECT output_id, unnest(['features', 'probability', 'raw_prediction']) AS field,
                 unnest([features, probability, raw_prediction]) AS numbers
          FROM model_outputs)
),
texts AS (
    SELECT *, trim(replace(split_part(abs(number)::VARCHAR, 'e', 1), '.', ''), '0') AS digits,
           CASE WHEN isnan(number) THEN 'NaN'
                WHEN isinf(number) THEN IF(number > 0, 'Infinity', '-Infinity')
                WHEN number = 0 OR abs(number) >= 0.001 AND abs(number) < 1e7 THEN number::VARCHAR
                ELSE IF(number < 0, '-', '') || digits[1] || '.' || IF(len(digits) > 1, digits[2:], '0') || 'E'
                     || round(log10(abs(number)) - log10((digits[1] || '.' || digits[2:])::DOUBLE))::INT END AS text
    FROM elements
)
SELECT output_id, run_id, prediction, label,
       string_agg(text, ',' ORDER BY place) FILTER (field = 'features') AS features_str,
       string_agg(text, ',' ORDER BY place) FILTER (field = 'probability') AS probability_str,
       string_agg(text, ',' ORDER BY place) FILTER (field = 'raw_prediction') AS raw_prediction_str
FROM model_outputs LEFT JOIN texts USING (output_id)
GROUP BY ALL
"""


def _is_valid_vector(array: str, length: int) -> str:
    return f"len({array}) = {length} AND len(list_filter({array}, lambda x: isfinite(x))) = {length}"


VALIDATE_MODEL_OUTPUTS = f"""
WITH checks AS (
    SELECT output_id, run_id,
           ({_is_valid_vector("features", 20)}) IS NOT TRUE AS bad_features,
           ({_is_valid_vector("probability", 2)} AND list_min(probability) >= 0 AND list_max(probability) <= 1
               AND abs(probability[1] + probability[2] - 1) <= 1e-6) IS NOT TRUE AS bad_probability,
           ({_is_valid_vector("raw_prediction", 2)}
               AND abs(raw_prediction[1] + raw_prediction[2] - 100) <= 1e-4) IS NOT TRUE AS bad_raw_prediction,
           (prediction IN (0, 1)) IS NOT TRUE AS bad_prediction,
           NOT bad_probability AND NOT bad_prediction AND prediction <> (probability[2] > probability[1])::INT
               AS contradiction,
           session_id IS NOT NULL AND output_id > min(output_id) OVER (PARTITION BY run_id, session_id) AS repeated
    FROM model_outputs
)
SELECT output_id, problem, run_id
FROM checks UNPIVOT (applies FOR problem IN (COLUMNS(* EXCLUDE (output_id, run_id))))
WHERE applies
"""

AUDIT_EXPORTED_FEATURES = f"""
WITH {SESSION_CTES},
slots AS (
    SELECT run_id, len(feature_indices) AS width, (generate_subscripts(feature_indices, 1) - 1)::INT AS slot,
           {FEATURE_NAMES}[unnest(feature_indices) + 1] AS feature
    FROM model_runs
),
differences AS (
    SELECT run_id, slot, abs(features[slot + 1] - value) AS difference
    FROM model_outputs JOIN slots USING (run_id) JOIN feature_values USING (session_id, feature)
    WHERE len(features) = width AND isfinite(features[slot + 1])
)
SELECT run_id, slot, feature, count(difference) AS compared_rows,
       count(*) FILTER (difference > 1e-3) AS mismatched_rows,
       max(difference) FILTER (difference > 1e-3) AS max_difference
FROM slots LEFT JOIN differences USING (run_id, slot)
GROUP BY ALL
"""

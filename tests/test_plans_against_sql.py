"""Check that each plan with a DuckDB reference query returns the same rows as that query on edge-case data."""

import pytest

from flowforest.plans import (
    evaluation,
    evaluation_sql,
    exports,
    exports_sql,
    ingestion,
    ingestion_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    saved_forest,
    saved_forest_sql,
    streams,
    streams_sql,
    traffic,
    traffic_sql,
)
from tests.compare import assert_matches_sql

REFERENCE_SQL = {
    ingestion.rejected_capture_lines: ingestion_sql.REJECTED_CAPTURE_LINES,
    ingestion.extend_category_codes: ingestion_sql.EXTEND_CATEGORY_CODES,
    ingestion.infer_document_schema: ingestion_sql.INFER_DOCUMENT_SCHEMA,
    ingestion.read_session_documents: ingestion_sql.READ_SESSION_DOCUMENTS,
    ingestion.apply_label_reviews: ingestion_sql.APPLY_LABEL_REVIEWS,
    preparation.numeric_sessions: preparation_sql.NUMERIC_SESSIONS,
    preparation.clean_sessions: preparation_sql.CLEAN_SESSIONS,
    preparation.deduplicated_sessions: preparation_sql.DEDUPLICATED_SESSIONS,
    preparation.cleaning_counts: preparation_sql.CLEANING_COUNTS,
    preparation.column_loss_report: preparation_sql.COLUMN_LOSS_REPORT,
    preparation.audit_feature_twins: preparation_sql.AUDIT_FEATURE_TWINS,
    preparation.class_weights: preparation_sql.CLASS_WEIGHTS,
    preparation.prepare_training_table: preparation_sql.PREPARE_TRAINING_TABLE,
    saved_forest.score_sessions: saved_forest_sql.SCORE_SESSIONS,
    saved_forest.saved_forest_top_features: saved_forest_sql.SAVED_FOREST_TOP_FEATURES,
    saved_forest.slice_top_features: saved_forest_sql.SLICE_TOP_FEATURES,
    saved_forest.forest_size_curve: saved_forest_sql.FOREST_SIZE_CURVE,
    saved_forest.refresh_forest_leaves: saved_forest_sql.REFRESH_FOREST_LEAVES,
    evaluation.evaluate_exported_predictions: evaluation_sql.EVALUATE_EXPORTED_PREDICTIONS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.per_class_metrics: evaluation_sql.PER_CLASS_METRICS,
    evaluation.daily_model_metrics: evaluation_sql.DAILY_MODEL_METRICS,
    evaluation.compare_runs: evaluation_sql.COMPARE_RUNS,
    evaluation.ranking_quality: evaluation_sql.RANKING_QUALITY,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.false_alarm_budget_thresholds: evaluation_sql.FALSE_ALARM_BUDGET_THRESHOLDS,
    evaluation.calibration_report: evaluation_sql.CALIBRATION_REPORT,
    evaluation.misclassified_sessions: evaluation_sql.MISCLASSIFIED_SESSIONS,
    evaluation.recall_by_attack_category: evaluation_sql.RECALL_BY_ATTACK_CATEGORY,
    evaluation.noisiest_sources: evaluation_sql.NOISIEST_SOURCES,
    exports.publish_latest_run: exports_sql.PUBLISH_LATEST_RUN,
    exports.export_predictions_csv: exports_sql.EXPORT_PREDICTIONS_CSV,
    exports.validate_model_outputs: exports_sql.VALIDATE_MODEL_OUTPUTS,
    exports.audit_exported_features: exports_sql.AUDIT_EXPORTED_FEATURES,
    profiling.feature_statistics: profiling_sql.FEATURE_STATISTICS,
    profiling.feature_correlations: profiling_sql.FEATURE_CORRELATIONS,
    profiling.best_single_splits: profiling_sql.BEST_SINGLE_SPLITS,
    profiling.feature_drift: profiling_sql.FEATURE_DRIFT,
    traffic.attack_share_by_service: traffic_sql.ATTACK_SHARE_BY_SERVICE,
    traffic.recent_connection_counters: traffic_sql.RECENT_CONNECTION_COUNTERS,
    traffic.source_fanout: traffic_sql.SOURCE_FANOUT,
    traffic.top_talkers: traffic_sql.TOP_TALKERS,
    traffic.attack_host_groups: traffic_sql.ATTACK_HOST_GROUPS,
    streams.stream_capture_load: streams_sql.STREAM_CAPTURE_LOAD,
    streams.stream_detect_attacks: streams_sql.STREAM_DETECT_ATTACKS,
    streams.stream_deduplicate_sessions: streams_sql.STREAM_DEDUPLICATE_SESSIONS,
    streams.stream_hourly_confusion: streams_sql.STREAM_HOURLY_CONFUSION,
    streams.stream_latest_verdicts: streams_sql.STREAM_LATEST_VERDICTS,
    streams.stream_alert_incidents: streams_sql.STREAM_ALERT_INCIDENTS,
    streams.stream_alert_reviews: streams_sql.STREAM_ALERT_REVIEWS,
}


@pytest.mark.parametrize("plan", REFERENCE_SQL)
def test_plan_matches_reference_sql(spark, awkward_dir, like_a_cluster, plan):
    assert_matches_sql(plan(spark, awkward_dir), REFERENCE_SQL[plan], awkward_dir)

"""Evaluation metrics and error analysis for the runs in the ``model_outputs`` table."""

from pyspark.sql import DataFrame, SparkSession

from flowforest.jobs.analysis import evaluate_predictions
from flowforest.operators import metrics, mistakes, scores
from flowforest.runtime import new_scratch_dir
from flowforest.sources.collections import Collection
from flowforest.sources.tables import read_table, get_table_path


def evaluate_exported_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis job and return each run's accuracy, weighted precision, weighted recall and F1."""
    source = Collection(get_table_path(data_dir, "model_outputs"))
    return evaluate_predictions(spark, source, new_scratch_dir(spark, "evaluation"))[
        "metrics"
    ]


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's predictions by true and predicted class."""
    return metrics.confusion_matrix(
        metrics.compute_confusion_counts(_read_outputs(spark, data_dir), ["run_id"])
    )


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-class precision, recall and F1, since accuracy masks minority-class errors."""
    confusion_counts = metrics.compute_confusion_counts(
        _read_outputs(spark, data_dir), ["run_id"]
    )
    return metrics.per_class_metrics(confusion_counts).drop("correct_rows")


def daily_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's recall and false positive rate per day and over a rolling 7-day window."""
    return metrics.daily_metrics(_read_outputs(spark, data_dir))


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each run's accuracy and attack-class metrics."""
    return metrics.bootstrap_intervals(_read_outputs(spark, data_dir))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of runs using McNemar's test on the sessions that both scored."""
    return metrics.compare_runs(_read_outputs(spark, data_dir))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ROC AUC and average precision."""
    return scores.compute_ranking_metrics(_read_outputs(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the points of each run's ROC and precision-recall curves."""
    return scores.threshold_sweep(_read_outputs(spark, data_dir))


def false_alarm_budget_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the thresholds with the highest recall within 1, 10 and 50 false positives per 1,000 normal sessions."""
    return scores.budget_thresholds(_read_outputs(spark, data_dir))


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's scores with the observed attack rate, which they overestimate due to class weighting."""
    return scores.calibration_report(_read_outputs(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monotonic mapping from scores to calibrated attack probabilities for each run."""
    return scores.calibrate(_read_outputs(spark, data_dir))


def misclassified_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every false positive and false negative with its hosts and service."""
    return mistakes.find_misclassified_sessions(
        _read_outputs(spark, data_dir), _read_sessions(spark, data_dir)
    )


def recall_by_attack_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's recall per attack category."""
    return mistakes.recall_by_category(
        _read_outputs(spark, data_dir), _read_sessions(spark, data_dir)
    )


def noisiest_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 source hosts with the most false positives in each run."""
    return mistakes.top_false_positive_sources(
        _read_outputs(spark, data_dir), _read_sessions(spark, data_dir)
    )


def _read_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_outputs")


def _read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "network_sessions")

"""Plans that publish, export and validate the predictions in the ``model_outputs`` table."""

from pyspark.sql import DataFrame, SparkSession

from flowforest.jobs import publishing
from flowforest.operators import exports
from flowforest.runtime import new_scratch_dir
from flowforest.sources.collections import Collection
from flowforest.sources.tables import read_table


def publish_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest run's predictions to a JSON collection and read them back."""
    return publishing.publish_latest_run(
        read_table(spark, data_dir, "model_outputs"),
        read_table(spark, data_dir, "model_runs"),
        Collection(new_scratch_dir(spark, "published-predictions"), "json"),
    )


def export_predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all predictions to CSV, with each array as one comma-separated field, and read them back."""
    outputs = read_table(spark, data_dir, "model_outputs").select(
        *publishing.OUTPUT_FIELDS
    )
    return publishing.export_csv(outputs, new_scratch_dir(spark, "predictions-csv"))


def validate_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report export format violations in the stored predictions."""
    return exports.format_problems(read_table(spark, data_dir, "model_outputs"))


def audit_exported_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feature values stored with each run's predictions against the source sessions."""
    return exports.audit_features(
        read_table(spark, data_dir, "model_outputs"),
        read_table(spark, data_dir, "model_runs"),
        read_table(spark, data_dir, "network_sessions"),
    )

"""End-to-end pipeline from capture files to a per-class report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from flowforest.functions.columns import is_binary_label
from flowforest.jobs.loading import load_captures
from flowforest.jobs.training import Outputs, TrainingOptions, train_selected_forest
from flowforest.sources.catalog import Field
from flowforest.sources.collections import get_file_collection, write_reports


def run_end_to_end(
    spark: SparkSession,
    capture_dir: str,
    fields: Sequence[Field],
    codes: DataFrame,
    output_dir: str,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Run the load, train, export and analysis stages in order, each reading the previous stage's output.

    Writes ``sessions``, ``quarantine`` and the outputs of the main training job to ``output_dir``.
    Returns the ``classes`` report, which has per-stage row counts and test metrics for each label.
    """
    target = get_file_collection(output_dir, "sessions")
    quarantine = get_file_collection(output_dir, "quarantine")
    sessions = load_captures(spark, capture_dir, fields, codes, target, quarantine)
    outputs = Outputs.under(output_dir)
    reports = train_selected_forest(sessions, outputs, options).reports

    loaded_counts = (
        sessions.filter(is_binary_label("label"))
        .groupBy("label")
        .agg(count("*").alias("loaded_rows"))
    )
    class_report = (
        reports["class_metrics"]
        .join(loaded_counts, "label")
        .join(reports["row_counts"], "label")
        .select(
            "label",
            "loaded_rows",
            col("deduplicated_rows").alias("prepared_rows"),
            "weight",
            col("support").alias("test_rows"),
            "correct_rows",
            "class_precision",
            "class_recall",
            "class_f1",
        )
    )
    return write_reports(outputs.report_folder, {"classes": class_report})["classes"]

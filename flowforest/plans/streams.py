"""Streaming jobs over the files in a data directory. By default, each processes all available data and stops."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flowforest.models.saved_forest import load_forest
from flowforest.runtime import new_scratch_dir
from flowforest.sources.tables import read_fields, read_table, stream_table
from flowforest.streaming.alerts import AlertIncidents, AlertReviews
from flowforest.streaming.captures import AttackDetection, CaptureLoad
from flowforest.streaming.monitoring import HourlyConfusion, LatestPredictions
from flowforest.streaming.sessions import DistinctSessions


@dataclass(frozen=True)
class Run:
    """Streaming job options. Set ``folder`` to resume from it, and the trigger interval ``every`` to keep running."""

    folder: str | None = None
    every: str | None = None

    def location(self, spark: SparkSession) -> str:
        """Return the configured job directory, or a new scratch directory if none is set."""
        return self.folder or new_scratch_dir(spark, "stream")


def stream_capture_load(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Ingest each incoming capture line exactly once and return load statistics per file."""
    codes_df = read_table(spark, data_dir, "category_codes")
    job = CaptureLoad(run.location(spark), read_fields(spark, data_dir), codes_df)
    job.run(stream_table(spark, data_dir, "capture_lines"), every=run.every)
    return job.tally(spark)


def stream_detect_attacks(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Score incoming capture lines with the saved forest and return the alerts, without duplicates."""
    codes_df = read_table(spark, data_dir, "category_codes")
    forest = load_forest(read_table(spark, data_dir, "forest_nodes"))
    job = AttackDetection(
        run.location(spark), read_fields(spark, data_dir), codes_df, forest
    )
    job.run(stream_table(spark, data_dir, "capture_lines"), every=run.every)
    return job.alerts.read(spark)


def stream_deduplicate_sessions(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Clean and deduplicate incoming sessions into a table and return its daily class counts."""
    job = DistinctSessions(run.location(spark))
    job.run(stream_table(spark, data_dir, "network_sessions"), every=run.every)
    return job.class_counts(spark)


def stream_hourly_confusion(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Incrementally aggregate incoming predictions into alert and confusion matrix counts per run and hour."""
    job = HourlyConfusion(run.location(spark))
    job.run(stream_table(spark, data_dir, "model_outputs"), every=run.every)
    return job.hours.read(spark)


def stream_latest_verdicts(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Upsert incoming predictions and return the latest prediction for each session."""
    job = LatestPredictions(run.location(spark))
    job.run(stream_table(spark, data_dir, "model_outputs"), every=run.every)
    return job.verdicts.read(spark)


def stream_alert_incidents(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Sessionize incoming alerts by source host, producing one incident per burst."""
    job = AlertIncidents(
        run.location(spark), read_table(spark, data_dir, "network_sessions")
    )
    job.run(stream_table(spark, data_dir, "model_outputs"), every=run.every)
    return job.incidents.read(spark)


def stream_alert_reviews(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Join each incoming alert to the analyst review that followed within a day, if any."""
    job = AlertReviews(run.location(spark))
    outputs = stream_table(spark, data_dir, "model_outputs")
    reviews = stream_table(spark, data_dir, "label_reviews")
    job.run(outputs, reviews, every=run.every)
    return job.outcomes.read(spark)

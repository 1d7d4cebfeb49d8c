"""Streaming jobs for capture files and capture lines (columns ``file_name``, ``line_no`` and ``line_text``)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from flowforest.jobs.loading import parsed_captures
from flowforest.models.inference import ALERT_THRESHOLD, score
from flowforest.models.saved_forest import SavedForest
from flowforest.operators.captures import LINE_KEY, accepted_sessions, rejected_lines
from flowforest.operators.categories import encode_categories
from flowforest.operators.cleaning import filter_scorable, filter_unscorable
from flowforest.runtime import checkpoint, run_actions_concurrently
from flowforest.schema import ATTACK, FEATURES
from flowforest.sources.batch_tables import AppendTable
from flowforest.sources.capture_watch import stream_capture_names
from flowforest.sources.catalog import Field
from flowforest.streaming.job import StreamingJob, deduplicate_stream


class CaptureFolderLoad(StreamingJob):
    """Ingest each file that arrives in ``watched_folder`` exactly once into ``sessions`` and ``quarantine``.

    Use :meth:`arrivals` as the input stream. As with Spark's built-in file source, each micro-batch's file
    names pass through the driver, while executors read the file contents in blocks.
    """

    def __init__(
        self,
        folder: str,
        watched_folder: str,
        fields: Sequence[Field],
        codes: DataFrame,
    ):
        super().__init__(folder)
        self._watched = str(watched_folder)
        self._fields = fields
        self._codes = codes
        self.sessions = AppendTable(self.location("sessions"))
        self.quarantine = AppendTable(self.location("quarantine"))

    def arrivals(self, spark: SparkSession) -> DataFrame:
        """Return a stream of the capture file names in the watched folder."""
        return stream_capture_names(spark, self._watched)

    def transform(self, file_names: DataFrame) -> DataFrame:
        return file_names

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        file_names = [row.name for row in batch_df.collect()]
        with parsed_captures(
            spark, self._watched, self._fields, self._codes, file_names
        ) as (accepted_df, rejected_df):
            run_actions_concurrently(
                spark,
                lambda: self.sessions.append(accepted_df, batch_id),
                lambda: self.quarantine.append(rejected_df, batch_id),
            )

    def outcomes(self, spark: SparkSession) -> DataFrame:
        """Return every processed line with its fields and ``outcome`` (``accepted`` or the rejection reason)."""
        accepted_df = self.sessions.read(spark).withColumn("outcome", lit("accepted"))
        rejected_df = self.quarantine.read(spark).select(
            *LINE_KEY, col("reason").alias("outcome")
        )
        return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


class _CaptureJob(StreamingJob):
    """Base job that deduplicates capture lines, no matter how late they are redelivered."""

    def __init__(self, folder: str, fields: Sequence[Field], codes: DataFrame):
        super().__init__(folder)
        self._fields = fields
        self._codes = codes

    def transform(self, lines: DataFrame) -> DataFrame:
        return deduplicate_stream(lines, LINE_KEY)

    def _parse(self, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Parse a micro-batch into encoded sessions and rejected lines."""
        checkpointed_df = checkpoint(lines)
        sessions = encode_categories(
            accepted_sessions(checkpointed_df, self._fields), self._codes
        )
        return sessions, rejected_lines(checkpointed_df, self._fields)


class CaptureLoad(_CaptureJob):
    """Append incoming lines to the typed ``sessions`` table or to ``quarantine``, and track per-file statistics."""

    def __init__(self, folder: str, fields: Sequence[Field], codes: DataFrame):
        super().__init__(folder, fields, codes)
        self.sessions = AppendTable(self.location("sessions"))
        self.quarantine = AppendTable(self.location("quarantine"))
        self._tallies = AppendTable(self.location("tallies"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        sessions, invalid_lines = self._parse(batch_df)
        accepted_df, rejected_df = run_actions_concurrently(
            batch_df.sparkSession,
            lambda: self.sessions.append(sessions, batch_id),
            lambda: self.quarantine.append(invalid_lines, batch_id),
        )
        line_stats = accepted_df.selectExpr(
            "file_name",
            "1 AS accepted_lines",
            f"int(label = {ATTACK}) AS attack_lines",
            "stime AS first_stime",
            "stime AS last_stime",
        ).unionByName(
            rejected_df.selectExpr("file_name", "1 AS rejected_lines"),
            allowMissingColumns=True,
        )
        self._tallies.append(_aggregate_by_file(line_stats), batch_id)

    def tally(self, spark: SparkSession) -> DataFrame:
        """Return each file's accepted, rejected and attack line counts and its first and last session times."""
        return _aggregate_by_file(self._tallies.read(spark))


class AttackDetection(_CaptureJob):
    """Score incoming lines, appending predicted attacks to ``alerts`` and unscorable lines to ``unscored``."""

    def __init__(
        self,
        folder: str,
        fields: Sequence[Field],
        codes: DataFrame,
        forest: SavedForest,
    ):
        super().__init__(folder, fields, codes)
        self._forest = forest
        self.alerts = AppendTable(self.location("alerts"))
        self.unscored = AppendTable(self.location("unscored"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        sessions, rejected_df = self._parse(batch_df)
        passthrough_columns = [*LINE_KEY, "srcip", "dstip", "stime"]
        sessions = checkpoint(sessions.select(*passthrough_columns, *FEATURES))
        alerts = (
            score(filter_scorable(sessions), self._forest, passthrough_columns)
            .select(*passthrough_columns, col("attack_probability").alias("score"))
            .filter(col("score") > ALERT_THRESHOLD)
        )
        unscorable_df = filter_unscorable(sessions).selectExpr(
            *LINE_KEY, "'no_number' AS reason", "bad_feature AS bad_field"
        )
        unscored_df = rejected_df.unionByName(unscorable_df, allowMissingColumns=True)
        run_actions_concurrently(
            batch_df.sparkSession,
            lambda: self.alerts.append(alerts, batch_id),
            lambda: self.unscored.append(unscored_df, batch_id),
        )


def _aggregate_by_file(stats: DataFrame) -> DataFrame:
    count_columns = ["accepted_lines", "rejected_lines", "attack_lines"]
    return stats.groupBy("file_name").agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns),
        F.min("first_stime").alias("first_stime"),
        F.max("last_stime").alias("last_stime"),
    )

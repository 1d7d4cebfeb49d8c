"""Streaming cleaning and deduplication of training sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, sha2, struct, to_json, unhex

from flowforest.functions.arrays import columns_to_array
from flowforest.functions.columns import utc_date
from flowforest.functions.numbers import quoted
from flowforest.operators.cleaning import clean
from flowforest.schema import FEATURES
from flowforest.sources.batch_tables import AppendTable
from flowforest.streaming.job import StreamingJob, deduplicate_stream

_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


class DistinctSessions(StreamingJob):
    """Appends cleaned and rounded sessions to ``sessions``, skipping duplicates of those already stored.

    The deduplication state holds a SHA-256 digest per stored session instead of its fifty columns.
    """

    def __init__(self, folder: str):
        super().__init__(folder)
        self.sessions = AppendTable(self.location("sessions"))
        self._counts = AppendTable(self.location("class_counts"))

    def transform(self, sessions: DataFrame) -> DataFrame:
        non_feature_columns = (
            quoted(name)
            for name in sessions.columns
            if name not in ("session_id", *FEATURES)
        )
        digest = unhex(
            sha2(
                to_json(
                    struct(columns_to_array(), *non_feature_columns),
                    _LOSSLESS_TIMESTAMP_OPTIONS,
                ),
                256,
            )
        )
        # explode gets its own codegen method; inlined with cleaning, the digest is too large for the JVM to compile.
        hashed = clean(sessions, rounded=True).withColumn(
            "_digest", explode(array(digest))
        )
        return deduplicate_stream(hashed, ["_digest"]).drop("_digest")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        appended = self.sessions.append(batch_df, batch_id)
        self._counts.append(
            appended.groupBy(utc_date("stime").alias("session_date"), "label").count(),
            batch_id,
        )

    def class_counts(self, spark: SparkSession) -> DataFrame:
        """Return the number of stored sessions per UTC date and label."""
        return (
            self._counts.read(spark)
            .groupBy("session_date", "label")
            .agg(F.sum("count").alias("session_count"))
        )

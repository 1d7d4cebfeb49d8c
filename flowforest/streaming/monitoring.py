"""Monitoring tables built from the model output stream. Spark holds the aggregation state and emits updated rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, max_by, struct

from flowforest.functions.columns import is_binary_label, stored_score, utc_hour
from flowforest.operators.metrics import confusion_count_exprs
from flowforest.schema import ATTACK
from flowforest.sources.batch_tables import KeyedTable
from flowforest.streaming.job import StreamingJob


class HourlyConfusion(StreamingJob):
    """Maintain row, alert and confusion matrix counts per run and UTC hour in ``hours``, including late rows."""

    output_mode = "update"

    def __init__(self, folder: str):
        super().__init__(folder)
        self.hours = KeyedTable(self.location("hours"), ["run_id", "hour_start"])

    def transform(self, outputs: DataFrame) -> DataFrame:
        return outputs.groupBy("run_id", utc_hour("scored_at").alias("hour_start")).agg(
            count("*").alias("row_count"),
            count_if(col("prediction") == ATTACK).alias("alert_count"),
            *confusion_count_exprs(),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.upsert(batch_df, batch_id)


class LatestPredictions(StreamingJob):
    """Maintain each session's most recently scored prediction in ``verdicts``, ignoring older ones that arrive late."""

    output_mode = "update"

    def __init__(self, folder: str):
        super().__init__(folder)
        self.verdicts = KeyedTable(self.location("verdicts"), ["session_id"])

    def transform(self, outputs: DataFrame) -> DataFrame:
        prediction_struct = struct(
            "output_id",
            "run_id",
            "scored_at",
            "prediction",
            stored_score().alias("score"),
        )
        return (
            outputs.filter(
                col("session_id").isNotNull() & is_binary_label("prediction")
            )
            .groupBy("session_id")
            .agg(
                max_by(prediction_struct, struct("scored_at", "output_id")).alias(
                    "verdict"
                )
            )
            .select("session_id", "verdict.*")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.verdicts.upsert(batch_df, batch_id)

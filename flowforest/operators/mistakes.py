"""Error analysis of stored predictions, using the attributes of the scored sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, row_number, when

from flowforest.functions.columns import stored_score, normalize_text_or_unknown
from flowforest.operators.lookup import look_up
from flowforest.operators.metrics import is_in_confusion_cell, filter_valid_predictions
from flowforest.runtime import checkpoint
from flowforest.schema import ATTACK, NORMAL


def find_misclassified_sessions(outputs: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return false positives and false negatives, with the session's hosts, service, time and category if known."""
    outcome = when(is_in_confusion_cell("fp"), "false_positive").otherwise(
        "false_negative"
    )
    misclassified = outputs.filter(
        is_in_confusion_cell("fp") | is_in_confusion_cell("fn")
    ).select(
        "output_id",
        "run_id",
        "session_id",
        outcome.alias("outcome"),
        stored_score().alias("score"),
    )
    session_details = sessions.select(
        "session_id", "srcip", "dstip", "service", "stime", "attack_cat"
    )
    return look_up(
        misclassified, session_details, ["session_id"], spread_by="output_id"
    )


def recall_by_category(outputs: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute recall for each run and attack category."""
    return (
        _count_alerts_per_session(outputs, ATTACK)
        .join(
            sessions.select("session_id", "attack_cat").filter(col("attack_cat") != ""),
            "session_id",
            "left",
        )
        .groupBy("run_id", normalize_text_or_unknown("attack_cat").alias("category"))
        .agg(F.sum("rows").alias("attack_rows"), F.sum("alerts").alias("detected_rows"))
        .withColumn("recall", col("detected_rows") / col("attack_rows"))
    )


def top_false_positive_sources(
    outputs: DataFrame, sessions: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` source hosts with the most false positives in each run."""
    source_counts = checkpoint(
        _count_alerts_per_session(outputs, NORMAL)
        .join(
            sessions.select("session_id", "srcip").filter(col("srcip").isNotNull()),
            "session_id",
        )
        .groupBy("run_id", "srcip")
        .agg(F.sum("rows").alias("normal_rows"), F.sum("alerts").alias("false_alarms"))
        .filter(col("false_alarms") > 0)
    )
    # Spark applies the row_number limit in each task before the shuffle, so each run's window partition stays small.
    rank = row_number().over(
        Window.partitionBy("run_id").orderBy(desc("false_alarms"), "srcip")
    )
    return (
        source_counts.withColumn("source_rank", rank)
        .filter(col("source_rank") <= top_n)
        .join(
            source_counts.groupBy("run_id").agg(
                F.sum("false_alarms").alias("run_alarms")
            ),
            "run_id",
        )
        .selectExpr(
            "run_id",
            "source_rank",
            "srcip",
            "normal_rows",
            "false_alarms",
            "false_alarms / normal_rows AS false_alarm_rate",
            "false_alarms / run_alarms AS share_of_alarms",
        )
    )


def _count_alerts_per_session(outputs: DataFrame, label: int) -> DataFrame:
    """Count rows and alerts with ``label`` per run and session, so frequently scored sessions don't skew joins."""
    return (
        filter_valid_predictions(outputs)
        .filter(col("label") == label)
        .groupBy("session_id", "run_id")
        .agg(
            count("*").alias("rows"),
            count_if(col("prediction") == ATTACK).alias("alerts"),
        )
    )

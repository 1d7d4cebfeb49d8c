"""Sessionisation of each source host's alerts into incidents, split at gaps of more than 30 minutes.

Alerts are pre-aggregated into time slots as long as the maximum gap. All alerts in a slot belong to the
same incident, so incidents are derived from at most 48 rows per host per day, regardless of alert volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, when

from flowforest.functions.columns import MINUTE, time_bucket, add_seconds
from flowforest.operators.lookup import look_up
from flowforest.runtime import broadcast_if_small
from flowforest.schema import ATTACK

MAX_ALERT_GAP = 30 * MINUTE
SOURCE_KEY = ("run_id", "srcip")


def aggregate_alerts_by_slot(predictions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute the alert count and the first and last alert time per run, source, ``slot`` and target."""
    session_alerts = (
        predictions.filter(col("prediction") == ATTACK)
        .groupBy(
            "session_id",
            "run_id",
            time_bucket("scored_at", MAX_ALERT_GAP).alias("slot"),
        )
        .agg(
            F.min("scored_at").alias("first"),
            F.max("scored_at").alias("last"),
            count("*").alias("alerts"),
        )
    )
    return (
        sessions.filter(col("srcip").isNotNull())
        .select("session_id", "srcip", "dstip")
        .join(broadcast_if_small(session_alerts), "session_id")
        .groupBy(*SOURCE_KEY, "slot", "dstip")
        .agg(
            F.min("first").alias("first_alert"),
            F.max("last").alias("last_alert"),
            F.sum("alerts").alias("alert_count"),
        )
    )


def incidents(slots: DataFrame) -> DataFrame:
    """Group alert slots into incidents, with their alert and distinct target counts.

    ``slots`` is the output of :func:`aggregate_alerts_by_slot`, or a union of several such outputs.
    """
    source_window = Window.partitionBy(*SOURCE_KEY).orderBy("slot")
    is_same_incident = col("first_alert") <= add_seconds(
        lag("last_alert").over(source_window), MAX_ALERT_GAP
    )
    incident_by_slot = (
        slots.groupBy(*SOURCE_KEY, "slot")
        .agg(
            F.min("first_alert").alias("first_alert"),
            F.max("last_alert").alias("last_alert"),
        )
        .withColumn("opens", when(is_same_incident, None).otherwise(col("first_alert")))
        .select(
            *SOURCE_KEY, "slot", F.max("opens").over(source_window).alias("first_alert")
        )
    )
    return (
        look_up(
            slots.drop("first_alert"),
            incident_by_slot,
            [*SOURCE_KEY, "slot"],
            spread_by="dstip",
        )
        .groupBy(*SOURCE_KEY, "first_alert")
        .agg(
            F.max("last_alert").alias("last_alert"),
            F.sum("alert_count").alias("alert_count"),
            count_distinct("dstip").alias("target_count"),
        )
    )

"""Relabel sessions from analyst reviews and match reviews to alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_first, struct, when

from flowforest.functions.columns import (
    DAY,
    MINUTE,
    is_binary_label,
    time_bucket,
    add_seconds,
)
from flowforest.operators.lookup import look_up
from flowforest.runtime import broadcast_if_small
from flowforest.schema import ATTACK, NORMAL

REVIEW_DEADLINE = DAY
REVIEW_AUDIT_COLUMNS = ("original_label", "review_id", "reviewed_at")

_TIME_BUCKET_SIZE = 10 * MINUTE


def filter_decided_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews that reached a verdict (label 0 or 1)."""
    return reviews.filter(is_binary_label("label"))


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest decided review for each session, breaking ties by highest ``review_id``."""
    latest_review = F.max(struct("reviewed_at", "review_id", "label", "attack_cat"))
    return (
        filter_decided_reviews(reviews)
        .groupBy("session_id")
        .agg(latest_review.alias("review"))
        .select("session_id", "review.*")
    )


def with_review_audit_columns(sessions: DataFrame) -> DataFrame:
    """Add :data:`REVIEW_AUDIT_COLUMNS`, which track the original label and the review that replaced it."""
    return sessions.selectExpr(
        "*",
        "label AS original_label",
        "bigint(NULL) AS review_id",
        "timestamp(NULL) AS reviewed_at",
    )


def get_relabelled_sessions(sessions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return only the sessions that have a newer decided review in ``reviews``, with that review applied."""
    review_cols = ("reviewed_at", "review_id", "label", "attack_cat")
    latest_reviews = get_latest_reviews(reviews).select(
        "session_id", struct(*review_cols).alias("new")
    )
    return (
        sessions.join(broadcast_if_small(latest_reviews), "session_id")
        .filter(
            "review_id IS NULL OR (new.reviewed_at, new.review_id) > (reviewed_at, review_id)"
        )
        .withColumns(
            {
                name: col("new")[name].cast(sessions.schema[name].dataType)
                for name in review_cols
            }
        )
        .select(*sessions.columns)
    )


def with_alert_outcomes(alerts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Match each alert to its session's earliest decided review in the next 24 hours and add the ``outcome``.

    This is a forward as-of join. Alerts and reviews are unioned into one timeline per session and
    scanned in reverse, avoiding a many-to-many join. The timeline is split into time buckets, and only
    each bucket's earliest review propagates to earlier buckets, so skewed sessions span many tasks.
    """
    timeline = (
        alerts.selectExpr("session_id", "scored_at")
        .unionByName(
            filter_decided_reviews(reviews).selectExpr(
                "session_id",
                "reviewed_at AS scored_at",
                "struct(reviewed_at, review_id, label) AS review",
            ),
            allowMissingColumns=True,
        )
        .filter(col("session_id").isNotNull())
        .groupBy("session_id", "scored_at")
        .agg(F.min("review").alias("review"))
        .withColumn("slice", time_bucket("scored_at", _TIME_BUCKET_SIZE))
    )
    later_buckets_window = (
        Window.partitionBy("session_id")
        .orderBy(desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_review_after_bucket = (
        timeline.groupBy("session_id", "slice")
        .agg(F.min("review").alias("review"))
        .withColumn("review", F.min("review").over(later_buckets_window))
    )
    lookahead_window = Window.partitionBy("session_id", "slice").orderBy(
        desc_nulls_first("scored_at")
    )
    matched_reviews = (
        timeline.unionByName(first_review_after_bucket, allowMissingColumns=True)
        .select(
            "session_id",
            "scored_at",
            F.min("review").over(lookahead_window).alias("review"),
        )
        .filter(
            col("review.reviewed_at") <= add_seconds(col("scored_at"), REVIEW_DEADLINE)
        )
    )
    review_label = col("review.label")
    outcome = (
        when(review_label == ATTACK, "confirmed")
        .when(review_label == NORMAL, "dismissed")
        .otherwise("unreviewed")
    )
    return look_up(
        alerts, matched_reviews, ["session_id", "scored_at"], spread_by="output_id"
    ).select(
        *alerts.columns,
        "review.review_id",
        "review.reviewed_at",
        outcome.alias("outcome")
    )

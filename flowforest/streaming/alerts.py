"""Streaming jobs that group alerts into incidents and match alerts to reviews.

Arbitrarily late data can change these results, which rules out session windows and stream-stream outer joins:
both require a watermark. Instead, the jobs log incoming rows by day and recompute only the results that a
micro-batch can affect: those for its keys, on the days it covers and the adjacent days.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, sequence

from flowforest.functions.columns import DAY, time_bucket, add_seconds
from flowforest.operators.incidents import (
    MAX_ALERT_GAP,
    SOURCE_KEY,
    aggregate_alerts_by_slot,
    incidents,
)
from flowforest.operators.lookup import look_up
from flowforest.operators.reviews import (
    REVIEW_DEADLINE,
    with_alert_outcomes,
    filter_decided_reviews,
)
from flowforest.runtime import broadcast_if_small, checkpoint
from flowforest.schema import ATTACK
from flowforest.sources.batch_tables import COMPACTION_INTERVAL, DailyLog, KeyedTable
from flowforest.sources.host_table import HostTable
from flowforest.streaming.job import StreamingJob

_INCIDENT_KEY = [*SOURCE_KEY, "first_alert"]
_SOURCE_DAY_KEY = [*SOURCE_KEY, "day"]
_ALERT_COLUMNS = ("output_id", "run_id", "session_id", "scored_at")
_REVIEW_COLUMNS = ("review_id", "session_id", "reviewed_at", "label")


class AlertIncidents(StreamingJob):
    """Sessionize each source host's alerts into the ``incidents`` table. Late alerts can extend or merge incidents.

    Reads a stream of model outputs and looks up their hosts in the static ``sessions`` table.
    """

    def __init__(
        self, folder: str, sessions: DataFrame, compact_every: int = COMPACTION_INTERVAL
    ):
        super().__init__(folder)
        self._hosts = HostTable(self.location("hosts"), sessions)
        self._slots = DailyLog(self.location("alert_slots"), compact_every)
        self.incidents = KeyedTable(
            self.location("incidents"),
            _INCIDENT_KEY,
            compact_every,
            cluster_by="last_alert",
        )

    def transform(self, outputs: DataFrame) -> DataFrame:
        return outputs.select("run_id", "session_id", "scored_at", "prediction").filter(
            col("prediction") == ATTACK
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        alerts = checkpoint(batch_df)
        slots = aggregate_alerts_by_slot(alerts, self._hosts.around(alerts))
        new_slots = checkpoint(slots.withColumn("day", time_bucket("first_alert", DAY)))
        days = self._slots.append(new_slots, batch_id)
        if self.incidents.last_batch(spark, before=batch_id) is None:
            self.incidents.upsert(incidents(new_slots), batch_id)
        elif days:
            candidates_df = self.incidents.read(spark, before=batch_id).filter(
                _build_day_range_predicate(days)
            )
            affected_df = checkpoint(
                _find_mergeable_incidents(
                    candidates_df, _get_daily_alert_spans(new_slots)
                )
            )
            spans = checkpoint(
                _get_daily_alert_spans(
                    new_slots.unionByName(
                        _explode_by_day(affected_df, 0), allowMissingColumns=True
                    )
                )
            )
            days = {day for (day,) in spans.select("day").distinct().collect()}
            logged_slots = self._slots.read(spark, days, batch_id, new_slots.schema)
            recomputed_df = checkpoint(
                incidents(checkpoint(_filter_slots_in_spans(logged_slots, spans)))
            )
            self.incidents.upsert(
                recomputed_df,
                batch_id,
                remove=affected_df.join(recomputed_df, _INCIDENT_KEY, "left_anti"),
            )


def _build_day_range_predicate(days: set[int]) -> str:
    """Build a filter for incidents within ``MAX_ALERT_GAP`` of any of ``days``, using literals for Parquet pushdown."""
    return " OR ".join(
        f"last_alert >= timestamp_seconds({day * DAY - MAX_ALERT_GAP})"
        f" AND first_alert <= timestamp_seconds({(day + 1) * DAY + MAX_ALERT_GAP})"
        for day in sorted(days)
    )


def _explode_by_day(incidents_df: DataFrame, margin_seconds: int) -> DataFrame:
    """Explode each incident into one row per ``day`` it overlaps, padding both ends by ``margin_seconds``."""
    start = add_seconds(col("first_alert"), -margin_seconds)
    end = add_seconds(col("last_alert"), margin_seconds)
    return incidents_df.withColumn(
        "day", explode(sequence(time_bucket(start, DAY), time_bucket(end, DAY)))
    )


def _get_daily_alert_spans(alerts: DataFrame) -> DataFrame:
    """Return the time span from the first to the last alert for each source and day."""
    bounds = F.min("first_alert").alias("span_start"), F.max("last_alert").alias(
        "span_end"
    )
    return alerts.groupBy(*_SOURCE_DAY_KEY).agg(*bounds)


def _find_mergeable_incidents(incidents_df: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the existing incidents within ``MAX_ALERT_GAP`` of an alert span from the same source."""
    starts_within_gap = col("first_alert") <= add_seconds(
        col("span_end"), MAX_ALERT_GAP
    )
    ends_within_gap = col("span_start") <= add_seconds(col("last_alert"), MAX_ALERT_GAP)
    matched_df = (
        _explode_by_day(incidents_df, MAX_ALERT_GAP)
        .join(spans, _SOURCE_DAY_KEY)
        .filter(starts_within_gap & ends_within_gap)
    )
    return matched_df.select(*_INCIDENT_KEY, "last_alert").distinct()


def _filter_slots_in_spans(slots: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the slots whose first alert falls within the span for their source and day."""
    joined_df = look_up(slots, spans, _SOURCE_DAY_KEY, spread_by="first_alert")
    return joined_df.filter("first_alert BETWEEN span_start AND span_end").select(
        *slots.columns
    )


class AlertReviews(StreamingJob):
    """Track in ``outcomes`` whether each alert was confirmed or dismissed within a day, or is unreviewed.

    Reads a stream of model outputs and a stream of reviews; a review may arrive before its alert.
    """

    def __init__(self, folder: str, compact_every: int = COMPACTION_INTERVAL):
        super().__init__(folder)
        self._events = DailyLog(self.location("events"), compact_every)
        self.outcomes = KeyedTable(self.location("outcomes"), ["output_id"])

    def transform(self, outputs: DataFrame, reviews: DataFrame) -> DataFrame:
        alerts = outputs.filter(col("prediction") == ATTACK).select(*_ALERT_COLUMNS)
        events = alerts.unionByName(
            filter_decided_reviews(reviews).select(*_REVIEW_COLUMNS),
            allowMissingColumns=True,
        )
        return events.withColumn(
            "day", time_bucket(coalesce("scored_at", "reviewed_at"), REVIEW_DEADLINE)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = checkpoint(batch_df)
        days = self._events.append(new_events, batch_id)
        alerts, reviews = (
            self._touched_by(new_events, days, batch_id)
            if batch_id
            else (_select_alerts(new_events), _select_reviews(new_events))
        )
        self.outcomes.upsert(
            with_alert_outcomes(alerts, reviews).drop("scored_at"), batch_id
        )

    def _touched_by(
        self, new_events: DataFrame, days: set[int], batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the logged alerts whose outcome this micro-batch can affect, and all their candidate reviews.

        A review can only match alerts from the same or the previous day, so an alert can only match
        reviews from the same or the next day.
        """
        alert_days = days | {day - 1 for day in days}
        logged_events = self._events.read(
            new_events.sparkSession,
            alert_days | {day + 1 for day in days},
            batch_id,
            new_events.schema,
        )
        session_ids = broadcast_if_small(new_events.select("session_id").distinct())
        related_events = checkpoint(
            logged_events.join(session_ids, "session_id", "left_semi")
        )
        null_session_alerts = _select_alerts(new_events).filter("session_id IS NULL")
        return _select_alerts(related_events.filter(col("day").isin(alert_days))).union(
            null_session_alerts
        ), _select_reviews(related_events)


def _select_alerts(events: DataFrame) -> DataFrame:
    return events.filter(col("output_id").isNotNull()).select(*_ALERT_COLUMNS)


def _select_reviews(events: DataFrame) -> DataFrame:
    return events.filter(col("review_id").isNotNull()).select(*_REVIEW_COLUMNS)

"""Test that streaming jobs match batch results with out-of-order input, multiple micro-batches and crash recovery."""

import os
import threading
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from flowforest.operators.incidents import aggregate_alerts_by_slot, incidents
from flowforest.plans import ingestion_sql, preparation_sql, streams_sql
from flowforest.runtime import create_small_dataframe
from flowforest.schema import FEATURES
from flowforest.sources.host_table import HostTable
from flowforest.sources.tables import read_table, stream_parquet
from flowforest.streaming.alerts import AlertIncidents, AlertReviews
from flowforest.streaming.captures import CaptureLoad
from flowforest.streaming.job import StreamingJob
from flowforest.streaming.monitoring import HourlyConfusion, LatestPredictions
from flowforest.streaming.retraining import AdaptiveDetector
from flowforest.streaming.sessions import DistinctSessions
from flowforest.streaming.succession import RetrainingPolicy, Standing
from tests.awkward_data import NOON
from tests.builders import make_feature_table
from tests.compare import assert_matches_sql, assert_rows

ALERT_SCHEMA = (
    "run_id bigint, session_id bigint, scored_at timestamp, prediction double"
)
OLD_ATTACKS = slice(0, 10)
NEW_ATTACKS = slice(30, 40)


def run_until_crash(job: StreamingJob, *streams) -> None:
    """Run the job and simulate a crash after it writes its next micro-batch but before Spark commits it."""
    original_store = job.store

    def store_and_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    job.store = store_and_crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.run(*streams)


@pytest.fixture
def replay(spark, awkward_dir, tmp_path):
    """Stream tables to a job in three random splits, restarting it for each and simulating a crash on the second."""

    def replay_tables(make_job, *table_names):
        tables = {
            name: pq.read_table(Path(awkward_dir, f"{name}.parquet"))
            for name in table_names
        }
        for split_index in range(3):
            for name, table in tables.items():
                (tmp_path / name).mkdir(exist_ok=True)
                row_indices = np.random.default_rng(1).permutation(len(table))[
                    split_index::3
                ]
                pq.write_table(
                    table.take(row_indices), tmp_path / name / f"{split_index}.parquet"
                )
            job = make_job(tmp_path / "job")
            streams = [
                stream_parquet(spark, str(tmp_path / name)) for name in table_names
            ]
            if split_index == 1:
                run_until_crash(job, *streams)
            else:
                job.run(*streams)
        return job

    return replay_tables


def test_capture_load(spark, awkward_dir, replay, fields, codes):
    job = replay(lambda job_dir: CaptureLoad(job_dir, fields, codes), "capture_lines")
    assert_matches_sql(job.tally(spark), streams_sql.STREAM_CAPTURE_LOAD, awkward_dir)
    assert_matches_sql(
        job.quarantine.read(spark).drop("line_text"),
        ingestion_sql.REJECTED_CAPTURE_LINES,
        awkward_dir,
    )
    assert (
        job.sessions.read(spark).count()
        == job.tally(spark).agg(F.sum("accepted_lines")).first()[0]
    )


def test_distinct_sessions(spark, awkward_dir, replay):
    job = replay(DistinctSessions, "network_sessions")
    assert_matches_sql(
        job.class_counts(spark), streams_sql.STREAM_DEDUPLICATE_SESSIONS, awkward_dir
    )
    expected_sql = f"SELECT * EXCLUDE (session_id, copies) FROM ({preparation_sql.DEDUPLICATED_SESSIONS})"
    assert_matches_sql(
        job.sessions.read(spark).drop("session_id"), expected_sql, awkward_dir
    )


def test_hourly_confusion(spark, awkward_dir, replay):
    job = replay(HourlyConfusion, "model_outputs")
    assert_matches_sql(
        job.hours.read(spark), streams_sql.STREAM_HOURLY_CONFUSION, awkward_dir
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_latest_predictions(spark, awkward_dir, replay):
    job = replay(LatestPredictions, "model_outputs")
    assert_matches_sql(
        job.verdicts.read(spark), streams_sql.STREAM_LATEST_VERDICTS, awkward_dir
    )


def test_alert_incidents(spark, awkward_dir, replay):
    sessions_df = read_table(spark, awkward_dir, "network_sessions")
    job = replay(lambda job_dir: AlertIncidents(job_dir, sessions_df), "model_outputs")
    assert_matches_sql(
        job.incidents.read(spark), streams_sql.STREAM_ALERT_INCIDENTS, awkward_dir
    )


def test_alert_reviews(spark, awkward_dir, replay):
    job = replay(AlertReviews, "model_outputs", "label_reviews")
    assert_matches_sql(
        job.outcomes.read(spark), streams_sql.STREAM_ALERT_REVIEWS, awkward_dir
    )


def test_late_alert_merges_only_adjacent_incidents(spark, tmp_path):
    sessions_df = create_small_dataframe(
        spark,
        [(1, "s", "x"), (2, "s", "y")],
        "session_id bigint, srcip string, dstip string",
    )
    job = AlertIncidents(tmp_path, sessions_df)

    def at_minute(minute):
        return NOON + timedelta(minutes=minute)

    for batch_id, alerts in enumerate(
        [[(1, 0), (1, 25), (2, 85), (1, 110), (2, 141)], [], [(1, 55)]]
    ):
        rows = [
            (7, session_id, at_minute(minute), 1.0) for session_id, minute in alerts
        ]
        job.store(create_small_dataframe(spark, rows, ALERT_SCHEMA), batch_id)

    assert_rows(
        job.incidents.read(spark),
        [
            (7, "s", at_minute(0), at_minute(110), 5, 2),
            (7, "s", at_minute(141), at_minute(141), 1, 1),
        ],
    )


def test_incidents_spanning_midnight_match_batch_result(spark, tmp_path):
    rng = np.random.default_rng(3)
    sessions_df = spark.range(20).selectExpr(
        "id AS session_id", "string(id % 2) AS srcip", "string(id % 7) AS dstip"
    )
    timestamps = [
        NOON + timedelta(minutes=int(minute))
        for minute in rng.integers(0, 3 * 24 * 60, 900)
    ]
    rows = [(1, int(rng.integers(20)), timestamp, 1.0) for timestamp in timestamps]
    job = AlertIncidents(tmp_path, sessions_df, compact_every=2)
    for batch_id, batch_rows in enumerate(
        [rows[:800], rows[800:896], rows[896:898], rows[898:]]
    ):
        job.store(create_small_dataframe(spark, batch_rows, ALERT_SCHEMA), batch_id)
    expected_df = incidents(
        aggregate_alerts_by_slot(
            create_small_dataframe(spark, rows, ALERT_SCHEMA), sessions_df
        )
    )
    assert_rows(
        job.incidents.read(spark), map(dict.values, expected_df.toArrow().to_pylist())
    )


@pytest.mark.parametrize(
    ("max_pushed_ids", "pushed", "rows"),
    [(1000, "In(session_id", 1000), (9, "LessThanOr", 2998)],
)
def test_host_lookup_uses_predicate_pushdown(
    spark, tmp_path, capsys, configure, max_pushed_ids, pushed, rows
):
    configure({"spark.sql.maxMetadataStringLength": "300"})
    sessions_df = spark.range(5000).selectExpr(
        "id AS session_id", "'s' AS srcip", "'x' AS dstip"
    )
    hosts_df = HostTable(tmp_path, sessions_df, max_pushed_ids).around(
        spark.range(0, 3000, 3).toDF("session_id")
    )
    hosts_df.explain()
    assert (
        pushed in capsys.readouterr().out.partition("PushedFilters")[2]
        and hosts_df.count() == rows
    )


def make_sessions_and_reviews(spark, batch_id: int, attack_features: slice) -> tuple:
    """Generate 200 sessions and their reviews. Every second session is an attack with elevated ``attack_features``."""
    values = np.random.default_rng(batch_id).normal(size=(200, len(FEATURES)))
    labels = np.arange(200) % 2
    values[:, attack_features] += 10 * labels[:, None]
    labeled_df = make_feature_table(spark, values, labels).withColumn(
        "session_id", col("session_id") + 1000 * batch_id
    )
    reviews_df = labeled_df.selectExpr(
        "session_id AS review_id", "session_id", "label"
    ).withColumn("reviewed_at", lit(NOON))
    return labeled_df.drop("label"), reviews_df


def read_history_events(spark, job: AdaptiveDetector) -> list[tuple]:
    return [
        (row.model_version, row.error_rate, row.event)
        for row in sorted(job.history.read(spark).collect())
    ]


@pytest.mark.parametrize("error_rate", [0.02, 0.11, 0.4])
def test_stable_error_rate_does_not_trigger_retraining(error_rate):
    state, policy = Standing(), RetrainingPolicy()
    for batch_id, error_count in enumerate(
        np.random.default_rng(0).binomial(300, error_rate, 100).tolist()
    ):
        event, state = policy.decide(state.counting(300, error_count), batch_id)
        assert event == "steady"
    assert (
        policy.decide(state.counting(300, int(300 * (error_rate + 0.15))), 100)[0]
        == "worse"
    )

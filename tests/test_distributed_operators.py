"""Check operators that distribute a group across many tasks against brute-force results for the whole group."""

import math
from collections import Counter
from datetime import timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import count, spark_partition_id, struct

from flowforest.operators import ordering, traffic
from flowforest.operators.components import find_component_roots
from flowforest.operators.isotonic import isotonic_fit
from flowforest.operators.lookup import look_up
from flowforest.operators.moments import compute_moments
from flowforest.operators.reviews import with_alert_outcomes
from flowforest.runtime import (
    BROADCAST_THRESHOLD_KEY,
    broadcast_if_small,
    create_small_dataframe,
)
from tests.awkward_data import NOON
from tests.compare import assert_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def random():
    return np.random.default_rng(3)


def largest_partition_share(df) -> float:
    sizes = [
        size
        for _, size in df.groupBy(spark_partition_id())
        .agg(count(struct("*")))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_running_totals_span_range_partitions(spark, random):
    rows = [
        ("hot" if i % 3 else f"g{i % 4}", i, int(random.integers(9)))
        for i in range(400)
    ]
    totals_df = ordering.with_running_totals(
        create_small_dataframe(spark, rows, "g string, at int, n int"),
        ["g"],
        "at",
        ["n"],
    )
    assert_rows(
        totals_df,
        [
            (
                group,
                i,
                n,
                *(
                    sum(m for g, j, m in rows if g == group and j <= end)
                    for end in (i, len(rows))
                ),
            )
            for group, i, n in rows
        ],
    )


def test_exact_quantiles_handle_edge_case_distributions(spark, random):
    groups = {
        "signed": random.normal(size=301) * 10.0 ** random.integers(-200, 200, 301),
        "narrow": 1 + random.random(500) * 1e-9,
        "ties": random.choice([-0.0, 0.0, 5e-324, 1.0], 100),
        "single": np.array([4.0]),
    }
    values_df = create_small_dataframe(
        spark,
        [(name, x) for name, xs in groups.items() for x in xs],
        "g string, value double",
    )
    expected = {
        (name, np.sort(xs)[math.ceil(Fraction(decile * len(xs), 10)) - 1])
        for name, xs in groups.items()
        for decile in range(1, 10)
    }
    assert sorted(
        map(
            tuple,
            ordering.exact_quantiles(values_df, ["g"], range(1, 10), 10).collect(),
        )
    ) == sorted(expected)


def test_lookup_distributes_skewed_key_and_preserves_all_rows(spark):
    skewed_df = spark.range(6000).selectExpr(
        "id", "CASE WHEN id < 4000 THEN 0 WHEN id < 5500 THEN NULL ELSE id END AS key"
    )
    lookup_df = spark.range(5800).selectExpr("id AS key", "-id AS value")
    joined_df = look_up(skewed_df, lookup_df, ["key"], spread_by="id").checkpoint()
    assert_rows(
        joined_df,
        skewed_df.join(lookup_df, "key", "left").select("id", "key", "value").collect(),
    )
    assert largest_partition_share(joined_df) < 0.2


@pytest.mark.parametrize(
    ("width", "join"), [(10, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_broadcasts_only_within_size_threshold(spark, configure, capsys, width, join):
    configure({BROADCAST_THRESHOLD_KEY: "5000"})
    right_df = spark.range(10).selectExpr(
        "id", f"array(named_struct('path', repeat('x', {width}))) AS paths"
    )
    spark.range(100).join(broadcast_if_small(right_df), "id").explain()
    assert join in capsys.readouterr().out


def test_isotonic_fit_matches_minimax_formula(spark, random):
    series = {
        0: [
            (int(w), int(random.binomial(w, i / 90)))
            for i, w in enumerate(random.integers(1, 6, 90))
        ],
        1: [(40, i) for i in range(40)] + [(5000, 0)],
        2: [(3, 1)],
    }
    expected = []
    for series_id, points in series.items():
        weights, hits = (
            np.concatenate([[0], np.cumsum(column)])
            for column in zip(*points, strict=True)
        )
        for idx, point in enumerate(points):
            fitted = max(
                ((hits[idx + 1 :] - hits[i]) / (weights[idx + 1 :] - weights[i])).min()
                for i in range(idx + 1)
            )
            expected.append((series_id, idx / 100, *point, float(fitted)))
    points_df = create_small_dataframe(
        spark,
        [row[:4] for row in expected],
        "series bigint, x double, weight bigint, hits bigint",
    )
    assert_rows(isotonic_fit(points_df, fan_in=2), expected)
    assert isotonic_fit(points_df.filter("series < 0")).isEmpty()


def test_connected_components_handle_long_chains_and_star_graphs(spark, random):
    chain = random.permutation(600).tolist()
    spokes = list(range(1000, 1300))
    edges = [
        *zip(chain, chain[1:]),
        *((1300, spoke) for spoke in spokes),
        (2001, 2000),
        (2000, 2001),
        (3000, 3000),
    ]
    expected = [
        *((node, 0) for node in range(1, 600)),
        *((node, 1000) for node in range(1001, 1301)),
        (2001, 2000),
    ]
    assert_rows(
        find_component_roots(
            create_small_dataframe(spark, edges, "a bigint, b bigint")
        ),
        expected,
    )


def test_moments_are_numerically_stable_and_detect_constant_columns(spark, random):
    noise = random.normal(size=(500, 2))
    values = np.column_stack(
        [1e9 + noise[:, 0], 1e-9 * noise.sum(axis=1), np.full(500, 0.1)]
    )
    summary = compute_moments(
        create_small_dataframe(
            spark, values.tolist(), "a double, b double, c double"
        ).repartition(9),
        "abc",
    )
    assert summary.count == 500 and summary.varies.tolist() == [True, True, False]
    np.testing.assert_allclose(summary.mean, values.mean(axis=0))
    np.testing.assert_allclose(
        summary.stddev[:2], values.std(axis=0, ddof=1)[:2], rtol=1e-6
    )
    np.testing.assert_allclose(
        summary.correlation[:2, :2], np.corrcoef(values.T[:2]), rtol=1e-6
    )


@pytest.mark.parametrize("block_rows", [4, 50])
def test_recent_connection_counters_span_block_boundaries(spark, random, block_rows):
    def random_choice(*options):
        return options[random.integers(len(options))]

    rows = [
        (
            i,
            NOON + timedelta(seconds=random_choice(*range(40))),
            random_choice(*"aab"),
            random_choice(*"xy"),
            random_choice("dns", None),
            random_choice("53", None),
        )
        for i in range(300)
    ]
    schema = "session_id bigint, ltime timestamp, srcip string, dstip string, service string, dsport string"
    sorted_rows = sorted(rows, key=lambda row: (row[1], row[0]))

    def count_recent_matches(i, columns):
        return sum(
            all(other[c] == sorted_rows[i][c] for c in columns)
            for other in sorted_rows[max(i - 9, 0) : i + 1]
        )

    key_indices = [2], [3], [2, 3], [2, 4], [2, 5]
    expected = [
        (row[0], *(count_recent_matches(i, columns) for columns in key_indices))
        for i, row in enumerate(sorted_rows)
    ]
    assert_rows(
        traffic.recent_connection_counters(
            create_small_dataframe(spark, rows, schema), 10, block_rows
        ),
        expected,
    )


def test_fanout_approximates_distinct_hosts_and_ignores_duplicates(spark):
    scan_df = spark.range(60_000).selectExpr(
        "'s' AS srcip",
        "timestamp_seconds(0) AS stime",
        "string(id) AS dstip",
        "'' AS dsport",
    )
    baseline = traffic.source_fanout(scan_df).first()
    with_duplicates = traffic.source_fanout(
        scan_df.union(scan_df).repartition(5)
    ).first()
    assert (
        baseline.distinct_hosts
        == with_duplicates.distinct_hosts
        == pytest.approx(60_000, rel=0.05)
    )
    assert (baseline.distinct_ports, with_duplicates.session_count) == (1, 120_000)


def test_alerts_match_earliest_review_within_one_day(spark, random):
    def random_timestamp():
        return NOON + timedelta(minutes=7 * int(random.integers(900)))

    alerts = [
        (i, int(random.choice([1, 1, 1, 2, 3, 4])), random_timestamp())
        for i in range(500)
    ]
    reviews = [
        (
            i,
            int(random.choice([1] * 30 + [2, 3])),
            random_timestamp(),
            [0, 1, None][i % 3],
        )
        for i in range(150)
    ]
    expected = []
    for alert in alerts:
        matches = [
            (reviewed_at, review_id, ["dismissed", "confirmed"][label])
            for review_id, session_id, reviewed_at, label in reviews
            if session_id == alert[1]
            and label is not None
            and alert[2] <= reviewed_at <= alert[2] + timedelta(days=1)
        ]
        reviewed_at, review_id, outcome = min(
            matches, default=(None, None, "unreviewed")
        )
        expected.append((*alert, review_id, reviewed_at, outcome))
    assert len(Counter(row[-1] for row in expected)) == 3
    outcomes_df = with_alert_outcomes(
        create_small_dataframe(
            spark, alerts, "output_id bigint, session_id bigint, scored_at timestamp"
        ),
        create_small_dataframe(
            spark,
            reviews * 2,
            "review_id bigint, session_id bigint, reviewed_at timestamp, label int",
        ),
    )
    assert_rows(outcomes_df, expected)

"""Tests for experiments and non-forest models, using synthetic sessions with known signals."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from flowforest.errors import MissingClassError
from flowforest.functions.columns import utc_week
from flowforest.models.anomaly import anomaly_scores
from flowforest.models.attack_kinds import cluster_attacks
from flowforest.models.detector import ForestSettings
from flowforest.models.examples import training_examples
from flowforest.models.logistic import logistic_coefficients
from flowforest.operators.sampling import with_class_weights
from flowforest.schema import FEATURES
from tests.builders import make_feature_table, make_synthetic_sessions
from tests.compare import assert_rows

FAST_FOREST_SETTINGS = ForestSettings(trees=12)


@pytest.fixture(scope="module")
def examples(spark):
    extra_columns = utc_week("stime").alias("week_start"), col("attack_cat").alias(
        "category"
    )
    return training_examples(make_synthetic_sessions(spark), *extra_columns)


def standardise(values: np.ndarray) -> np.ndarray:
    stddev = np.where(np.ptp(values, axis=0) > 0, values.std(axis=0, ddof=1), np.inf)
    return (values - values.mean(axis=0)) / stddev


def has_udf_filter(df) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return any("Filter" in line and "UDF" in line for line in plan.splitlines())


@pytest.mark.parametrize(
    "experiment",
    [
        logistic_coefficients,
        anomaly_scores,
    ],
)
def test_experiments_raise_without_normal_sessions(examples, experiment):
    with pytest.raises(MissingClassError, match="label 0"):
        experiment(examples.where("label = 1"))


def test_logistic_coefficients_match_newtons_method(examples):
    examples_pdf = examples.toPandas()
    design = np.column_stack(
        [
            standardise(examples_pdf[list(FEATURES)].to_numpy()),
            np.ones(len(examples_pdf)),
        ]
    )
    labels = examples_pdf.label.to_numpy()
    penalty = np.append(np.full(len(FEATURES), 0.005), 0)
    weights = 0.5 / np.where(labels == 1, labels.sum(), (1 - labels).sum())
    coefficients = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (weights * (p - labels)) + 2 * penalty * coefficients
        coefficients -= np.linalg.solve(
            design.T * (weights * p * (1 - p)) @ design + np.diag(2 * penalty), gradient
        )
    min_loss = (
        weights @ np.logaddexp(0, (1 - 2 * labels) * (design @ coefficients))
        + penalty @ coefficients**2
    )

    result_pdf = (
        logistic_coefficients(examples)
        .toPandas()
        .set_index("term")
        .loc[[*FEATURES, "intercept"]]
    )

    np.testing.assert_allclose(result_pdf.coefficient, coefficients, atol=2e-3)
    np.testing.assert_allclose(result_pdf.objective, min_loss, rtol=1e-6)
    np.testing.assert_allclose(
        result_pdf.stddev_value, [*examples_pdf[list(FEATURES)].std(), math.nan]
    )


def test_clustering_recovers_separated_clusters_and_centroid_distances(spark):
    rng = np.random.default_rng(9)
    true_centroids = rng.normal(size=(8, len(FEATURES))) * 500
    values = np.repeat(true_centroids, 30, axis=0) + rng.normal(
        size=(240, len(FEATURES))
    )
    values[:, 0] = 3
    clusters_pdf = (
        cluster_attacks(make_feature_table(spark, values))
        .toPandas()
        .sort_values("session_id")
    )
    points = standardise(np.sign(values) * np.log1p(np.abs(values)))
    cluster_ids = clusters_pdf.cluster_no.to_numpy()
    assert (
        sorted(cluster_ids[::30]) == list(range(8))
        and (cluster_ids == np.repeat(cluster_ids[::30], 30)).all()
    )
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    np.testing.assert_allclose(
        clusters_pdf.squared_distance,
        ((points - centroids) ** 2).sum(axis=1),
        rtol=1e-6,
    )


def test_clustering_handles_single_row_and_empty_input(spark):
    single_row_df = make_feature_table(spark, np.ones((1, len(FEATURES))))
    assert_rows(cluster_attacks(single_row_df), [(0, 0, 0.0)])
    assert cluster_attacks(single_row_df.where("label = 1")).isEmpty()


def test_anomaly_scores_depend_only_on_features_and_normal_traffic(
    examples, like_a_cluster
):
    unlabelled_copies_df = examples.withColumns(
        {"session_id": -1 - col("session_id"), "label": lit(None)}
    )
    scores_pdf = (
        anomaly_scores(examples.union(unlabelled_copies_df))
        .toPandas()
        .set_index("session_id")
        .sort_index()
    )
    normal_scores = scores_pdf.anomaly_score[scores_pdf.label == 0]
    attack_scores = scores_pdf.anomaly_score[scores_pdf.label == 1]
    assert scores_pdf.anomaly_score.tolist() == scores_pdf.anomaly_score.tolist()[::-1]
    assert (
        scores_pdf.is_anomaly
        == (scores_pdf.anomaly_score > sorted(normal_scores)[1188 - 1])
    ).all() and len(normal_scores) == 1200
    assert (attack_scores.to_numpy()[:, None] > normal_scores.to_numpy()).mean() >= 0.95
    normal_only_df = anomaly_scores(examples.where("label = 0")).select(
        "session_id", "anomaly_score"
    )
    assert_rows(normal_only_df, normal_scores.items())

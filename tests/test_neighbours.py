"""Check nearest-neighbour search over labelled sessions against a brute-force search."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from flowforest.functions.arrays import columns_to_array
from flowforest.models.neighbours import (
    IndexSettings,
    _fit_centroids,
    find_labelled_neighbours,
)
from flowforest.operators.cleaning import filter_scorable
from flowforest.operators.sampling import SPLIT_SEED
from flowforest.schema import FEATURES
from flowforest.sources.tables import read_sessions
from tests.builders import make_feature_table


def compare_with_brute_force(
    sessions_df, index_settings: IndexSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Validate the search results and return the reported and brute-force distances, ordered by query and rank."""
    sessions_pdf = (
        filter_scorable(sessions_df, rounded=False)
        .select("session_id", "label", *FEATURES)
        .toPandas()
    )
    sessions_pdf = sessions_pdf.set_index("session_id").sort_index()
    log_features = np.sign(sessions_pdf[list(FEATURES)]) * np.log1p(
        sessions_pdf[list(FEATURES)].abs()
    )
    points = (log_features - log_features.mean()) / log_features.std().where(
        log_features.nunique() > 1, np.inf
    )
    result_pdf = (
        find_labelled_neighbours(sessions_df, index=index_settings)
        .toPandas()
        .sort_values(["session_id", "neighbour_rank"])
    )
    queries = points[sessions_pdf.label.isna()]
    candidates = points[sessions_pdf.label.isin([0, 1])].to_numpy()
    true_distances = np.linalg.norm(
        points.loc[result_pdf.session_id].values
        - points.loc[result_pdf.neighbour_id].values,
        axis=1,
    )
    np.testing.assert_allclose(result_pdf.distance, true_distances, atol=1e-7)
    assert result_pdf.session_id.tolist() == np.repeat(queries.index, 5).tolist()
    assert (
        result_pdf.neighbour_label.tolist()
        == sessions_pdf.label[result_pdf.neighbour_id].tolist()
    )
    assert not result_pdf.duplicated(["session_id", "neighbour_id"]).any()
    nearest_distances = [
        np.sort(np.linalg.norm(candidates - query, axis=1))[:5]
        for query in queries.to_numpy()
    ]
    return result_pdf.distance.to_numpy(), np.concatenate(nearest_distances)


def test_approximate_search_has_high_recall(spark, medium_dir):
    actual, expected = compare_with_brute_force(
        read_sessions(spark, medium_dir), IndexSettings(cell_rows=70)
    )
    assert (actual <= expected + 1e-7).mean() >= 0.95


def test_skewed_cell_is_searched_exhaustively_in_blocks(spark, like_a_cluster):
    values = np.random.default_rng(1).normal(size=(600, len(FEATURES)))
    values[:200] = values[0]
    sessions_df = make_feature_table(
        spark, values, [[0, 1, None, 2][i % 4] for i in range(600)]
    )
    actual, expected = compare_with_brute_force(
        sessions_df, IndexSettings(cell_rows=60, block_rows=16)
    )
    assert actual == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize(
    ("labels", "rows"), [([None, None, 0, 1], 4), ([None, None], 0), ([0, 1], 0)]
)
def test_returns_all_labelled_sessions_when_fewer_than_k(spark, labels, rows):
    assert (
        find_labelled_neighbours(
            make_feature_table(spark, np.ones((len(labels), len(FEATURES))), labels)
        ).count()
        == rows
    )


def test_centroids_match_mllib_without_running_mllib_iterations(spark, monkeypatch):
    values = np.random.default_rng(2).normal(size=(600, len(FEATURES)))
    points_df = (
        make_feature_table(spark, values)
        .select("session_id", array_to_vector(columns_to_array()).alias("features"))
        .checkpoint()
    )
    expected = (
        KMeans(k=6, maxIter=5, initMode="random", seed=SPLIT_SEED)
        .fit(points_df)
        .clusterCenters()
    )
    original_fit, max_iters = KMeans.fit, []
    monkeypatch.setattr(
        KMeans,
        "fit",
        lambda kmeans, df: max_iters.append(kmeans.getMaxIter())
        or original_fit(kmeans, df),
    )
    np.testing.assert_allclose(
        _fit_centroids(points_df, 1, IndexSettings(cell_rows=100)), expected, atol=1e-12
    )
    assert not any(max_iters)

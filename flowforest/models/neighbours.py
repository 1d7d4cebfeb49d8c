"""Approximate nearest neighbour search over labelled sessions, using an inverted file (IVF) index of k-means cells.

Each labelled session is assigned to its nearest centroid, and each unlabelled query probes only its nearest
cells (Jégou et al., "Product Quantization for Nearest Neighbor Search", TPAMI 2011). A cell's queries and
candidates are both split into blocks, so a skewed cell is processed as many block pairs of bounded size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from flowforest.functions.columns import is_binary_label, uniform_draw
from flowforest.models.scaling import log_scale_features, standardise_features
from flowforest.operators.cleaning import filter_scorable
from flowforest.operators.sampling import SPLIT_SEED
from flowforest.runtime import checkpoint, get_shuffle_partitions
from flowforest.schema import FEATURES

_BLOCK_PAIR_KEYS = ["cell", "query_block", "candidate_block"]
_MATCH_SCHEMA = (
    "session_id bigint, neighbour_id bigint, neighbour_label int, distance double"
)
_KMEANS_ITERATIONS = 5

# Small enough for a batch's distance matrix to fit in the CPU cache.
_ROWS_PER_BATCH = 64


@dataclass(frozen=True)
class IndexSettings:
    """IVF index settings, with about one cell per ``cell_rows`` labelled sessions, up to ``max_cells``.

    Centroids are fitted on a sample of ``sample_per_cell`` sessions per cell, but all labelled sessions are
    indexed. A query searches ``probes`` cells; the search is exact when every cell is probed.
    """

    cell_rows: int = 1000
    max_cells: int = 16_384
    sample_per_cell: int = 100
    probes: int = 12
    block_rows: int = 8192


def find_labelled_neighbours(
    sessions: DataFrame, k: int = 5, index: IndexSettings = IndexSettings()
) -> DataFrame:
    """Find the approximate ``k`` nearest labelled neighbours of each scorable, unlabelled session.

    If there are fewer than ``k`` labelled sessions, all are returned. Each row has ``session_id``,
    ``neighbour_rank`` (1-based), ``neighbour_id``, ``neighbour_label``, and the exact Euclidean ``distance``
    between the two sessions' log-scaled, standardised features.
    """
    scaled_df, _ = standardise_features(
        log_scale_features(filter_scorable(sessions, rounded=False)),
        ["session_id", "label"],
    )
    centroids = _fit_centroids(scaled_df.filter(is_binary_label("label")), k, index)
    features_df = scaled_df.select(
        "session_id",
        col("label").cast("int"),
        vector_to_array("features").alias("features"),
    )
    candidates = checkpoint(
        features_df.filter(is_binary_label("label")).withColumn(
            "cell", _nearest_cells(centroids, 1)[0]
        )
    )
    queries = features_df.filter("label IS NULL").withColumn(
        "cell", _nearest_cells(centroids, index.probes)
    )
    queries = checkpoint(queries).withColumn("cell", explode("cell"))

    def count_blocks_per_cell(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(count("*") / index.block_rows).alias(f"{side}_blocks")
        )

    # One row per cell, so ``max_cells`` bounds the broadcast size.
    block_counts = checkpoint(
        count_blocks_per_cell(queries, "query").join(
            count_blocks_per_cell(candidates, "candidate"), "cell"
        )
    )

    def group_by_block_pair(df: DataFrame, side: str, other_side: str) -> GroupedData:
        """Replicate each block per block of the other side, aliasing columns to avoid self-join ambiguity."""
        return (
            df.join(broadcast(block_counts), "cell")
            .withColumn(
                f"{side}_block", pmod(xxhash64("session_id"), col(f"{side}_blocks"))
            )
            .withColumn(
                f"{other_side}_block",
                explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)),
            )
            .select(
                *(
                    col(name).alias(name)
                    for name in (*_BLOCK_PAIR_KEYS, *features_df.columns)
                )
            )
            .repartition(get_shuffle_partitions(df.sparkSession), *_BLOCK_PAIR_KEYS)
            .groupBy(*_BLOCK_PAIR_KEYS)
        )

    block_pairs = group_by_block_pair(queries, "query", "candidate").cogroup(
        group_by_block_pair(candidates, "candidate", "query")
    )
    rank = row_number().over(
        Window.partitionBy("session_id").orderBy("distance", "neighbour_id")
    )
    return (
        block_pairs.applyInArrow(
            lambda query_block, candidate_block: _find_nearest_matches(
                query_block, candidate_block, k
            ),
            _MATCH_SCHEMA,
        )
        .select(
            "session_id",
            rank.alias("neighbour_rank"),
            "neighbour_id",
            "neighbour_label",
            "distance",
        )
        .filter(col("neighbour_rank") <= k)
    )


def _fit_centroids(
    labelled_df: DataFrame, min_cell_size: int, index: IndexSettings
) -> np.ndarray:
    """Fit centroids with at least ``min_cell_size`` sampled sessions each, so any single cell can serve a query."""
    row_count = labelled_df.count()
    fallback_centroid = np.zeros((1, len(FEATURES)))
    num_cells = min(row_count // index.cell_rows, index.max_cells)
    if num_cells < 2:
        return fallback_centroid
    sample_df = checkpoint(
        labelled_df.filter(
            uniform_draw("session_id", SPLIT_SEED)
            < num_cells * index.sample_per_cell / row_count
        )
    )
    centroids = np.array(
        KMeans(k=num_cells, maxIter=0, initMode="random", seed=SPLIT_SEED)
        .fit(sample_df)
        .clusterCenters()
    )
    for _ in range(_KMEANS_ITERATIONS):
        centroids, _ = _update_centroids(sample_df, centroids)
    _, sizes = _update_centroids(sample_df, centroids)
    return (
        centroids[sizes >= min_cell_size]
        if sizes.max() >= min_cell_size
        else fallback_centroid
    )


def _update_centroids(
    sample_df: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one k-means iteration and return each cell's mean and size. Empty cells keep their centroids.

    MLlib computes one distance at a time, which for thousands of centroids is far slower than a matrix product.
    """
    mean_expr = expr(
        f"array({', '.join(f'avg(features[{i}])' for i in range(len(FEATURES)))})"
    )
    cell_stats = (
        sample_df.select(vector_to_array("features").alias("features"))
        .withColumn("cell", _nearest_cells(centroids, 1)[0])
        .groupBy("cell")
        .agg(mean_expr.alias("mean"), count("*").alias("size"))
        .toArrow()
    )
    means = centroids.copy()
    sizes = np.zeros(len(centroids), np.int64)
    cell_ids = cell_stats["cell"].to_numpy()
    means[cell_ids], sizes[cell_ids] = (
        _to_feature_matrix(cell_stats["mean"].combine_chunks()),
        cell_stats["size"].to_numpy(),
    )
    return means, sizes


def _nearest_cells(centroids: np.ndarray, k: int) -> Column:
    def find_nearest_cells(features: pa.Array) -> pa.Array:
        cell_ids = _find_nearest_indices(_to_feature_matrix(features), centroids, k)
        return pa.FixedSizeListArray.from_arrays(
            cell_ids.ravel(), cell_ids.shape[1]
        ).cast(pa.list_(pa.int32()))

    return arrow_udf(find_nearest_cells, "array<int>")("features")


def _find_nearest_matches(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidates = candidates.sort_by("session_id")
    query_matrix, candidate_matrix = (
        _to_feature_matrix(table["features"].combine_chunks())
        for table in (queries, candidates)
    )
    nearest_indices = _find_nearest_indices(query_matrix, candidate_matrix, k)
    query_indices = np.repeat(np.arange(len(query_matrix)), nearest_indices.shape[1])
    neighbour_indices = nearest_indices.ravel()
    return pa.table(
        {
            "session_id": queries["session_id"].take(query_indices),
            "neighbour_id": candidates["session_id"].take(neighbour_indices),
            "neighbour_label": candidates["label"].take(neighbour_indices),
            "distance": np.linalg.norm(
                query_matrix[query_indices] - candidate_matrix[neighbour_indices],
                axis=1,
            ),
        }
    )


def _find_nearest_indices(
    points: np.ndarray, targets: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest targets, in no particular order."""
    if k >= len(targets):
        return np.tile(np.arange(len(targets)), (len(points), 1))
    # A single matrix product gives |t|^2 - 2 p.t, which ranks the targets t by distance from the point p.
    augmented_points = np.column_stack([points, np.ones(len(points))])
    weights = np.vstack([-2 * targets.T, (targets**2).sum(axis=1)])
    nearest_indices = np.empty((len(points), k), np.intp)
    for start in range(0, len(points), _ROWS_PER_BATCH):
        batch = slice(start, start + _ROWS_PER_BATCH)
        scores = augmented_points[batch] @ weights
        nearest_indices[batch] = (
            scores.argmin(axis=1, keepdims=True)
            if k == 1
            else scores.argpartition(k)[:, :k]
        )
    return nearest_indices


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))

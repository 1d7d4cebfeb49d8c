"""Batch inference with a saved forest. Each function makes a single pass over the scorable sessions."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, try_divide

from flowforest.functions.columns import feature_name, ratio, uniform_draw
from flowforest.models.batches import (
    in_a_ring,
    aggregate_batch_counts,
    with_computed_columns,
)
from flowforest.models.saved_forest import LEAF, SavedForest, splitter
from flowforest.operators.metrics import CONFUSION_CELLS
from flowforest.operators.sampling import SPLIT_SEED
from flowforest.runtime import create_small_dataframe
from flowforest.schema import FEATURES

ALERT_THRESHOLD = 0.5


def score(
    sessions: DataFrame,
    forest: SavedForest,
    keep_columns: Sequence[str] = ("session_id",),
) -> DataFrame:
    """Score sessions, returning ``keep_columns``, per-class votes, ``attack_probability`` and ``prediction``."""

    def compute_votes(feature_matrix: np.ndarray) -> np.ndarray:
        split_fn = splitter(feature_matrix)
        normal_votes, attack_votes = votes = np.zeros((2, feature_matrix.shape[1]))
        for tree in forest.trees:
            leaf_indices = tree.reached_leaves(split_fn).astype(np.intp)
            normal_votes += tree.normal_shares.take(leaf_indices)
            attack_votes += tree.attack_shares.take(leaf_indices)
        return votes

    return with_computed_columns(
        sessions, list(keep_columns), compute_votes, ["normal_votes", "attack_votes"]
    ).selectExpr(
        "*",
        f"attack_votes / {len(forest.trees)} AS attack_probability",
        "double(attack_votes > normal_votes) AS prediction",
    )


def confusion_by_tree_count(labelled_df: DataFrame, forest: SavedForest) -> DataFrame:
    """Compute the confusion matrix of the first ``tree_count`` trees, for every ensemble size."""

    def count_batch(
        feature_matrix: np.ndarray, is_attack: np.ndarray
    ) -> list[list[int]]:
        split_fn = splitter(feature_matrix)
        votes = np.zeros(len(is_attack))
        confusion_counts = []
        for tree_count, tree in enumerate(forest.trees, start=1):
            votes += tree.attack_share(split_fn)
            confusion_counts.append(
                _count_confusion_cells(votes / tree_count, is_attack)
            )
        return confusion_counts

    confusion_df = aggregate_batch_counts(
        labelled_df, count_batch, len(forest.trees), list(CONFUSION_CELLS)
    )
    return confusion_df.selectExpr("int(position + 1) AS tree_count", *CONFUSION_CELLS)


def refresh_leaves(labelled_df: DataFrame, forest: SavedForest) -> DataFrame:
    """Return each leaf's session count per class, saved attack share and recomputed class-balanced share."""
    tree_leaf_pairs = [(tree, leaf) for tree in forest.trees for leaf in tree.leaves]

    def count_batch(feature_matrix: np.ndarray, is_attack: np.ndarray) -> np.ndarray:
        split_fn = splitter(feature_matrix)
        counts_per_tree = [
            np.bincount(
                2 * tree.reached_leaves(split_fn).astype(np.intp) + is_attack,
                minlength=2 * len(tree.leaves),
            )
            for tree in forest.trees
        ]
        return np.concatenate(counts_per_tree).reshape(-1, 2)

    leaf_positions = {
        (tree.number, leaf): position
        for position, (tree, leaf) in enumerate(tree_leaf_pairs)
    }
    leaves_df = create_small_dataframe(
        labelled_df.sparkSession,
        [
            (
                leaf_positions.get((tree.number, node_no)),
                tree.number,
                node_no,
                node.weight1 / node.weight,
            )
            for tree in forest.trees
            for node_no, node in tree.nodes.items()
            if node.feature == LEAF
        ],
        "position bigint, tree_no int, node_no int, saved_share double",
    )
    normal_rate, attack_rate = (
        ratio(col(name), F.sum(name).over(Window.partitionBy("tree_no")))
        for name in ("normal_rows", "attack_rows")
    )
    refreshed_share = coalesce(
        try_divide(attack_rate, attack_rate + normal_rate), "saved_share"
    ).alias("refreshed_share")
    return (
        leaves_df.join(
            aggregate_batch_counts(
                labelled_df,
                count_batch,
                len(tree_leaf_pairs),
                ["normal_rows", "attack_rows"],
            ),
            "position",
            "left",
        )
        .fillna(0, ["normal_rows", "attack_rows"])
        .select(
            "tree_no",
            "node_no",
            "normal_rows",
            "attack_rows",
            "saved_share",
            refreshed_share,
        )
    )


def permutation_importance(
    labelled_df: DataFrame, forest: SavedForest, seed: int = SPLIT_SEED
) -> DataFrame:
    """Compute the drop in accuracy when each feature in turn is permuted across all sessions.

    A single shuffle orders the sessions randomly, and each session takes the feature value of the previous row.
    All features reuse this permutation, and only branches that split on the permuted feature are re-evaluated.
    """

    def count_batch(
        padded_matrix: np.ndarray, labels: np.ndarray
    ) -> list[tuple[int, int, int]]:
        feature_matrix = padded_matrix[:, 1:]
        is_attack = labels[1:]

        def count_correct(votes: np.ndarray) -> int:
            return np.count_nonzero(
                (votes / len(forest.trees) > ALERT_THRESHOLD) == is_attack
            )

        split_fn = splitter(feature_matrix)
        permuted_split_fn = splitter(padded_matrix[:, :-1])
        votes, vote_deltas = np.zeros(len(is_attack)), np.zeros(feature_matrix.shape)
        for tree in forest.trees:
            baseline_share = tree.attack_share(split_fn)
            votes += baseline_share
            for feature, leaf_indices in tree.leaves_with_one_feature_from(
                permuted_split_fn, split_fn
            ).items():
                vote_deltas[feature] += (
                    tree.attack_shares.take(leaf_indices) - baseline_share
                )
        correct_before = count_correct(votes)
        return [
            (len(is_attack), correct_before, count_correct(votes + delta))
            for delta in vote_deltas
        ]

    keyed_df = labelled_df.select(
        uniform_draw("session_id", seed).alias("draw"), "label", *FEATURES
    )
    count_columns = ["row_count", "correct_before", "correct_after"]
    shuffled_df = keyed_df.repartition("draw").sortWithinPartitions("draw")
    return aggregate_batch_counts(
        shuffled_df, count_batch, len(FEATURES), count_columns, in_a_ring
    ).select(
        feature_name(col("position").cast("int")).alias("feature"),
        *count_columns,
        expr("try_divide(correct_before - correct_after, row_count) AS importance"),
    )


def _count_confusion_cells(scores: np.ndarray, is_attack: np.ndarray) -> list[int]:
    """Return a batch's confusion matrix counts, in ``CONFUSION_CELLS`` order."""
    alerts = scores > ALERT_THRESHOLD
    return [
        np.count_nonzero((is_attack == bool(label)) & (alerts == bool(alert)))
        for label, alert in CONFUSION_CELLS.values()
    ]

"""Exact partial dependence of a saved forest's score on each feature, computed in one pass over the sessions.

Fixing a feature's value only affects leaves below a split on that feature. For each such leaf, it is enough to
count the sessions that satisfy every condition on its decision path, and those that satisfy every condition
once the splits on that feature are excluded.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from flowforest.models.batches import aggregate_batch_counts
from flowforest.models.saved_forest import (
    LEAF,
    ROOT,
    SavedForest,
    Splitter,
    Tree,
    splitter,
)
from flowforest.runtime import create_small_dataframe
from flowforest.schema import FEATURES

_SCHEMA = "feature string, interval_no int, lower_bound double, upper_bound double, session_count bigint, mean_score double"


class _SplitCondition(NamedTuple):
    feature: int
    threshold: float
    goes_right: bool


class _DecisionPath(NamedTuple):
    """The split conditions leading to a leaf whose attack fraction is ``share``.

    If ``waived`` is set, conditions on that feature are stored in ``waived_tests`` instead of ``tests``.
    """

    share: float
    waived: int | None
    tests: list[_SplitCondition]
    waived_tests: list[_SplitCondition]


def partial_dependence(sessions: DataFrame, forest: SavedForest) -> DataFrame:
    """Compute the session count and partial dependence for each interval between a feature's split thresholds.

    Intervals are ``(lower_bound, upper_bound]``, with null for an unbounded end. ``mean_score`` is the mean
    score with the feature fixed to that interval for all sessions, or null if the input is empty. The counts
    collected to the driver scale with the size of the forest, not the data.
    """
    paths = [path for tree in forest.trees for path in _iter_decision_paths(tree)]
    splits = _collect_split_thresholds(forest)
    end_offsets = np.cumsum(
        [len(paths), *(len(thresholds) + 1 for thresholds in splits.values())]
    )

    def count_batch(values: np.ndarray, _: np.ndarray) -> np.ndarray:
        goes_right = splitter(values)
        path_counts = [
            _count_matching_sessions(path.tests, goes_right, values.shape[1])
            for path in paths
        ]
        histograms = [
            np.bincount(np.searchsorted(edges, values[i]), minlength=len(edges) + 1)
            for i, edges in splits.items()
        ]
        return np.concatenate([path_counts, *histograms])[:, None]

    totals = (
        aggregate_batch_counts(
            sessions, count_batch, int(end_offsets[-1]), ["sessions"]
        )
        .toArrow()
        .sort_by("position")
    )
    path_counts, *histograms = np.split(totals["sessions"].to_numpy(), end_offsets[:-1])
    baseline_votes, deltas = _compute_attack_votes(paths, path_counts, splits)
    rows = []
    for (feature, thresholds), counts in zip(splits.items(), histograms, strict=True):
        bounds = [None, *thresholds, None]
        total_votes = counts.sum() * len(forest.trees)
        for interval_no, delta in enumerate(deltas[feature]):
            score = (baseline_votes + delta) / total_votes if total_votes else None
            rows.append(
                (
                    FEATURES[feature],
                    interval_no,
                    *bounds[interval_no : interval_no + 2],
                    counts[interval_no],
                    score,
                )
            )
    return create_small_dataframe(sessions.sparkSession, rows, _SCHEMA)


def _collect_split_thresholds(forest: SavedForest) -> dict[int, np.ndarray]:
    thresholds_by_feature = defaultdict(list)
    for node in (
        node
        for tree in forest.trees
        for node in tree.nodes.values()
        if node.feature != LEAF
    ):
        thresholds_by_feature[node.feature].append(node.threshold)
    return {
        feature: np.unique(thresholds)
        for feature, thresholds in sorted(thresholds_by_feature.items())
    }


def _iter_decision_paths(tree: Tree) -> Iterator[_DecisionPath]:
    """Yield each leaf's full decision path, then one variant per feature on the path with that feature excluded."""
    for leaf, share in zip(tree.leaves, tree.attack_shares, strict=True):
        conditions, node_id = [], leaf
        while node_id > ROOT:
            node_id, is_right = divmod(node_id, 2)
            conditions.append(
                _SplitCondition(
                    tree.nodes[node_id].feature,
                    tree.nodes[node_id].threshold,
                    bool(is_right),
                )
            )
        for excluded_feature in (None, *sorted({cond.feature for cond in conditions})):
            excluded = [cond for cond in conditions if cond.feature == excluded_feature]
            yield _DecisionPath(
                share,
                excluded_feature,
                [cond for cond in conditions if cond.feature != excluded_feature],
                excluded,
            )


def _count_matching_sessions(
    conditions: list[_SplitCondition], goes_right: Splitter, num_sessions: int
) -> int:
    mask = np.ones(num_sessions, bool)
    for cond in conditions:
        mask &= goes_right(cond.feature, cond.threshold) == cond.goes_right
    return np.count_nonzero(mask)


def _compute_attack_votes(
    paths: list[_DecisionPath], path_counts: np.ndarray, splits: dict[int, np.ndarray]
) -> tuple[float, dict]:
    """Return the baseline attack vote total and the deltas from fixing each feature to each of its intervals."""
    baseline_votes = 0.0
    deltas = {
        feature: np.zeros(len(thresholds) + 1) for feature, thresholds in splits.items()
    }
    for path, num_sessions in zip(paths, path_counts, strict=True):
        if path.waived is None:
            baseline_count = num_sessions
            baseline_votes = baseline_votes + path.share * num_sessions
        else:
            upper_bounds = np.append(splits[path.waived], np.inf)
            masks = [
                (upper_bounds > cond.threshold) == cond.goes_right
                for cond in path.waived_tests
            ]
            deltas[path.waived] += path.share * (
                np.all(masks, axis=0) * num_sessions - baseline_count
            )
    return baseline_votes, deltas

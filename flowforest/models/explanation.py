"""Exact Shapley values for a saved forest's alerts.

The value function of a feature subset is the expected score when splits on all other features are
averaged by training weight, as in Lundberg et al., "Consistent Individualized Feature Attribution for
Tree Ensembles" (2018). It decomposes into a sum over leaves. Each leaf's term is its attack fraction
times one factor per feature on its path. For a feature in the subset, the factor indicates whether the
session satisfies that feature's split conditions; otherwise it is the fraction of training weight that
satisfies them. The Shapley value of such a product is the integral of a polynomial (Owen, "Multilinear
Extensions of Games", 1972), which Gauss-Legendre quadrature evaluates exactly.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowforest.functions.arrays import as_matrix
from flowforest.functions.columns import feature_name
from flowforest.models.inference import ALERT_THRESHOLD
from flowforest.models.saved_forest import ROOT, SavedForest, Splitter, Tree, splitter
from flowforest.schema import FEATURES

# For paths with at most this many features, contributions are precomputed for every combination of split outcomes.
_TABULATED_FEATURES = 6


def explain_alerts(
    sessions: DataFrame, forest: SavedForest, top_k: int = 3
) -> DataFrame:
    """Return the ``top_k`` features by contribution to ``score`` for each scorable session that raises an alert."""

    def explain_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        paths = None
        for batch in batches:
            values = as_matrix(batch)
            scores = forest.attack_votes(splitter(values), batch.num_rows) / len(
                forest.trees
            )
            alert_indices = np.flatnonzero(scores > ALERT_THRESHOLD)
            if not alert_indices.size:
                continue
            paths = paths or _build_decision_paths(forest)
            contributions = _compute_contributions(
                paths, values.take(alert_indices, axis=1)
            ).T / len(forest.trees)
            # Round so that floating-point noise does not break ties between contributions.
            top_features = np.argsort(-contributions.round(14), axis=1, kind="stable")[
                :, :top_k
            ]
            yield pa.record_batch(
                {
                    "session_id": batch.column("session_id").take(
                        alert_indices.repeat(top_k)
                    ),
                    "reason_rank": np.tile(
                        np.arange(1, top_k + 1, dtype=np.int32), len(alert_indices)
                    ),
                    "feature": top_features.ravel().astype(np.int32),
                    "contribution": np.take_along_axis(
                        contributions, top_features, axis=1
                    ).ravel(),
                    "score": scores[alert_indices].repeat(top_k),
                }
            )

    schema = "session_id bigint, reason_rank int, feature int, contribution double, score double"
    explained = sessions.select("session_id", *FEATURES).mapInArrow(
        explain_partition, schema
    )
    return explained.withColumn("feature", feature_name("feature"))


class _DecisionPath:
    """The split conditions on a root-to-leaf path, grouped by feature."""

    def __init__(
        self, tree: Tree, leaf: int, quadrature: tuple[np.ndarray, np.ndarray]
    ):
        self._points, self._point_weights = quadrature
        self._share = tree.nodes[leaf].weight1 / tree.nodes[leaf].weight
        self._tests: dict[int, list[tuple[float, bool]]] = {}
        covers: dict[int, float] = {}
        node_id = leaf
        while node_id != ROOT:
            parent = tree.nodes[node_id // 2]
            node = tree.nodes[node_id]
            sibling = tree.nodes[node_id ^ 1]
            self._tests.setdefault(parent.feature, []).append(
                (parent.threshold, node_id % 2 == 1)
            )
            covers[parent.feature] = (
                covers.get(parent.feature, 1.0)
                * node.weight
                / (node.weight + sibling.weight)
            )
            node_id //= 2
        self._covers = np.array(list(covers.values()))[:, None]
        self._table = None
        if len(covers) <= _TABULATED_FEATURES:
            self._table = self._shapley_values(
                np.arange(2 ** len(covers)) >> np.arange(len(covers))[:, None] & 1
            )

    def add_to(self, contributions: np.ndarray, goes_right: Splitter) -> None:
        """Add this leaf's Shapley values in place to ``contributions``, a features-by-sessions matrix."""
        masks = [
            reduce(
                np.logical_and,
                (
                    goes_right(feature, threshold) == is_right
                    for threshold, is_right in conditions
                ),
            )
            for feature, conditions in self._tests.items()
        ]
        if self._table is None:
            shap_values = self._shapley_values(np.array(masks))
        else:
            shap_values = self._table.take(
                sum(mask.view(np.uint8) * 2**bit for bit, mask in enumerate(masks)),
                axis=1,
            )
        for feature, contribution in zip(self._tests, shap_values, strict=True):
            contributions[feature] += contribution

    def _shapley_values(self, masks: np.ndarray) -> np.ndarray:
        """Compute Shapley values for the path's features (rows) under each combination of split outcomes (columns)."""
        gains = masks - self._covers
        factors = self._covers + self._points[:, None, None] * gains
        leave_one_out_products = factors.prod(axis=1, keepdims=True) / factors
        return (
            self._share
            * gains
            * (self._point_weights[:, None, None] * leave_one_out_products).sum(axis=0)
        )


def _build_decision_paths(forest: SavedForest) -> list[_DecisionPath]:
    max_depth = (
        max(leaf for tree in forest.trees for leaf in tree.leaves).bit_length() - 1
    )
    points, weights = np.polynomial.legendre.leggauss(max_depth // 2 + 1)
    unit_quadrature = (points + 1) / 2, weights / 2
    return [
        _DecisionPath(tree, leaf, unit_quadrature)
        for tree in forest.trees
        for leaf in tree.leaves
        if leaf != ROOT
    ]


def _compute_contributions(
    paths: list[_DecisionPath], values: np.ndarray
) -> np.ndarray:
    contributions = np.zeros(values.shape)
    goes_right = splitter(values)
    for path in paths:
        path.add_to(contributions, goes_right)
    return contributions

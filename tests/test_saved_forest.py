"""Tests for validating, exporting, explaining and inspecting forests stored as node tables."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from flowforest.jobs.preparation import write_reduced_table
from flowforest.jobs.scoring import score_with_saved_forest
from flowforest.models.dependence import partial_dependence
from flowforest.models.explanation import explain_alerts
from flowforest.operators.sampling import with_class_weights
from flowforest.schema import FEATURES
from flowforest.sources.collections import Collection, get_file_collection
from tests.builders import make_feature_table, make_node_table
from tests.compare import assert_rows

SPLIT = (0, 1, 5, 0.5, 5.0, 5.0)
LOW = (0, 2, -1, 0.0, 4.0, 1.0)
HIGH = (0, 3, -1, 0.0, 1.0, 4.0)


def random_nodes(rng, num_trees: int, max_depth: int, num_features: int) -> list[tuple]:
    def generate_subtree(tree_id: int, node_id: int):
        weights = (float(rng.random() + 0.01), float(rng.random() + 0.01))
        if node_id >= 2 ** max_depth or (node_id > 3 and rng.random() < 0.25):
            yield tree_id, node_id, -1, 0.0, *weights
        else:
            yield tree_id, node_id, int(rng.integers(num_features)), float(
                rng.normal()
            ), *weights
            yield from generate_subtree(tree_id, 2 * node_id)
            yield from generate_subtree(tree_id, 2 * node_id + 1)

    return [
        node for tree_id in range(num_trees) for node in generate_subtree(tree_id, 1)
    ]


def expected_score(node_rows: list[tuple], feature_values, known_features) -> float:
    """Return the mean tree score. Splits on features not in ``known_features`` use the children's weighted average."""
    nodes = {row[:2]: row[2:] for row in node_rows}

    def score_subtree(tree_id: int, node_id: int) -> float:
        feature, threshold, normal_weight, attack_weight = nodes[tree_id, node_id]
        if feature == -1:
            return attack_weight / (normal_weight + attack_weight)
        if feature in known_features:
            return score_subtree(
                tree_id, 2 * node_id + int(feature_values[feature] > threshold)
            )
        children = (2 * node_id, 2 * node_id + 1)
        weights = [sum(nodes[tree_id, child][2:]) for child in children]
        return sum(
            weight * score_subtree(tree_id, child)
            for weight, child in zip(weights, children, strict=True)
        ) / sum(weights)

    return float(
        np.mean(
            [score_subtree(tree_id, 1) for tree_id in {row[0] for row in node_rows}]
        )
    )


def test_scoring_rounds_features_and_reports_unscorable_rows(spark, tmp_path):
    values = np.zeros((3, len(FEATURES)))
    values[:, 5] = 0.5004, 0.5005, math.inf
    nodes_df = make_node_table(spark, [SPLIT, LOW, HIGH])
    predictions = get_file_collection(tmp_path, "verdicts")
    score_with_saved_forest(
        make_feature_table(spark, values), nodes_df, predictions, tmp_path
    )
    assert_rows(
        predictions.read(spark), [(0, 0.8, 0.2, 0.2, 0.0), (1, 0.2, 0.8, 0.8, 1.0)]
    )
    assert_rows(get_file_collection(tmp_path, "coverage").read(spark), [(2, 1)])


def test_reduced_table_preserves_feature_order_and_includes_names(spark, tmp_path):
    sessions_df = make_feature_table(spark, np.arange(40.0)[None, :])
    reduced_df = write_reduced_table(sessions_df, [3, 0, 1], Collection(tmp_path))
    assert_rows(reduced_df, [(0, 0.0, [3.0, 0.0, 1.0], ["sbytes", "proto", "state"])])

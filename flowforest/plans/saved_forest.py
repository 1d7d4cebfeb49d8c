"""Scoring and inspection plans for the forest in the ``forest_nodes`` table. All fail if it is malformed."""

from pyspark.sql import DataFrame, SparkSession

from flowforest.functions.columns import is_binary_label
from flowforest.jobs.preparation import write_reduced_table
from flowforest.jobs.scoring import score_with_saved_forest
from flowforest.models import dependence, explanation, inference
from flowforest.models.node_tables import feature_ranking
from flowforest.models.ranking import top_feature_report
from flowforest.models.saved_forest import SavedForest, load_forest
from flowforest.operators.cleaning import filter_scorable
from flowforest.runtime import new_scratch_dir
from flowforest.sources.collections import Collection, get_file_collection
from flowforest.sources.tables import read_sessions, read_table


def score_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a prediction for every scorable session."""
    scratch_dir = new_scratch_dir(spark, "scores")
    nodes = read_table(spark, data_dir, "forest_nodes")
    return score_with_saved_forest(
        read_sessions(spark, data_dir),
        nodes,
        get_file_collection(scratch_dir, "verdicts"),
        scratch_dir,
    )


def saved_forest_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's 20 most important features by impurity decrease."""
    return top_feature_report(
        feature_ranking(read_table(spark, data_dir, "forest_nodes"))
    )


def slice_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 20 features from the training sessions, then write and return the result for retraining."""
    top_features = (
        saved_forest_top_features(spark, data_dir)
        .select("feature_rank", "feature_index")
        .collect()
    )
    target = Collection(new_scratch_dir(spark, "reduced-table"))
    reduced = write_reduced_table(
        read_sessions(spark, data_dir),
        [index for _, index in sorted(top_features)],
        target,
    )
    return reduced.drop("feature_names")


def explain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that contribute most to each alert's attack score."""
    return explanation.explain_alerts(
        filter_scorable(read_sessions(spark, data_dir)), _forest(spark, data_dir)
    )


def forest_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts by number of trees, to assess whether all trees are needed."""
    return inference.confusion_by_tree_count(
        _read_labelled_sessions(spark, data_dir), _forest(spark, data_dir)
    )


def refresh_forest_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each leaf's attack share in current traffic with its saved value, to identify stale leaves."""
    return inference.refresh_leaves(
        _read_labelled_sessions(spark, data_dir), _forest(spark, data_dir)
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy drop from permuting each feature, as a check on impurity-based importance."""
    return inference.permutation_importance(
        _read_labelled_sessions(spark, data_dir), _forest(spark, data_dir)
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attack score's partial dependence over the full range of each feature the forest splits on."""
    return dependence.partial_dependence(
        filter_scorable(read_sessions(spark, data_dir)), _forest(spark, data_dir)
    )


def _forest(spark: SparkSession, data_dir: str) -> SavedForest:
    return load_forest(read_table(spark, data_dir, "forest_nodes"))


def _read_labelled_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_scorable(
        read_sessions(spark, data_dir).filter(is_binary_label("label"))
    )

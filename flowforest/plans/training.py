"""Plans that train and evaluate detectors on the session collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowforest.functions.columns import normalize_text_or_unknown, utc_week
from flowforest.jobs import scoring, training
from flowforest.models import anomaly, attack_kinds, experiments, logistic, neighbours
from flowforest.models.detector import fit_forest, fit_two_stage_forest
from flowforest.models.examples import (
    distinct_examples,
    checkpoint_examples,
    training_examples,
)
from flowforest.models.node_tables import node_table
from flowforest.models.ranking import TOP_FEATURE_COUNT, ranking_table
from flowforest.operators.documents import documents_as_sessions
from flowforest.operators.sampling import with_class_weights, split
from flowforest.runtime import new_scratch_dir
from flowforest.schema import ATTACK, CODED_FIELDS
from flowforest.sources.collections import Collection
from flowforest.sources.tables import read_fields, read_sessions, read_table


def selected_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job, a weighted forest retrained on its top 20 features, and return its test predictions."""
    outputs = training.Outputs.under(new_scratch_dir(spark, "selected-forest"))
    return training.train_selected_forest(
        read_sessions(spark, data_dir), outputs
    ).predictions


def baseline_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the baseline job, an unweighted forest on all features, and return its test predictions."""
    outputs = training.Outputs.under(new_scratch_dir(spark, "baseline-forest"))
    return training.train_baseline_forest(
        read_sessions(spark, data_dir), outputs
    ).predictions


def categorical_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with protocol and state as categorical features, retaining sessions with unmapped values."""
    outputs = training.Outputs.under(new_scratch_dir(spark, "categorical-forest"))
    options = training.TrainingOptions(categorical=CODED_FIELDS)
    return training.train_selected_forest(
        read_sessions(spark, data_dir), outputs, options
    ).predictions


def documents_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job directly on the schemaless session documents, using the document ID as ``session_id``."""
    documents_df = read_table(spark, data_dir, "session_documents")
    sessions_df = documents_as_sessions(documents_df, read_fields(spark, data_dir))
    outputs = training.Outputs.under(new_scratch_dir(spark, "documents-forest"))
    return training.train_selected_forest(sessions_df, outputs).predictions


def classify_new_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the unlabelled sessions with a saved two-stage forest trained on all labelled sessions."""
    prediction_sink = Collection(new_scratch_dir(spark, "verdicts"))
    return scoring.classify_unlabelled(
        read_sessions(spark, data_dir),
        new_scratch_dir(spark, "detector"),
        prediction_sink,
    )


def apply_saved_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify raw capture lines with a saved detector that treats protocol and state as categorical features."""
    model_dir = new_scratch_dir(spark, "detector")
    training.train_detector(
        read_sessions(spark, data_dir),
        model_dir,
        training.TrainingOptions(categorical=CODED_FIELDS),
    )
    return scoring.classify_captures(
        read_table(spark, data_dir, "capture_lines").distinct(),
        read_fields(spark, data_dir),
        read_table(spark, data_dir, "category_codes"),
        model_dir,
        Collection(new_scratch_dir(spark, "verdicts")),
    )


def trained_forest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the two-stage forest on all labelled sessions and return its node table.

    The table can be used for scoring, explanations and streaming.
    """
    _, detector = fit_two_stage_forest(with_class_weights(_examples(spark, data_dir)))
    return node_table(spark, detector)


def forest_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by importance in the weighted forest and flag those that the main job selects."""
    train_df, _ = split(with_class_weights(_examples(spark, data_dir)))
    ranking_df = ranking_table(spark, fit_forest(train_df).importances)
    return ranking_df.withColumn("selected", col("feature_rank") <= TOP_FEATURE_COUNT)


def compare_forest_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the individual effects of class weights and feature selection on the same train/test split."""
    return experiments.compare_variants(_examples(spark, data_dir))


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold prediction for every session using five-fold cross-validation."""
    return training.cross_validate_forest(
        read_sessions(spark, data_dir), new_scratch_dir(spark, "folds")
    ).predictions


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth and forest size by validation F1, and report the best model's F1 on the held-out test set."""
    return experiments.tune(_examples(spark, data_dir))


def recursive_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the forest while iteratively dropping its least important features."""
    return experiments.eliminate_features(_examples(spark, data_dir))


def weekly_retraining_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each week with a forest trained only on earlier weeks, as it would be in production."""
    examples_df = training_examples(
        read_sessions(spark, data_dir), utc_week("stime").alias("week_start")
    )
    return experiments.backtest_weekly(examples_df)


def unseen_attack_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each attack category from training in turn and evaluate whether the forest detects it."""
    examples_df = training_examples(
        read_sessions(spark, data_dir),
        normalize_text_or_unknown("attack_cat").alias("category"),
    )
    return experiments.leave_out_categories(examples_df)


def attack_category_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of each held-out attack."""
    reports_dir = new_scratch_dir(spark, "attack-categories")
    return training.train_category_forest(
        read_sessions(spark, data_dir), reports_dir
    ).predictions


def boosted_trees_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees, a common alternative to the forest, and return their test predictions."""
    reports_dir = new_scratch_dir(spark, "boosted-trees")
    return training.train_boosted_trees(
        read_sessions(spark, data_dir), reports_dir
    ).predictions


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-weighted logistic regression as a baseline for the forest and return its coefficients."""
    return logistic.logistic_coefficients(_examples(spark, data_dir))


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each session, using only normal traffic as the baseline."""
    return anomaly.anomaly_scores(read_sessions(spark, data_dir))


def cluster_attack_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the attack sessions into eight clusters of similar behaviour."""
    attacks_df = distinct_examples(read_sessions(spark, data_dir)).filter(
        col("label") == ATTACK
    )
    return attack_kinds.cluster_attacks(checkpoint_examples(attacks_df))


def similar_labelled_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest labelled neighbours of each unlabelled session, to help review its prediction."""
    return neighbours.find_labelled_neighbours(read_sessions(spark, data_dir))


def _examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_examples(read_sessions(spark, data_dir))

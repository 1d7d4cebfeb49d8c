"""Feature profiling plans for the session collection."""

from pyspark.sql import DataFrame, SparkSession

from flowforest.models.examples import distinct_examples
from flowforest.operators import profiling
from flowforest.sources.tables import read_sessions


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's range, sparsity, mean and standard deviation per class."""
    return profiling.feature_statistics(read_sessions(spark, data_dir))


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boundaries of 32 equal-frequency bins per feature, matching the forests' bin count."""
    return profiling.feature_quantiles(read_sessions(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the label."""
    return profiling.feature_correlations(read_sessions(spark, data_dir))


def best_single_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold per feature that best separates the classes, to detect label leakage."""
    return profiling.best_single_splits(read_sessions(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's daily population stability index (PSI) against a first-week baseline."""
    return profiling.feature_drift(read_sessions(spark, data_dir))


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top 20 principal components of the training sessions' features."""
    return profiling.principal_components(
        distinct_examples(read_sessions(spark, data_dir))
    )

"""Plans for each step of building a training table from the stored sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from flowforest.jobs.preparation import write_training_table
from flowforest.models.examples import distinct_examples
from flowforest.operators import cleaning, sampling
from flowforest.operators.twins import find_feature_duplicates
from flowforest.runtime import new_scratch_dir
from flowforest.sources.collections import Collection
from flowforest.sources.tables import read_sessions


def numeric_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every session's features and label to double; non-numeric values become null."""
    return cleaning.cast_numeric(read_sessions(spark, data_dir))


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric sessions with no null or NaN values, the input to every training job."""
    return cleaning.clean(read_sessions(spark, data_dir))


def deduplicated_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round and deduplicate the clean sessions, with each row's occurrence count in ``copies``."""
    return cleaning.deduplicate(
        cleaning.clean(read_sessions(spark, data_dir), rounded=True)
    )


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions remaining after cleaning and deduplication, with and without rounding."""
    return cleaning.cleaning_counts(read_sessions(spark, data_dir))


def column_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions and attacks dropped during cleaning because of each column."""
    return cleaning.count_dropped_rows_by_column(read_sessions(spark, data_dir))


def audit_feature_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that still have identical features after deduplication, and report whether their labels agree."""
    return find_feature_duplicates(distinct_examples(read_sessions(spark, data_dir)))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution and balanced class weights of the deduplicated sessions."""
    return sampling.class_weights(deduplicated_sessions(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the deduplicated sessions to the deterministic 80/20 split used by the training jobs."""
    split_name = when(sampling.is_held_out(), "test").otherwise("train")
    return deduplicated_sessions(spark, data_dir).select(
        "session_id", "label", split_name.alias("split_name")
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the deduplicated sessions 80/20 by seeded sampling, which needs no key but depends on partitioning."""
    train, test = sampling.random_split(
        deduplicated_sessions(spark, data_dir).select("session_id", "label")
    )
    return train.withColumn("split_name", lit("train")).union(
        test.withColumn("split_name", lit("test"))
    )


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training table: deduplicated sessions with feature arrays and class weights."""
    return write_training_table(
        read_sessions(spark, data_dir),
        Collection(new_scratch_dir(spark, "training-table")),
    )

"""Tests for training data partitioning."""

import pytest
from pyspark.ml import Estimator

from flowforest.models.examples import checkpoint_examples
from flowforest.plans import training


class FitIntercepted(Exception):
    """Raised to abort a job at its first ``fit`` call and capture the training DataFrame."""


def test_partition_count_scales_with_row_count_unless_specified(spark):
    def get_num_partitions(num_rows: int, **options) -> int:
        examples_df = spark.range(num_rows).selectExpr(
            "id AS session_id", "0D AS label"
        )
        return checkpoint_examples(
            examples_df, features=(), **options
        ).rdd.getNumPartitions()

    assert [get_num_partitions(num_rows) for num_rows in (0, 1_000_000, 1_000_001)] == [
        4,
        4,
        8,
    ]
    assert get_num_partitions(1_000_001, partitions=3) == 3


@pytest.mark.parametrize(
    "plan",
    [
        training.apply_saved_detector,
        training.classify_new_sessions,
        training.trained_forest_nodes,
        training.baseline_forest_job,
        training.boosted_trees_detector,
        training.categorical_forest_job,
        training.forest_feature_ranking,
        training.selected_forest_job,
    ],
)
def test_training_partitions_do_not_exceed_row_limit(
    spark, medium_dir, monkeypatch, plan
):
    def intercept_fit(_, train_df):
        raise FitIntercepted(train_df)

    monkeypatch.setattr(
        "flowforest.models.examples.ROWS_PER_PARTITION", 1000, raising=False
    )
    monkeypatch.setattr(Estimator, "fit", intercept_fit)
    with pytest.raises(FitIntercepted) as exc_info:
        plan(spark, medium_dir)
    partition_sizes_df = (
        exc_info.value.args[0]
        .selectExpr("spark_partition_id() AS part")
        .groupBy("part")
        .count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) <= 1000

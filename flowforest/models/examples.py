"""Training data preparation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from flowforest.operators.cleaning import deduplicate, filter_trainable
from flowforest.runtime import checkpoint
from flowforest.schema import FEATURES

# MLlib caches nearly a kilobyte per row, and each task scans its whole partition once per tree level.
ROWS_PER_PARTITION = 250_000


def distinct_examples(
    sessions: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Filter to complete sessions with label 0 or 1 and finite features, then round and deduplicate them."""
    return deduplicate(filter_trainable(sessions, features))


def choose_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Choose the number of partitions for training.

    Start from the configured shuffle partition count, or the default parallelism if unset, and double it
    until the average partition has at most ``ROWS_PER_PARTITION`` rows.
    """
    num_partitions = int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    while num_partitions * ROWS_PER_PARTITION < num_rows:
        num_partitions *= 2
    return num_partitions


def repartition_by_id(examples: DataFrame, partitions: int) -> DataFrame:
    """Repartition and sort by ``session_id``, so row positions depend only on the ids and the partition count."""
    return examples.repartition(partitions, "session_id").sortWithinPartitions(
        "session_id"
    )


def checkpoint_examples(
    examples: DataFrame,
    *extra_cols: str | Column,
    features: Sequence[str] = FEATURES,
    partitions: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Checkpoint the id, label, ``features`` and ``extra_cols`` of ``examples``, repartitioned and sorted by id.

    Training scans the data many times and draws bootstrap samples by row position. Positions here depend only
    on the ids and the number of ``partitions``, so the forest is reproducible regardless of input layout or
    task retries. By default the partition count scales with the row count; see :func:`choose_num_partitions`.
    If ``source`` (the DataFrame the examples were derived from) is given, its rows are counted instead to
    avoid computing the examples twice.
    """
    num_partitions = partitions or choose_num_partitions(
        examples.sparkSession, (examples if source is None else source).count()
    )
    return checkpoint(
        repartition_by_id(
            examples.select("session_id", "label", *features, *extra_cols),
            int(num_partitions),
        )
    )


def training_examples(sessions: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Build the training set by applying :func:`distinct_examples` and then :func:`checkpoint_examples`."""
    return checkpoint_examples(
        distinct_examples(sessions), *extra_cols, source=sessions
    )

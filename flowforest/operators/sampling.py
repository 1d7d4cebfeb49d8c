"""Class balancing and train/test splitting of sessions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when

from flowforest.errors import MissingClassError
from flowforest.functions.columns import is_binary_label, uniform_draw
from flowforest.runtime import checkpoint
from flowforest.schema import ATTACK, CLASSES, NORMAL

SPLIT_SEED = 12345
TEST_FRACTION = 0.2


def class_counts(sessions: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each ``label``."""
    return sessions.groupBy("label").agg(count("*").alias("row_count"))


def count_by_class(sessions: DataFrame) -> dict[int, int]:
    """Return the session counts for labels 0 and 1 as a dict."""
    return _to_class_count_dict(class_counts(sessions))


def require_both_classes(
    counts: Mapping[int, int], row_description: str = "usable sessions"
) -> None:
    """Raise :class:`MissingClassError` unless both the normal and attack classes are present."""
    missing_labels = [str(label) for label in CLASSES if not counts.get(label)]
    if missing_labels:
        raise MissingClassError(
            f"a class is missing: there are no {row_description} with label {' or '.join(missing_labels)}"
        )


def balancing_weight(counts: Mapping[int, int]) -> Column:
    """Return a row weight that gives each class half the total weight. Labels other than 0 get the attack weight."""
    require_both_classes(counts)
    total = counts[NORMAL] + counts[ATTACK]
    return when(col("label") == NORMAL, total / (2 * counts[NORMAL])).otherwise(
        total / (2 * counts[ATTACK])
    )


def with_class_weights(sessions: DataFrame) -> DataFrame:
    """Add a class-balancing ``weight`` column. The class counts are computed eagerly."""
    return sessions.withColumn("weight", balancing_weight(count_by_class(sessions)))


def class_weights(sessions: DataFrame) -> DataFrame:
    """Return each label's ``row_count``, ``share`` of all rows and balancing ``weight``."""
    counts = checkpoint(class_counts(sessions))
    share = col("row_count") / counts.agg(F.sum("row_count")).scalar()
    return counts.withColumns(
        {"share": share, "weight": balancing_weight(_to_class_count_dict(counts))}
    )


def is_held_out(test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED) -> Column:
    """Return whether a session belongs to the test set.

    Assignment is based on a hash of ``session_id``. It needs no sort and is stable when the table
    is repartitioned, recomputed or appended to.
    """
    return uniform_draw("session_id", seed) < test_fraction


def split(
    sessions: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Split ``sessions`` into training and test sets; see :func:`is_held_out`."""
    is_test = is_held_out(test_fraction, seed)
    return sessions.filter(~is_test), sessions.filter(is_test)


def assign_fold(num_folds: int, seed: int = SPLIT_SEED) -> Column:
    """Assign each session to one of ``num_folds`` equally likely folds, numbered from 0."""
    return floor(uniform_draw("session_id", seed) * num_folds).cast("int")


def random_split(
    df: DataFrame,
    weights: Sequence[float] = (1 - TEST_FRACTION, TEST_FRACTION),
    seed: int = SPLIT_SEED,
) -> list[DataFrame]:
    """Randomly split rows that have no key, checkpointing first because the split depends on partitioning."""
    return checkpoint(df).randomSplit(list(weights), seed)


def _to_class_count_dict(counts: DataFrame) -> dict[int, int]:
    counts_by_label = dict(counts.filter(is_binary_label("label")).collect())
    return {label: counts_by_label.get(label, 0) for label in CLASSES}

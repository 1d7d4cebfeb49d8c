"""Classification metrics derived from confusion matrix counts, which are aggregated in a single pass."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    percentile,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)

from flowforest.functions.columns import is_binary_label, ratio, utc_date
from flowforest.schema import ATTACK, NORMAL

# The (label, prediction) pair for each confusion matrix cell. Attacks are the positive class.
CONFUSION_CELLS = {
    "tp": (ATTACK, ATTACK),
    "fn": (ATTACK, NORMAL),
    "fp": (NORMAL, ATTACK),
    "tn": (NORMAL, NORMAL),
}

# Denominator smoothing term and rounding precision for per-class metrics.
_SMOOTHING = 1e-10
_CLASS_DECIMALS = 4


def is_in_confusion_cell(cell: str) -> Column:
    """Return whether a prediction falls in ``cell``: ``tp``, ``fn``, ``fp`` or ``tn``."""
    label, prediction = CONFUSION_CELLS[cell]
    return (col("label") == label) & (col("prediction") == prediction)


def confusion_count_exprs() -> list[Column]:
    """Return a count expression for each of the four confusion matrix cells."""
    return [
        count_if(is_in_confusion_cell(cell)).alias(cell) for cell in CONFUSION_CELLS
    ]


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep rows whose label and prediction are each 0 or 1."""
    return predictions.where(is_binary_label("label") & is_binary_label("prediction"))


def compute_confusion_counts(
    predictions: DataFrame, group_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Count ``tp``, ``fn``, ``fp`` and ``tn``, grouped by ``group_cols``."""
    return (
        filter_valid_predictions(predictions)
        .groupBy(*group_cols)
        .agg(*confusion_count_exprs())
    )


def confusion_matrix(confusion_counts: DataFrame) -> DataFrame:
    """Unpivot each input row into four, with each cell's count and its share of the rows with that label."""
    class_counts = _get_class_counts()
    entries = [
        struct(
            lit(label).alias("label"),
            lit(prediction).alias("prediction"),
            col(cell).alias("row_count"),
            ratio(col(cell), class_counts[label].support).alias("share_of_label"),
        )
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return confusion_counts.select(
        *_group_columns(confusion_counts), inline(array(*entries))
    )


def weighted_f1() -> Column:
    """Return the support-weighted F1 score as an expression over the confusion count columns."""
    normal, attack = _get_class_counts()
    return ratio(
        normal.support * normal.f1 + attack.support * attack.f1,
        normal.support + attack.support,
    )


def overall_metrics(confusion_counts: DataFrame) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1."""
    normal, attack = _get_class_counts()
    row_count = normal.support + attack.support
    accuracy = ratio(normal.correct + attack.correct, row_count)
    return confusion_counts.select(
        *_group_columns(confusion_counts),
        row_count.alias("row_count"),
        accuracy.alias("accuracy"),
        ratio(
            normal.support * normal.precision + attack.support * attack.precision,
            row_count,
        ).alias("weighted_precision"),
        accuracy.alias("weighted_recall"),
        weighted_f1().alias("f1"),
    )


def per_class_metrics(confusion_counts: DataFrame) -> DataFrame:
    """Compute support, correct count, precision, recall and F1 per class, giving two rows per input row."""
    entries = []
    for label, counts in enumerate(_get_class_counts()):
        precision = counts.correct / (counts.predicted + _SMOOTHING)
        recall = counts.correct / (counts.support + _SMOOTHING)
        f1 = 2 * precision * recall / (precision + recall + _SMOOTHING)
        entries.append(
            struct(
                lit(label).alias("label"),
                counts.support.alias("support"),
                counts.correct.alias("correct_rows"),
                F.round(precision, _CLASS_DECIMALS).alias("class_precision"),
                F.round(recall, _CLASS_DECIMALS).alias("class_recall"),
                F.round(f1, _CLASS_DECIMALS).alias("class_f1"),
            )
        )
    return confusion_counts.select(
        *_group_columns(confusion_counts), inline(array(*entries))
    )


def category_metrics(predictions: DataFrame) -> DataFrame:
    """Compute support, precision, recall and F1 for each value of ``category`` or ``predicted_category``."""
    pair_counts = predictions.groupBy("category", "predicted_category").count()
    stacked_counts = pair_counts.selectExpr(
        "stack(2, category, count, 0L, IF(category = predicted_category, count, 0L),"
        " predicted_category, 0L, count, 0L) AS (category, support, predicted, correct)"
    )
    counts = _ClassCounts(F.sum("correct"), F.sum("support"), F.sum("predicted"))
    return stacked_counts.groupBy("category").agg(
        counts.support.alias("support"),
        counts.precision.alias("category_precision"),
        counts.recall.alias("category_recall"),
        counts.f1.alias("category_f1"),
    )


def daily_metrics(outputs: DataFrame) -> DataFrame:
    """Compute each run's recall and false alarm rate per UTC day and pooled over a trailing seven-day window."""
    daily_counts = compute_confusion_counts(
        outputs, ["run_id", utc_date("scored_at").alias("score_date")]
    )
    window_7d = (
        Window.partitionBy("run_id")
        .orderBy(unix_date("score_date"))
        .rangeBetween(-6, 0)
    )
    normal, attack = _get_class_counts()
    return daily_counts.select(
        "run_id",
        "score_date",
        (normal.support + attack.support).alias("row_count"),
        try_divide("tp", attack.support).alias("recall"),
        try_divide("fp", normal.support).alias("false_alarm_rate"),
        try_divide(
            F.sum("tp").over(window_7d), F.sum(attack.support).over(window_7d)
        ).alias("recall_7d"),
        try_divide(
            F.sum("fp").over(window_7d), F.sum(normal.support).over(window_7d)
        ).alias("false_alarm_rate_7d"),
    )


def bootstrap_intervals(
    outputs: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = 4000,
    seed: int = 12345,
) -> DataFrame:
    """Compute bootstrap confidence intervals for each run's accuracy and attack precision, recall and F1.

    The metrics depend only on the confusion counts, which follow a multinomial distribution under
    resampling. Sampling the counts directly takes one pass over the data, regardless of the number
    of resamples.
    """

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run_id, *observed in batch.itertuples(index=False):
                rng = np.random.default_rng([seed, run_id % 2**64])
                resampled = rng.multinomial(
                    sum(observed), np.divide(observed, sum(observed)), num_resamples
                )
                counts = pd.DataFrame(
                    np.vstack([observed, resampled]), columns=list(CONFUSION_CELLS)
                )
                yield counts.assign(run_id=run_id, is_drawn=counts.index > 0)

    samples = compute_confusion_counts(outputs, ["run_id"]).mapInPandas(
        resample,
        "tp bigint, fn bigint, fp bigint, tn bigint, run_id bigint, is_drawn boolean",
    )
    normal, attack = _get_class_counts()
    metric_exprs = [
        ratio(normal.correct + attack.correct, normal.support + attack.support).alias(
            "accuracy"
        ),
        attack.precision.alias("attack_precision"),
        attack.recall.alias("attack_recall"),
        attack.f1.alias("attack_f1"),
    ]
    resampled_value = when(col("is_drawn"), col("value"))
    return (
        samples.unpivot(["run_id", "is_drawn"], metric_exprs, "metric", "value")
        .groupBy("run_id", "metric")
        .agg(
            F.max(when(~col("is_drawn"), col("value"))).alias("estimate"),
            percentile(resampled_value, (1 - confidence) / 2).alias("lower_bound"),
            percentile(resampled_value, (1 + confidence) / 2).alias("upper_bound"),
        )
    )


def compare_runs(outputs: DataFrame) -> DataFrame:
    """Compute McNemar's statistic for each pair of runs, using their latest predictions on shared sessions.

    Each session is reduced to a pattern recording which runs classified it correctly. Patterns are
    counted before runs are paired, so the pairing cost scales with distinct patterns, not sessions.
    """
    prediction_result = struct(
        "scored_at", "output_id", (col("label") == col("prediction")).alias("right")
    )
    pattern_counts = (
        filter_valid_predictions(outputs)
        .where(col("session_id").isNotNull())
        .groupBy("session_id", "run_id")
        .agg(F.max(prediction_result)["right"].alias("right"))
        .groupBy("session_id")
        .agg(sort_array(collect_list(struct("run_id", "right"))).alias("runs"))
        .groupBy("runs")
        .agg(count("*").alias("sessions"))
    )
    run_pairs = pattern_counts.selectExpr(
        "sessions", "runs", "posexplode(runs) AS (earlier, b)"
    ).selectExpr("sessions", "b", "explode(slice(runs, 1, earlier)) AS a")

    def count_sessions_if(condition: str) -> Column:
        return expr(f"sum(IF({condition}, sessions, 0))")

    counts = run_pairs.groupBy(
        col("a.run_id").alias("run_a"), col("b.run_id").alias("run_b")
    ).agg(
        F.sum("sessions").alias("shared_sessions"),
        count_sessions_if("a.right AND b.right").alias("both_right"),
        count_sessions_if("a.right AND NOT b.right").alias("only_a_right"),
        count_sessions_if("NOT a.right AND b.right").alias("only_b_right"),
        count_sessions_if("NOT a.right AND NOT b.right").alias("both_wrong"),
    )
    only_a = col("only_a_right")
    only_b = col("only_b_right")
    return counts.withColumn("mcnemar", ratio((only_a - only_b) ** 2, only_a + only_b))


class _ClassCounts:
    """Column expressions for one class's correct, actual (support) and predicted row counts."""

    def __init__(self, correct: Column, support: Column, predicted: Column):
        self.correct = correct
        self.support = support
        self.predicted = predicted

    @property
    def precision(self) -> Column:
        return ratio(self.correct, self.predicted)

    @property
    def recall(self) -> Column:
        return ratio(self.correct, self.support)

    @property
    def f1(self) -> Column:
        return ratio(2 * self.correct, self.support + self.predicted)


def _get_class_counts() -> tuple[_ClassCounts, _ClassCounts]:
    """Return the normal and attack class counts, derived from the confusion count columns."""
    tp, fn, fp, tn = map(col, CONFUSION_CELLS)
    return _ClassCounts(tn, tn + fp, tn + fn), _ClassCounts(tp, tp + fn, tp + fp)


def _group_columns(confusion_counts: DataFrame) -> list[str]:
    return [name for name in confusion_counts.columns if name not in CONFUSION_CELLS]

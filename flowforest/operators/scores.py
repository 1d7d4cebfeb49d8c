"""Evaluation of each run's stored scores, independent of the threshold used for its predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    rint,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from flowforest.functions.columns import is_binary_label, ratio, stored_score
from flowforest.operators.isotonic import isotonic_fit
from flowforest.operators.ordering import with_running_totals
from flowforest.schema import ATTACK, NORMAL

_SMALLEST_PROBABILITY = 1e-15


def select_labelled_scores(outputs: DataFrame) -> DataFrame:
    """Select ``run_id``, ``label`` and ``score`` from outputs with a label of 0 or 1 and a valid score."""
    scores = outputs.filter(is_binary_label("label")).select(
        "run_id", "label", stored_score().alias("score")
    )
    return scores.filter(col("score").isNotNull())


def compute_ranking_metrics(outputs: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC and average precision for each run."""
    normals_below = col("normals_upto") - col("normals")
    attacks_at_or_above = col("attacks_total") - col("attacks_upto") + col("attacks")
    precision = attacks_at_or_above / (
        attacks_at_or_above + col("normals_total") - normals_below
    )
    mann_whitney_u = F.sum(col("attacks") * (normals_below + col("normals") / 2))
    return (
        _cumulative_counts(outputs)
        .groupBy("run_id")
        .agg(
            F.sum("attacks").alias("attack_rows"),
            F.sum("normals").alias("normal_rows"),
            try_divide(
                mann_whitney_u, F.sum("attacks").cast("double") * F.sum("normals")
            ).alias("roc_auc"),
            try_divide(F.sum(col("attacks") * precision), F.sum("attacks")).alias(
                "average_precision"
            ),
        )
    )


def threshold_sweep(outputs: DataFrame) -> DataFrame:
    """Compute each run's confusion counts and rates when alerting on scores above 0%, 1%, ... 100%."""
    nearest_percent = rint(col("score") * 100)
    ceiling_percent = (
        nearest_percent + (col("score") > nearest_percent / 100).cast("int")
    ).cast("int")
    bin_counts = _class_counts(
        select_labelled_scores(outputs).withColumn("percent", ceiling_percent),
        "percent",
    )
    # At most 101 map entries per run, counting the rows that become predicted negatives at each threshold.
    counts_by_percent = map_from_entries(
        collect_list(struct("percent", struct("attacks", "normals")))
    )
    thresholds = (
        bin_counts.groupBy("run_id")
        .agg(
            counts_by_percent.alias("silenced"),
            F.sum("attacks").alias("attacks"),
            F.sum("normals").alias("normals"),
        )
        .withColumn("threshold_percent", explode(sequence(lit(0), lit(100))))
    )

    def count_predicted_negatives(class_field: str) -> Column:
        bin_count = coalesce(
            try_element_at("silenced", "threshold_percent")[class_field], lit(0)
        )
        return F.sum(bin_count).over(
            Window.partitionBy("run_id").orderBy("threshold_percent")
        )

    confusion_counts = thresholds.select(
        "run_id",
        "threshold_percent",
        (col("attacks") - count_predicted_negatives("attacks")).alias("tp"),
        (col("normals") - count_predicted_negatives("normals")).alias("fp"),
        count_predicted_negatives("attacks").alias("fn"),
        count_predicted_negatives("normals").alias("tn"),
    )
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    return confusion_counts.withColumns(
        {
            "attack_precision": ratio(tp, tp + fp),
            "attack_recall": ratio(tp, tp + fn),
            "false_alarm_rate": ratio(fp, fp + tn),
        }
    )


def budget_thresholds(
    outputs: DataFrame, budgets_per_mille: Sequence[int] = (1, 10, 50)
) -> DataFrame:
    """For each run and false alarm rate budget, find the lowest observed score that meets it as a threshold."""
    candidates = (
        _cumulative_counts(outputs)
        .filter("attacks_total > 0 AND normals_total > 0")
        .withColumn("budget_per_mille", explode(lit(list(budgets_per_mille))))
        .filter(
            "1000 * (normals_total - normals_upto) <= budget_per_mille * normals_total"
        )
    )
    # Alert counts never increase with the threshold, so the lowest threshold has the most true and false positives.
    true_positives = F.max(col("attacks_total") - col("attacks_upto"))
    return candidates.groupBy("run_id", "budget_per_mille").agg(
        F.min("score").alias("threshold"),
        F.max(col("normals_total") - col("normals_upto")).alias("false_alarms"),
        true_positives.alias("detected_rows"),
        (true_positives / F.max("attacks_total")).alias("recall"),
    )


def calibration_report(outputs: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the mean score, observed attack rate, Brier score and log loss per run and score bin."""
    score, label = col("score"), col("label")
    bin_no = least(floor(score * num_bins), lit(num_bins - 1)).cast("int")
    true_class_probability = when(label == ATTACK, score).otherwise(1 - score)
    return (
        select_labelled_scores(outputs)
        .groupBy("run_id", bin_no.alias("bin_no"))
        .agg(
            count("*").alias("row_count"),
            avg(score).alias("mean_score"),
            avg(label).alias("attack_rate"),
            avg((score - label) * (score - label)).alias("brier"),
            avg(
                -log(greatest(true_class_probability, lit(_SMALLEST_PROBABILITY)))
            ).alias("log_loss"),
        )
    )


def calibrate(outputs: DataFrame) -> DataFrame:
    """Map each run's distinct scores to calibrated attack probabilities using isotonic regression."""
    points = _class_counts(select_labelled_scores(outputs), "score").selectExpr(
        "run_id AS series",
        "score AS x",
        "attacks + normals AS weight",
        "attacks AS hits",
    )
    return isotonic_fit(points).selectExpr(
        "series AS run_id",
        "x AS score",
        "weight AS row_count",
        "hits AS attack_rows",
        "fitted AS calibrated",
    )


def _class_counts(scores: DataFrame, group_col: str) -> DataFrame:
    return scores.groupBy("run_id", group_col).agg(
        count_if(col("label") == ATTACK).alias("attacks"),
        count_if(col("label") == NORMAL).alias("normals"),
    )


def _cumulative_counts(outputs: DataFrame) -> DataFrame:
    return with_running_totals(
        _class_counts(select_labelled_scores(outputs), "score"),
        ["run_id"],
        "score",
        ["attacks", "normals"],
    )

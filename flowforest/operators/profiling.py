"""Feature profiling: distributions, relationships with the label, and drift over time."""

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    lit,
    percentile_approx,
    posexplode,
    stddev_samp,
    struct,
    timestamp_seconds,
    when,
)

from flowforest.functions.arrays import columns_to_array
from flowforest.functions.columns import (
    DAY,
    to_decimal,
    feature_name,
    is_binary_label,
    time_bucket,
    utc_date,
)
from flowforest.functions.numbers import is_finite
from flowforest.operators.cleaning import cast_numeric, filter_scorable
from flowforest.operators.moments import compute_moments
from flowforest.operators.ordering import exact_quantiles, compute_pruned_running_counts
from flowforest.runtime import checkpoint, create_small_dataframe
from flowforest.schema import ATTACK, CLASSES, FEATURES, NORMAL

_DRIFT_BINS = 10
_SMALLEST_BIN_SHARE = 0.0001


def unpivot_features(sessions: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot to one row per finite feature value, with ``id_cols``, ``feature_index`` and ``value``."""
    values = posexplode(columns_to_array()).alias("feature_index", "value")
    return (
        cast_numeric(sessions, FEATURES)
        .select(*id_cols, values)
        .filter(is_finite("value"))
    )


def feature_statistics(sessions: DataFrame) -> DataFrame:
    """Compute count, zero count, min, max, mean and standard deviation for each feature and class."""
    statistics = (
        unpivot_features(sessions.filter(is_binary_label("label")), "label")
        .groupBy("feature_index", "label")
        .agg(
            count("*").alias("value_count"),
            count_if(col("value") == 0).alias("zero_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("stddev_value"),
        )
    )
    feature_label_pairs = create_small_dataframe(
        sessions.sparkSession,
        [
            (index, name, label)
            for index, name in enumerate(FEATURES)
            for label in CLASSES
        ],
        "feature_index int, feature string, label int",
    )
    return (
        feature_label_pairs.join(statistics, ["feature_index", "label"], "left")
        .select("feature", *statistics.columns[1:])
        .fillna(0, ["value_count", "zero_count"])
    )


def feature_quantiles(
    sessions: DataFrame, num_bins: int = 32, relative_error: float = 0.0005
) -> DataFrame:
    """Compute equal-frequency bin edges for each feature, with a rank error of at most ``relative_error``."""
    quantiles = percentile_approx(
        "value", [k / num_bins for k in range(1, num_bins)], int(1 / relative_error)
    )
    return (
        unpivot_features(sessions)
        .groupBy("feature_index")
        .agg(quantiles.alias("cuts"), count("*").alias("value_count"))
        .select(
            feature_name("feature_index").alias("feature"),
            posexplode("cuts"),
            "value_count",
        )
        .selectExpr("feature", "pos + 1 AS cut_no", "col AS cut_value", "value_count")
    )


def feature_correlations(sessions: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the features and label; null if either column is constant."""
    columns = (*FEATURES, "label")
    moments = compute_moments(
        cast_numeric(
            filter_scorable(sessions.filter(is_binary_label("label")), rounded=False),
            ["label"],
        ),
        columns,
    )
    correlation = moments.correlation
    has_variance = moments.varies
    return create_small_dataframe(
        sessions.sparkSession,
        [
            (
                columns[a],
                columns[b],
                moments.count,
                correlation[a, b] if has_variance[a] and has_variance[b] else None,
            )
            for a, b in combinations(range(len(columns)), 2)
        ],
        "column_a string, column_b string, row_count bigint, correlation double",
    )


def principal_components(examples: DataFrame, num_components: int = 20) -> DataFrame:
    """Compute the leading principal components of the standardised features.

    Each component's sign is chosen so that its largest-magnitude loading is positive.
    """
    moments = compute_moments(examples, FEATURES)
    non_constant_indices = np.flatnonzero(moments.varies)
    eigenvalues, eigenvectors = np.linalg.eigh(
        moments.correlation[np.ix_(non_constant_indices, non_constant_indices)]
    )
    components = []
    for component_no, index in enumerate(
        np.argsort(-eigenvalues)[:num_components], start=1
    ):
        eigenvector = eigenvectors[:, index]
        loadings = np.zeros(len(FEATURES))
        loadings[non_constant_indices] = eigenvector * np.sign(
            eigenvector[np.abs(eigenvector).argmax()]
        )
        variance = max(eigenvalues[index], 0.0)
        components.append(
            (
                component_no,
                variance,
                variance / len(non_constant_indices),
                loadings.tolist(),
            )
        )
    schema = "component_no int, component_variance double, explained_share double, loadings array<double>"
    return create_small_dataframe(examples.sparkSession, components, schema)


def best_single_splits(sessions: DataFrame) -> DataFrame:
    """Find each feature's threshold with the largest gap between the class CDFs (Kolmogorov-Smirnov statistic).

    The gap at a histogram bucket's upper edge is known exactly, and the gap inside it is bounded by
    its counts. Only buckets whose upper bound reaches the best known gap are searched value by value.
    """

    def scaled_cdf_gap(normals_expr: str, attacks_expr: str) -> Column:
        """Return the normal CDF minus the attack CDF, multiplied by both class sizes."""
        return to_decimal(expr(normals_expr)) * to_decimal(
            "attacks_total"
        ) - to_decimal(expr(attacks_expr)) * to_decimal("normals_total")

    def filter_candidate_buckets(buckets: DataFrame) -> DataFrame:
        normals_upto = "normals_before + normals"
        attacks_upto = "attacks_before + attacks"
        best_known_gap = F.max(F.abs(scaled_cdf_gap(normals_upto, attacks_upto))).over(
            Window.partitionBy("feature_index")
        )
        upper_bound = greatest(
            scaled_cdf_gap(normals_upto, "attacks_before"),
            -scaled_cdf_gap("normals_before", attacks_upto),
        )
        with_both_classes = buckets.filter("normals_total > 0 AND attacks_total > 0")
        return with_both_classes.withColumn("known", best_known_gap).filter(
            upper_bound >= col("known")
        )

    thresholds = compute_pruned_running_counts(
        unpivot_features(sessions.filter(is_binary_label("label")), "label"),
        ["feature_index"],
        {
            "normals": count_if(col("label") == NORMAL),
            "attacks": count_if(col("label") == ATTACK),
        },
        filter_candidate_buckets,
    ).withColumn("gap", scaled_cdf_gap("normals_upto", "attacks_upto"))
    candidate = struct(
        (-F.abs("gap")).alias("order"),
        col("value").alias("threshold"),
        (
            F.abs("gap").cast("double") / col("normals_total") / col("attacks_total")
        ).alias("separation"),
        when(col("gap") < 0, "below").otherwise("above").alias("attack_side"),
        col("normals_upto").alias("normal_below"),
        col("attacks_upto").alias("attack_below"),
    )
    best_splits = thresholds.groupBy("feature_index").agg(
        F.min(candidate).alias("best")
    )
    return best_splits.select(
        feature_name("feature_index").alias("feature"), "best.*"
    ).drop("order")


def feature_drift(sessions: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compute each feature's population stability index (PSI) for every day after the baseline period.

    The baseline covers the first ``baseline_days`` days, and its deciles define the bins.
    """
    first_day = sessions.agg(F.min(time_bucket("stime", DAY))).first()[0] or 0
    baseline_end = timestamp_seconds(lit((first_day + baseline_days) * DAY))
    baseline = unpivot_features(sessions.filter(col("stime") < baseline_end))
    bin_edges = (
        exact_quantiles(baseline, ["feature_index"], range(1, _DRIFT_BINS), _DRIFT_BINS)
        .groupBy("feature_index")
        .agg(collect_list("value").alias("edges"))
    )
    bin_no = " + ".join(
        f"IF(get(edges, {index}) < value, 1, 0)" for index in range(_DRIFT_BINS - 1)
    )
    post_baseline_date = when(col("stime") >= baseline_end, utc_date("stime"))
    dated_sessions = sessions.filter(col("stime").isNotNull()).withColumn(
        "session_date", post_baseline_date
    )
    # Bin edges are safe to broadcast: one row of at most nine values per feature. A null date marks the baseline.
    histograms = checkpoint(
        unpivot_features(dated_sessions, "session_date")
        .join(broadcast(bin_edges), "feature_index")
        .groupBy("feature_index", "session_date", expr(bin_no).alias("bin_no"))
        .count()
        .groupBy("feature_index", "session_date")
        .agg(
            expr("map_from_entries(collect_list(struct(bin_no, count))) AS bins"),
            F.sum("count").alias("total"),
        )
        .selectExpr(
            "feature_index",
            "session_date",
            "total AS value_count",
            f"""transform(sequence(0, {_DRIFT_BINS - 1}), bin_no ->
                    greatest(try_element_at(bins, bin_no) / total, {_SMALLEST_BIN_SHARE}D)) AS shares""",
        )
    )
    baseline_shares = histograms.filter("session_date IS NULL").selectExpr(
        "feature_index", "shares AS expected"
    )
    stability_index = expr(
        "aggregate(zip_with(shares, expected, (a, b) -> (a - b) * ln(a / b)), 0D, (total, term) -> total + term)"
    )
    return (
        histograms.filter("session_date IS NOT NULL")
        .join(baseline_shares, "feature_index")
        .select(
            "session_date",
            feature_name("feature_index").alias("feature"),
            "value_count",
            stability_index.alias("stability_index"),
        )
    )

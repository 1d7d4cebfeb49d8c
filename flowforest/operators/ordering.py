"""Exact row numbers, running totals and quantiles without shuffling a whole group into one partition.

A window partitioned by run or feature would sort all of its rows in a single task. Instead, rows are
range-partitioned and summed per range, and only the range totals go through such a window.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    log,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from flowforest.runtime import broadcast_if_small, checkpoint, create_small_dataframe

RANGE_COLUMN = "range_no"

# Buckets are about 0.8% wide. The logarithm of a positive double lies between -745 and 710, so
# all doubles fall in fewer than 400,000 buckets.
_BUCKETS_PER_LOG_UNIT = 128
_LOG_OFFSET = 746


def range_partition(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` into sorted partitions of similar size and add the partition ID as ``range_no``.

    Range bounds come from sampling, so checkpoint the result before reusing it.
    """
    return (
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn(RANGE_COLUMN, spark_partition_id())
    )


def with_global_row_number(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add ``position``, a 1-based global row number ordered by ``order_cols``."""
    partitioned = checkpoint(
        range_partition(df, order_cols).withColumn(
            "position", monotonically_increasing_id()
        )
    )
    # There is only one row per partition, so this is safe to collect and broadcast.
    partition_stats = sorted(
        partitioned.groupBy(RANGE_COLUMN).agg(count("*"), F.max("position")).collect()
    )
    end_positions = accumulate(size for _, size, _ in partition_stats)
    offsets = [
        (partition_id, end - max_id)
        for (partition_id, _, max_id), end in zip(
            partition_stats, end_positions, strict=True
        )
    ]
    joined = partitioned.join(
        broadcast(
            create_small_dataframe(
                df.sparkSession, offsets, f"{RANGE_COLUMN} int, shift bigint"
            )
        ),
        RANGE_COLUMN,
    )
    return joined.withColumn("position", col("position") + col("shift")).drop(
        RANGE_COLUMN, "shift"
    )


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add an inclusive running total ``<col>_upto`` and a group total ``<col>_total`` for each of ``sum_cols``.

    ``order_col`` must be unique within each group, and ``group_cols`` must not contain nulls.
    """
    partitioned = checkpoint(range_partition(df, [*group_cols, order_col]))
    partition_sums = partitioned.groupBy(*group_cols, RANGE_COLUMN).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets = _with_offsets(partition_sums, group_cols, RANGE_COLUMN, sum_cols).drop(
        *sum_cols
    )
    running_window = (
        Window.partitionBy(*group_cols, RANGE_COLUMN)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(offsets, [*group_cols, RANGE_COLUMN])
        .withColumns(
            {
                f"{name}_upto": col(f"{name}_before") + F.sum(name).over(running_window)
                for name in sum_cols
            }
        )
        .select(
            *df.columns,
            *(f"{name}_{suffix}" for name in sum_cols for suffix in ("upto", "total")),
        )
    )


def compute_pruned_running_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    count_exprs: Mapping[str, Column],
    bucket_filter: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute running counts over the distinct finite values of ``value``, for selected buckets only.

    A first pass reduces each group to a histogram of bounded size. For each aggregate in
    ``count_exprs``, a bucket has ``<count>``, ``<count>_before`` and ``<count>_total``.
    ``bucket_filter`` selects the candidate buckets, and only their values are shuffled. The result
    has the exact ``<count>``, ``<count>_upto`` and ``<count>_total`` for each of those values.
    """
    count_cols = list(count_exprs)
    aggregates = [aggregate.alias(name) for name, aggregate in count_exprs.items()]
    bucket_key = [*group_cols, "bucket"]
    bucketed = df.withColumn("bucket", _magnitude_bucket(col("value")))
    histogram = _with_offsets(
        bucketed.groupBy(*bucket_key).agg(*aggregates), group_cols, "bucket", count_cols
    )
    candidate_buckets = broadcast_if_small(
        bucket_filter(histogram).select(*histogram.columns).drop(*count_cols)
    )
    value_counts = (
        bucketed.join(candidate_buckets, bucket_key, "left_semi")
        .groupBy(*bucket_key, "value")
        .agg(*aggregates)
    )
    return (
        with_running_totals(value_counts, bucket_key, "value", count_cols)
        .drop(*(f"{name}_total" for name in count_cols))
        .join(candidate_buckets, bucket_key)
        .withColumns(
            {
                f"{name}_upto": col(f"{name}_before") + col(f"{name}_upto")
                for name in count_cols
            }
        )
        .drop("bucket", *(f"{name}_before" for name in count_cols))
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    quantile_indices: Sequence[int],
    num_bins: int,
) -> DataFrame:
    """Return the distinct exact quantile values of each group.

    In a group of n rows, each k in ``quantile_indices`` selects the ceil(k * n / num_bins)-th smallest value.
    """

    def contains_quantile(lower_rank: str, upper_rank: str) -> str:
        return " OR ".join(
            f"(({lower_rank}) * {num_bins} < {k} * rows_total AND {k} * rows_total <= ({upper_rank}) * {num_bins})"
            for k in quantile_indices
        )

    running_counts = compute_pruned_running_counts(
        df,
        group_cols,
        {"rows": count("*")},
        lambda buckets: buckets.filter(
            contains_quantile("rows_before", "rows_before + rows")
        ),
    )
    return running_counts.filter(
        contains_quantile("rows_upto - rows", "rows_upto")
    ).select(*group_cols, "value")


def _magnitude_bucket(value: Column) -> Column:
    """Return a log-scale bucket number that is non-decreasing in ``value``."""
    magnitude = floor((log(F.abs(value)) + _LOG_OFFSET) * _BUCKETS_PER_LOG_UNIT)
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def _with_offsets(
    df: DataFrame, group_cols: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add an exclusive running total ``<col>_before`` and a group total ``<col>_total`` for each of ``sum_cols``.

    ``df`` must have a bounded number of rows per group.
    """
    ordered_window = Window.partitionBy(*group_cols).orderBy(order_col)
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = {
        f"{name}_before": F.sum(name).over(running_window) - col(name)
        for name in sum_cols
    }
    return df.withColumns(
        offsets | {f"{name}_total": F.sum(name).over(group_window) for name in sum_cols}
    )

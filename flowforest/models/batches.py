"""Helpers for applying a vectorised function to the features of each Arrow batch inside Spark tasks.

The function receives a matrix with one row per feature and one column per session.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StructField, StructType

from flowforest.functions.arrays import as_matrix
from flowforest.schema import ATTACK, FEATURES


def with_computed_columns(
    sessions: DataFrame,
    keep_cols: Sequence[str],
    compute_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Return ``keep_cols`` plus the double columns ``output_cols``, computed from the features by ``compute_fn``."""

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [*batch.select(keep_cols).columns, *compute_fn(as_matrix(batch))],
                [*keep_cols, *output_cols],
            )

    schema = StructType(
        [sessions.schema[c] for c in keep_cols]
        + [StructField(c, DoubleType()) for c in output_cols]
    )
    return sessions.select(*dict.fromkeys([*keep_cols, *FEATURES])).mapInArrow(
        append_columns, schema
    )


def aggregate_batch_counts(
    sessions: DataFrame,
    count_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    num_rows: int,
    output_cols: Sequence[str],
    rebatch_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
) -> DataFrame:
    """Sum the count matrices returned by ``count_fn(values, is_attack)`` across all batches.

    Each matrix has ``num_rows`` rows, indexed by ``position``, and the columns ``output_cols``. Each task
    emits one partial aggregate, so the shuffle size is independent of its session count. ``rebatch_fn``
    optionally rearranges a partition's batches before counting.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((num_rows, len(output_cols)), np.int64)
        for batch in rebatch_fn(batches):
            total += count_fn(
                as_matrix(batch),
                batch.column("is_attack").to_numpy(zero_copy_only=False),
            )
        yield pa.record_batch(
            [np.arange(num_rows), *total.T], ["position", *output_cols]
        )

    zeros = sessions.sparkSession.range(num_rows, numPartitions=1).selectExpr(
        "id AS position", *(f"0L AS {name}" for name in output_cols)
    )
    partials = sessions.select(
        (col("label") == ATTACK).alias("is_attack"), *FEATURES
    ).mapInArrow(sum_partition, zeros.schema)
    return (
        partials.union(zeros)
        .groupBy("position")
        .agg(*(F.sum(name).alias(name) for name in output_cols))
    )


def in_a_ring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's batches with a one-row overlap, for computing a circular lag.

    Each batch after the first is prefixed with the preceding row. A final two-row batch wraps around
    from the partition's last row to its first.
    """
    first_row = last_row = None
    for batch in batches:
        yield batch if last_row is None else pa.concat_batches([last_row, batch])
        first_row = batch[:1] if first_row is None else first_row
        last_row = batch[-1:]
    if first_row is not None:
        yield pa.concat_batches([last_row, first_row])

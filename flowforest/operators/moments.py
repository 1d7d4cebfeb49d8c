"""Single-pass computation of means and covariances across many columns."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from flowforest.functions.arrays import as_matrix

_PARTIAL_MOMENT_TYPES = {
    "a": "bigint",
    "b": "bigint",
    "n": "bigint",
    "mean_a": "double",
    "mean_b": "double",
    "scatter": "double",
}


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (sums of products of deviations from the means)."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the non-constant columns."""
        return np.diag(self.scatter) > 0

    @property
    def stddev(self) -> np.ndarray:
        """Sample standard deviation of each column, or 0 with fewer than two rows."""
        return np.sqrt(np.diag(self.scatter) / max(self.count - 1, 1))

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlation matrix. Entries for constant columns are 0, including on the diagonal."""
        norms = np.where(self.varies, np.sqrt(np.diag(self.scatter)), np.inf)
        return np.clip(self.scatter / np.outer(norms, norms), -1, 1)


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of ``columns``, which must contain finite doubles.

    Partial moments are computed per partition, then merged per column pair. Both stages shift
    their inputs by one of the input values. This avoids catastrophic cancellation when the mean
    is large relative to the spread, and gives constant columns a variance of exactly 0.
    """
    num_cols = len(columns)

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count = 0
        origin = None
        sums = np.zeros(num_cols)
        products = np.zeros((num_cols, num_cols))
        for batch in batches:
            values = as_matrix(batch, columns)
            origin = origin if count else values[:, 0]
            shifted = values - origin[:, None]
            count = count + batch.num_rows
            sums = sums + shifted.sum(axis=1)
            products = products + shifted @ shifted.T
        if count:
            mean, (a, b) = origin + sums / count, np.triu_indices(num_cols)
            scatter = products[a, b] - sums[a] * sums[b] / count
            yield pa.record_batch(
                [a, b, np.full(len(a), count), mean[a], mean[b], scatter],
                list(_PARTIAL_MOMENT_TYPES),
            )

    pair_window = Window.partitionBy("a", "b")
    pair_moments = (
        df.select(*columns)
        .mapInArrow(
            compute_partial_moments,
            ", ".join(map(" ".join, _PARTIAL_MOMENT_TYPES.items())),
        )
        .withColumns(
            {
                "origin_a": F.min("mean_a").over(pair_window),
                "origin_b": F.min("mean_b").over(pair_window),
            }
        )
        .selectExpr("*", "mean_a - origin_a AS x", "mean_b - origin_b AS y")
        .groupBy("a", "b")
        .agg(
            expr("sum(n) AS n"),
            expr("min(origin_a) + sum(n * x) / sum(n) AS mean_a"),
            expr(
                "sum(scatter) + sum(n * x * y) - sum(n * x) * sum(n * y) / sum(n) AS scatter"
            ),
        )
    )
    count, mean, scatter = 0, np.zeros(num_cols), np.zeros((num_cols, num_cols))
    for row in pair_moments.collect():
        count, mean[row.a] = row.n, row.mean_a
        scatter[row.a, row.b] = scatter[row.b, row.a] = row.scatter
    return Moments(count, mean, scatter)

"""Exact distributed isotonic regression over multiple series, none of which has to fit in one task.

The pool adjacent violators algorithm (PAVA) gives the same fit regardless of merge order. Each range
partition is therefore pooled independently, and the resulting blocks are merged over progressively wider
ranges. Blocks have strictly increasing rates, so n rows produce at most about n^(2/3) blocks.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, floor, last

from flowforest.operators.ordering import RANGE_COLUMN, range_partition
from flowforest.runtime import checkpoint

_BLOCK_COLUMNS = ["series", "span", "x", "first_range", "last_range", "weight", "hits"]


def isotonic_fit(points: DataFrame, fan_in: int = 64) -> DataFrame:
    """Add ``fitted``, the non-decreasing function of ``x`` that best fits the rates ``hits / weight``.

    ``points`` has one row per ``series`` and ``x``, with integer ``weight`` and ``hits`` columns.
    """
    partitioned_df = checkpoint(range_partition(points, ["series", "x"]))
    blocks = _pool_adjacent_blocks(
        partitioned_df.select(
            "series", RANGE_COLUMN, "x", RANGE_COLUMN, RANGE_COLUMN, "weight", "hits"
        ).toDF(*_BLOCK_COLUMNS)
    )
    max_span_id = partitioned_df.agg(F.max(RANGE_COLUMN)).first()[0]
    while max_span_id:
        max_span_id //= fan_in
        regrouped_df = blocks.withColumn("span", floor(col("span") / fan_in))
        blocks = _pool_adjacent_blocks(
            regrouped_df.repartition("series", "span").sortWithinPartitions(
                "series", "span", "x"
            )
        )

    # Emit each block's rate at its first x in every range it covers, then forward-fill it onto the points.
    block_rates = blocks.selectExpr(
        "series",
        "x",
        "hits / weight AS fitted",
        f"explode(sequence(first_range, last_range)) AS {RANGE_COLUMN}",
    )
    fill_window = Window.partitionBy("series", RANGE_COLUMN).orderBy(
        "x", asc_nulls_last("fitted")
    )
    return (
        partitioned_df.unionByName(block_rates, allowMissingColumns=True)
        .withColumn("fitted", last("fitted", ignorenulls=True).over(fill_window))
        .where(col("weight").isNotNull())
        .drop(RANGE_COLUMN)
    )


def _pool_adjacent_blocks(blocks: DataFrame) -> DataFrame:
    """Merge adjacent, pre-sorted blocks within each series and span until their rates are strictly increasing."""

    def pool_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pooled = None
        for batch in batches:
            pooled = _pool_adjacent_violators(pd.concat([pooled, batch]))
        if pooled is not None:
            yield pooled

    return blocks.mapInPandas(pool_partition, blocks.schema)


def _pool_adjacent_violators(blocks: pd.DataFrame) -> pd.DataFrame:
    """Run vectorised PAVA, where each pass merges every run of blocks with non-increasing rates."""
    group_ids = blocks.groupby(["series", "span"], sort=False).ngroup().to_numpy()
    block_starts = np.arange(len(blocks))
    weight = blocks.weight.to_numpy()
    hits = blocks.hits.to_numpy()
    while not (
        is_run_start := np.append(
            True, (np.diff(group_ids[block_starts]) != 0) | (np.diff(hits / weight) > 0)
        )
    ).all():
        run_starts = np.flatnonzero(is_run_start)
        block_starts = block_starts[run_starts]
        weight = np.add.reduceat(weight, run_starts)
        hits = np.add.reduceat(hits, run_starts)
    last_range = np.maximum.reduceat(blocks.last_range.to_numpy(), block_starts)
    return blocks.iloc[block_starts].assign(
        last_range=last_range, weight=weight, hits=hits
    )

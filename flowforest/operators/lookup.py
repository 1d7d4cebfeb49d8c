"""A lookup join that salts hot keys to handle data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when, xxhash64

from flowforest.runtime import get_shuffle_partitions

_SALT_COLUMN = "_salt"
_SALTS_PER_PARTITION = 8


def look_up(
    rows: DataFrame, table: DataFrame, key: Sequence[str], spread_by: str
) -> DataFrame:
    """Left join ``rows`` to the lookup ``table``, which must be unique on the join ``key``.

    A first pass over the key columns finds the hot keys, including null. Only rows with a hot key are
    salted, by hashing ``spread_by``, a column that varies within a key, and only the matching rows of
    ``table`` are replicated. Unlike adaptive skew join handling, this also works when ``table`` is an
    aggregate on the same key.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    num_salts = _SALTS_PER_PARTITION * num_partitions
    key_hash = xxhash64(
        *(col(name).try_cast(rows.schema[name].dataType) for name in key)
    )
    is_hot_key = key_hash.isin(_find_hot_keys(rows, key_hash, 2 * num_partitions))
    salted_df = rows.withColumn(
        _SALT_COLUMN,
        when(is_hot_key, pmod(F.hash(spread_by), lit(num_salts))).otherwise(0),
    )
    replicated_df = table.withColumn(
        _SALT_COLUMN,
        explode(sequence(lit(0), when(is_hot_key, num_salts - 1).otherwise(0))),
    )
    lookup_columns = [name for name in table.columns if name not in key]
    return salted_df.join(replicated_df, [*key, _SALT_COLUMN], "left").select(
        *rows.columns, *lookup_columns
    )


def _find_hot_keys(
    rows: DataFrame, key_expr: Column, threshold_divisor: int
) -> list[int]:
    """Return the keys found in more than ``1 / threshold_divisor`` of the rows.

    The result always has fewer than ``threshold_divisor`` keys.
    """
    key_counts = rows.groupBy(key_expr).count()
    return [
        hot_key
        for hot_key, _ in key_counts.filter(
            col("count") * threshold_divisor > key_counts.agg(F.sum("count")).scalar()
        ).collect()
    ]

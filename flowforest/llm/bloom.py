"""A Bloom filter implemented as a broadcast table, with a bounded size regardless of the number of values."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# Offsets of the three 6-bit hash fields that select a value's bit positions, above the bits used for its word index.
_HASH_BIT_SHIFTS = (46, 52, 58)


def bloom_semi_join(
    probe_df: DataFrame, build_df: DataFrame, join_key: str, max_words: int = 2**22
) -> DataFrame:
    """Return the rows of ``probe_df`` whose ``join_key`` occurs in ``build_df``, plus a few false positives.

    Matching is null-safe. Each key sets three bits in one of ``max_words`` 64-bit words, and only non-zero words
    are broadcast. At five keys per word, the false positive rate is below 2%.
    """
    key_hash = xxhash64(join_key)
    word_idx = pmod(key_hash, lit(max_words))
    # Shifting a bigint uses only the lowest six bits of the shift amount, so no masking is needed.
    shifts = (
        shiftrightunsigned(key_hash, offset).cast("int") for offset in _HASH_BIT_SHIFTS
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("bigint"), shift) for shift in shifts),
    )
    filter_df = build_df.groupBy(word_idx.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    might_contain = (word_idx == col("filter_word")) & (
        bitwise_not("filter_bits").bitwiseAND(mask) == 0
    )
    return probe_df.join(broadcast(filter_df), might_contain, "left_semi")

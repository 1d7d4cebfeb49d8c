"""Word tokenisation of Arrow batches, for operators that process text in Python workers."""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Byte translation tables applied before splitting on ASCII whitespace. Non-ASCII bytes are left unchanged.
IDENTITY_BYTE_MAP = bytes(range(256))
LOWERCASE_BYTE_MAP = IDENTITY_BYTE_MAP.lower()
ALPHANUMERIC_BYTE_MAP = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_lowercase + string.digits
        else ord(" ")
    )
    for byte in LOWERCASE_BYTE_MAP
)

SLICE_BYTES = 16 * 1024 * 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless already configured; the JVM and Python each hold several copies of a batch."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices that split a string array into chunks of about ``max_bytes``, to limit memory usage."""
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = (np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1).tolist()
    yield from map(slice, [0, *boundaries], [*boundaries, len(values)])
    # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, bytes]:
    """Return the n + 1 boundary offsets and concatenated bytes of n strings. Nulls are treated as empty."""
    values = values.cast(pa.binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return bounds - bounds[0], data[bounds[0] : bounds[-1]].to_pybytes()


def split_words(texts: pa.Array, byte_map: bytes) -> pa.ListArray:
    """Normalise each text with ``byte_map`` and split it into words. Nulls produce empty lists."""
    offsets, data = offsets_and_bytes(texts)
    normalised = pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(data.translate(byte_map))
    )
    trimmed = pc.ascii_trim_whitespace(normalised)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return pa.ListArray.from_arrays(words.offsets, words.values)


def map_word_lists(
    text: Column,
    byte_map: bytes,
    compute_fn: Callable[[pa.ListArray], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Tokenise ``text`` and apply ``compute_fn`` to batches of word lists in an Arrow UDF."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute_fn(split_words(texts[chunk], byte_map))
                for chunk in iter_slices(texts, slice_bytes)
            ]
        )

    return arrow_udf(apply, result_type)(text)


class DistinctWords:
    """Dictionary-encoded word lists, so expensive operations run once per distinct word rather than per occurrence."""

    def __init__(self, word_lists: pa.ListArray):
        encoded = word_lists.flatten().dictionary_encode()
        self.words: pa.StringArray = encoded.dictionary
        self.occurrences: np.ndarray = encoded.indices.to_numpy()
        self.text_bounds: np.ndarray = word_lists.offsets.to_numpy().astype(np.int64)

    @property
    def words_per_text(self) -> np.ndarray:
        return np.diff(self.text_bounds)

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one per distinct word) over the word occurrences in each text."""
        sums = np.add.reduceat(
            np.append(word_values[self.occurrences], 0), self.text_bounds[:-1]
        )
        return np.where(self.words_per_text > 0, sums, 0)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )

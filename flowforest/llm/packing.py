"""Packing documents into training sequences that each have the same source mixture.

Each source's documents form a queue in seeded random order. Deficit round-robin interleaves the queues into
one token stream, which is split into sequences. Each document's queue offset is computed with a two-level
prefix sum, so even a source that dominates the corpus is distributed across all tasks.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    rpad,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from flowforest.errors import InputError
from flowforest.llm.round_robin import DeficitRoundRobin
from flowforest.llm.tokenizing import DocumentEncoder, as_binary
from flowforest.llm.words import offsets_and_bytes, iter_slices
from flowforest.runtime import checkpoint, get_shuffle_partitions

ID_TYPE = np.dtype("<u4")

_BUCKETS_PER_PARTITION = 8
_SLICE_BYTES = 4 * 1024 * 1024
_DOCUMENT_FIELDS = ["doc_id", "source", "doc_tokens"]
_PIECE_FIELDS = ["start", "length", "sequence_id", "offset"]


def pack_documents(
    documents: DataFrame,
    encoder: DocumentEncoder,
    window: int = 2048,
    shares: Mapping[str, float] | None = None,
    min_turn: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Split documents (``doc_id``, ``source``, ``text``) into pieces packed into sequences of ``window`` tokens.

    Each piece has ``doc_id``, ``source``, ``doc_tokens``, ``start`` (within the document), ``length``,
    ``sequence_id``, ``offset`` (within the sequence) and ``ids`` (token ids as little-endian uint32). Only the last
    sequence can be partially filled, and the result is independent of partitioning.

    ``shares`` sets a source's target fraction of every sequence until that source is exhausted. Unlisted sources
    split the remainder in proportion to their size, so by default each sequence matches the corpus mixture. The null
    source and unlisted sources with less than ``min_turn / window`` of all tokens share one queue, which bounds the
    number of queues and avoids tiny pieces.

    Null or empty text encodes to just the end token, and long text spans as many sequences as needed. Every row is
    packed, including duplicates and rows with null ids. Empty input produces no pieces. Other columns are ignored.
    """
    shares = dict(shares or {})
    if (
        window < 1
        or min_turn < 1
        or min(shares.values(), default=0) < 0
        or sum(shares.values()) > 1 + 1e-9
    ):
        raise InputError(
            "the window and turns need at least one token, and shares must be parts of a whole"
        )
    n_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(documents.sparkSession)
    encoded = checkpoint(
        documents.select(
            "doc_id",
            col("source").cast("string"),
            encoder.ids(col("text")).alias("ids"),
        )
        .withColumn(
            "doc_tokens",
            (octet_length("ids") / encoder.id_type.itemsize).cast("bigint"),
        )
        .withColumn(
            "draw", shiftrightunsigned(xxhash64(lit(seed), "doc_id", "ids"), 32)
        )
        .withColumn("bucket", shiftright(col("draw") * n_buckets, 32))
    )
    bucket_sizes = checkpoint(
        encoded.groupBy("source", "bucket").agg(F.sum("doc_tokens").alias("tokens"))
    )
    queue_tokens = _count_tokens_per_queue(
        bucket_sizes, list(shares), min_turn / window
    )
    schedule = DeficitRoundRobin(
        list(queue_tokens.values()), _weights(queue_tokens, shares), window
    )
    queued = _with_queue_offsets(
        encoded, bucket_sizes, _queue_number(list(queue_tokens))
    )
    stored_type = encoder.id_type

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["ids"], _SLICE_BYTES):
                yield _pieces(batch[row_slice], stored_type, schedule, window)

    schema_df = encoded.select(
        *_DOCUMENT_FIELDS,
        *(col("doc_tokens").alias(name) for name in _PIECE_FIELDS),
        "ids"
    )
    return queued.mapInArrow(split_into_pieces, schema_df.schema)


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``ids`` padded to ``window``, and ``pieces``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    token_ids = aggregate(
        col("pieces")["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            rpad(
                token_ids,
                window * ID_TYPE.itemsize,
                lit(np.array(pad_id, ID_TYPE).tobytes()),
            ).alias("ids"),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )


def _count_tokens_per_queue(
    bucket_sizes: DataFrame, listed_sources: list[str], min_share: float
) -> dict[str | None, int]:
    """Count tokens for each source with a dedicated queue, largest first, and total the rest under ``None``."""
    total = bucket_sizes.select(F.sum("tokens")).first()[0] or 0
    by_source = (
        bucket_sizes.filter("source IS NOT NULL")
        .groupBy("source")
        .agg(F.sum("tokens").alias("tokens"))
    )
    # Safe to collect: at most 1 / min_share sources qualify in addition to the listed ones.
    rows = by_source.filter(
        col("source").isin(listed_sources) | (col("tokens") >= min_share * total)
    ).collect()
    dedicated_tokens = dict(sorted(rows, key=lambda row: (-row.tokens, row.source)))
    return dedicated_tokens | {None: total - sum(dedicated_tokens.values())}


def _weights(
    queue_tokens: Mapping[str | None, int], shares: Mapping[str, float]
) -> list[float]:
    unlisted_tokens = sum(
        tokens for source, tokens in queue_tokens.items() if source not in shares
    )
    weight_per_token = max(round(1 - sum(shares.values()), 9), 0) / max(
        unlisted_tokens, 1
    )
    return [
        shares.get(source, tokens * weight_per_token)
        for source, tokens in queue_tokens.items()
    ]


def _queue_number(sources: list[str | None]) -> Column:
    position = array_position(lit(sources).cast("array<string>"), col("source"))
    return when(position > 0, position).otherwise(len(sources)) - 1


def _with_queue_offsets(
    encoded: DataFrame, bucket_sizes: DataFrame, queue: Column
) -> DataFrame:
    """Add ``queue`` and ``queue_offset``, the count of preceding tokens in earlier buckets and the current one."""
    frame = (Window.unboundedPreceding, Window.currentRow)
    queue_window = Window.partitionBy("queue").orderBy("bucket").rowsBetween(*frame)
    bucket_window = (
        Window.partitionBy("queue", "bucket")
        .orderBy("draw", "doc_id", "source", "ids")
        .rowsBetween(*frame)
    )
    bucket_offsets = (
        bucket_sizes.groupBy(queue.alias("queue"), "bucket")
        .agg(F.sum("tokens").alias("tokens"))
        .select(
            "queue",
            "bucket",
            (F.sum("tokens").over(queue_window) - col("tokens")).alias("bucket_offset"),
        )
    )
    offset = (
        col("bucket_offset")
        + F.sum("doc_tokens").over(bucket_window)
        - col("doc_tokens")
    )
    return (
        encoded.withColumn("queue", queue)
        .join(bucket_offsets.hint("shuffle_hash"), ["queue", "bucket"])
        .select(*_DOCUMENT_FIELDS, "ids", "queue", offset.alias("queue_offset"))
    )


def _pieces(
    batch: pa.RecordBatch,
    stored_type: np.dtype,
    schedule: DeficitRoundRobin,
    window: int,
) -> pa.RecordBatch:
    """Split documents into pieces, taking one piece from every unfinished document per vectorised step."""
    queues, queue_offsets, tokens = (
        batch[name].to_numpy() for name in ("queue", "queue_offset", "doc_tokens")
    )
    rows = np.arange(len(batch))
    starts = np.zeros(len(batch), np.int64)
    piece_arrays = []
    while len(rows):
        positions, turn_remaining = schedule.locate(
            queues[rows], queue_offsets[rows] + starts
        )
        lengths = np.minimum.reduce(
            [tokens[rows] - starts, turn_remaining, window - positions % window]
        )
        piece_arrays.append(np.stack([rows, starts, lengths, positions]))
        unfinished = starts + lengths < tokens[rows]
        rows = rows[unfinished]
        starts = (starts + lengths)[unfinished]
    pieces = np.concatenate(piece_arrays, axis=1)
    rows, starts, lengths, positions = pieces[:, np.argsort(pieces[0], kind="stable")]
    ids = np.frombuffer(offsets_and_bytes(batch["ids"])[1], stored_type).astype(ID_TYPE)
    return pa.record_batch(
        [
            *batch.select(_DOCUMENT_FIELDS).take(rows).columns,
            starts,
            lengths,
            *np.divmod(positions, window),
            as_binary(ids, lengths),
        ],
        [*_DOCUMENT_FIELDS, *_PIECE_FIELDS, "ids"],
    )

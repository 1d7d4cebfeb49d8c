"""An archive of binary records, stored as seekable Zstandard bundles with a Parquet index of record locations.

Tasks read and write bundles directly through pyarrow file systems. A bundle is renamed to its final,
content-addressed name only once it is complete, so task retries are idempotent. Spark commits the index,
and only records listed in the index are part of the archive.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor
from pyspark.sql.pandas.types import from_arrow_schema

from flowforest.errors import IncompleteTableError, InputError
from flowforest.llm.seekable import SeekableFile, compress_frame, build_seek_table
from flowforest.runtime import broadcast_if_small, get_shuffle_partitions
from flowforest.sources import files

Item = TypeVar("Item")

# Record offsets are relative to the start of the decompressed frame.
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_FRAMES_PER_READ = 16


@dataclass(frozen=True)
class BundleLayout:
    """Frames roll over at ``frame_bytes`` of whole records, and bundles at ``bundle_bytes`` of compressed frames."""

    frame_bytes: int = 256 * 1024
    bundle_bytes: int = 64 * 1024 * 1024
    level: int = 3


class _Frame(NamedTuple):
    compressed: bytes
    lengths_by_id: list[tuple[str, int]]


def write_bundles(
    records: DataFrame,
    archive_dir: str,
    suffix: str,
    layout: BundleLayout = BundleLayout(),
) -> None:
    """Write ``records`` (``record_id``, binary ``record``) to ``archive_dir``, which must be new or empty."""
    spark = records.sparkSession
    if files.list_dir(spark, archive_dir):
        raise InputError(
            f"{archive_dir} is not empty, and an archive never replaces anything"
        )
    bundles_dir = files.qualify_path(spark, files.join_path(archive_dir, "bundles"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in _iter_rows(batch))
        frames = (
            _Frame(
                compress_frame(
                    b"".join(record for _, record in frame_rows), layout.level
                ),
                [(record_id, len(record)) for record_id, record in frame_rows],
            )
            for frame_rows in _batch_by_size(
                rows, lambda row: len(row[1]), layout.frame_bytes
            )
        )
        for bundle in _batch_by_size(
            frames, lambda frame: len(frame.compressed), layout.bundle_bytes
        ):
            bundle_name = _write_bundle(
                [frame.compressed for frame in bundle], bundles_dir, suffix
            )
            for frame_number, frame in enumerate(bundle):
                yield _build_index_batch(bundle_name, frame_number, frame)

    index = records.select("record_id", "record").mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(files.join_path(archive_dir, "index"))


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the index: ``record_id``, ``bundle``, ``frame``, and the ``offset`` and ``length`` within the frame."""
    if not files.exists(spark, files.join_path(archive_dir, "index", "_SUCCESS")):
        raise IncompleteTableError(f"{archive_dir} holds no finished archive")
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        files.join_path(archive_dir, "index")
    )


def read_bundles(
    spark: SparkSession, archive_dir: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Return the index rows with their ``record``, optionally filtered to ``record_id`` values in ``record_ids``.

    Only the frames containing these records are read, each once.
    """
    index = read_index(spark, archive_dir)
    bundles_dir = files.qualify_path(spark, files.join_path(archive_dir, "bundles"))
    if record_ids is not None:
        index = index.join(
            broadcast_if_small(record_ids.select("record_id").distinct()),
            "record_id",
            "left_semi",
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = files.for_python(bundles_dir)
        rows = (row for batch in batches for row in batch.to_pylist())
        for bundle_name, bundle_rows in groupby(rows, itemgetter("bundle")):
            with file_system.open_input_file(f"{path}/{bundle_name}") as file:
                bundle = SeekableFile(file)
                for frame_number, group in groupby(bundle_rows, itemgetter("frame")):
                    content, frame_rows = bundle.frame(frame_number), list(group)
                    records = [
                        content[row["offset"] : row["offset"] + row["length"]]
                        for row in frame_rows
                    ]
                    yield pa.RecordBatch.from_pylist(
                        frame_rows, _INDEX_SCHEMA
                    ).append_column("record", pa.array(records))

    # Set the partition count explicitly: AQE would size partitions by index rows, which are far smaller than records.
    return (
        index.repartition(
            get_shuffle_partitions(spark),
            "bundle",
            floor(col("frame") / _FRAMES_PER_READ),
        )
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(
            read_partition, from_arrow_schema(_INDEX_SCHEMA).add("record", "binary")
        )
    )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(
        *(column.to_numpy(zero_copy_only=False) for column in batch.columns),
        strict=True,
    )


def _batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Yield batches of consecutive ``items``, flushing each as soon as its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _write_bundle(frames: list[bytes], bundles_dir: str, suffix: str) -> str:
    content = b"".join([*frames, build_seek_table(frames)])
    bundle_name = f"{TaskContext.get().partitionId():06d}-{hashlib.sha256(content).hexdigest()[:32]}{suffix}"
    file_system, path = files.for_python(bundles_dir)
    file_system.create_dir(path)
    temp_path = f"{path}/.{uuid.uuid4().hex}.tmp"
    with file_system.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    file_system.move(temp_path, f"{path}/{bundle_name}")
    return bundle_name


def _build_index_batch(
    bundle_name: str, frame_number: int, frame: _Frame
) -> pa.RecordBatch:
    rows, offset = [], 0
    for record_id, length in frame.lengths_by_id:
        rows.append((record_id, bundle_name, frame_number, offset, length))
        offset += length
    return pa.record_batch(list(zip(*rows, strict=True)), schema=_INDEX_SCHEMA)

"""Helpers for shared scratch space, checkpointing and bounded data transfer between the driver and executors."""

import operator
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, lit, octet_length, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from flowforest.errors import InputError, TooLargeError
from flowforest.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

BROADCAST_THRESHOLD_KEY = "spark.flowforest.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session without that setting falls back on a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise InputError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowforest-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it on exit."""
    location = new_scratch_dir(spark, purpose)
    file_system, path = files.resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    try:
        yield location
    finally:
        file_system.delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, so that its data and partitioning survive executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions for joins and aggregations."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a join input and broadcast it if its estimated size is at most ``spark.flowforest.broadcastBytes``.

    A larger input gets a sort-merge join hint. Once checkpointed, it contributes no partitioning of its
    own to the join, which allows adaptive query execution to split skewed partitions.
    """
    checkpointed_df = checkpoint(df)
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_THRESHOLD_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )
    size_bytes = (
        checkpointed_df.select(
            F.sum(_estimate_size_bytes(struct("*"), checkpointed_df.schema))
        ).first()[0]
        or 0
    )
    return checkpointed_df.hint("broadcast" if size_bytes <= max_bytes else "merge")


def _estimate_size_bytes(column: Column, data_type: DataType) -> Column:
    slot_bytes = lit(8).cast("bigint")
    if isinstance(data_type, StructType):
        data_bytes = sum(
            _estimate_size_bytes(column[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        data_bytes = aggregate(
            column,
            slot_bytes,
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, StringType | BinaryType):
        data_bytes = octet_length(column)
    else:
        return slot_bytes
    return slot_bytes + coalesce(data_bytes, lit(0))


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of ``df``. Raise ``TooLargeError`` rather than truncate if there are more than ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooLargeError(f"more than {limit:,} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that the optimizer knows its size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run one Spark action per item in a thread pool, so that short stages don't leave cores idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_actions_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently."""
    return map_concurrently(spark, operator.call, actions)

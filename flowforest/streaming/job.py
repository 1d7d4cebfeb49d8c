"""Base class and shared helpers for streaming jobs, covering table and checkpoint locations and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowforest.sources import files

_DEFAULT_STREAMING_CONF = {
    # Without watermarks, state grows with the stream. RocksDB keeps it on disk instead of on the
    # heap, and checkpoints only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Scans need this Parquet timestamp type to skip files based on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


class StreamingJob(ABC):
    """Base class for streaming jobs that update the tables in ``folder`` on each micro-batch.

    Spark checkpoints to the same folder and replays an interrupted micro-batch with the same batch
    ID. Jobs write only through batch tables, whose writes are idempotent, so restarting a job
    on the same folder neither loses nor duplicates data.
    """

    output_mode = "append"

    def __init__(self, folder: str):
        self.folder = str(folder)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running at trigger interval ``every``, e.g. ``"1 minute"``."""
        stream = self.transform(*streams)
        writer = (
            stream.writeStream.foreachBatch(self.store)
            .outputMode(self.output_mode)
            .option("checkpointLocation", self.location("progress"))
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        with _temporary_conf_defaults(stream.sparkSession, _DEFAULT_STREAMING_CONF):
            return writer.start()

    def run(self, *streams: DataFrame, every: str | None = None) -> None:
        """Call :meth:`start` and block until the job has caught up or, if ``every`` is set, is stopped."""
        self.start(*streams, every=every).awaitTermination()

    def location(self, name: str) -> str:
        """Return the path of the table ``name`` in the job's folder."""
        return files.join_path(self.folder, name)


def await_available_data(query: StreamingQuery) -> None:
    """Block until a running query has processed all data available at the time of the call."""
    # The first call can return early because of a source poll that began just before the latest data arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row for each ``key``, no matter how late its duplicates arrive.

    Streaming deduplication has no map-side step. Dropping duplicates within each Arrow
    batch first avoids shuffling every row of a hot key to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(~batch.select(key).to_pandas().duplicated().to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key)
    )


def keep_latest_per_arrow_batch(
    stream: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Keep the latest row by ``order_by`` for each ``key`` within each Arrow batch, reducing skew from hot keys."""

    def keep_latest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by([(name, "descending") for name in order_by])
            yield sorted_batch.filter(
                ~sorted_batch[key].to_pandas().duplicated().to_numpy()
            )

    return stream.mapInArrow(keep_latest, stream.schema)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` the user hasn't configured, so a query can copy them at startup."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)

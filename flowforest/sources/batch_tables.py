"""Parquet tables that are updated incrementally in numbered batches.

Each batch has its own directory, which is visible to readers only once committed. Rewriting a batch
overwrites that directory, so replaying a batch after a restart neither loses nor duplicates rows.
The cost of a batch scales with its changes, not with the table size: it looks up only the batch IDs
just before its own, and only a full table read lists all directories.
"""

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from flowforest.errors import IncompleteTableError
from flowforest.runtime import create_small_dataframe
from flowforest.sources import files

BATCH = "batch"
COMPACTION_INTERVAL = 16

_MANIFEST_SCHEMA = "day bigint, written_by bigint"
_SNAPSHOT = "snapshot"
_TOMBSTONE_COLUMN = "_removed"


class _NumberedPartitions:
    """Parquet partitions at ``<location>/<kind>=<batch_id>``. IDs increase, so only the last can be uncommitted."""

    def __init__(self, location: str, kind: str):
        self._location = str(location)
        self._prefix = f"{kind}="

    def numbers(self, spark: SparkSession) -> list[int]:
        dir_names = [
            name
            for name in files.list_dir(spark, self._location)
            if name.startswith(self._prefix)
        ]
        batch_ids = sorted(int(name.removeprefix(self._prefix)) for name in dir_names)
        while batch_ids and not self.has(spark, batch_ids[-1]):
            batch_ids.pop()
        return batch_ids

    def has(self, spark: SparkSession, batch_id: int) -> bool:
        return files.exists(spark, files.join_path(self.path(batch_id), "_SUCCESS"))

    def write(self, df: DataFrame, batch_id: int, *partition_by: str) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            self.path(batch_id), "overwrite", list(partition_by)
        )

    def read(self, spark: SparkSession, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            raise IncompleteTableError(
                f"nothing has been written to {self._location} yet"
            )
        return spark.read.option("basePath", self._location).parquet(
            *map(self.path, batch_ids)
        )

    def path(self, batch_id: int) -> str:
        return files.join_path(self._location, f"{self._prefix}{batch_id}")


class AppendTable:
    """An append-only table partitioned by batch."""

    def __init__(self, location: str):
        self._batches = _NumberedPartitions(location, BATCH)

    def batches(self, spark: SparkSession) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._batches.numbers(spark)

    def has_batch(self, spark: SparkSession, batch_id: int) -> bool:
        """Return whether the given batch is committed."""
        return self._batches.has(spark, batch_id)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` as batch ``batch_id`` and return a DataFrame over the written files."""
        self._batches.write(df, batch_id)
        return df.sparkSession.read.schema(df.schema).parquet(
            self._batches.path(batch_id)
        )

    def read_batches(self, spark: SparkSession, *batch_ids: int) -> DataFrame:
        """Read the rows appended by the given batches."""
        return self._batches.read(spark, batch_ids).drop(BATCH)

    def read_numbered(self, spark: SparkSession) -> DataFrame:
        """Read all rows, with each row's batch ID in the ``batch`` column."""
        return self._batches.read(spark, self.batches(spark))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows."""
        return self.read_numbered(spark).drop(BATCH)


class DailyLog:
    """A log partitioned by the integer column ``day``. The cost of reading a day doesn't grow with the log's age.

    A batch appends one segment to each day for which it has rows. When a day would reach ``compact_every``
    segments, its earlier segments are compacted into the new one. The batch's manifest, written last, lists
    the active segments. Batch IDs must be consecutive, starting at 0.
    """

    def __init__(self, location: str, compact_every: int = COMPACTION_INTERVAL):
        self._batches = _NumberedPartitions(location, BATCH)
        self._manifests = _NumberedPartitions(location, "manifest")
        self._compact_every = compact_every

    def append(self, df: DataFrame, batch_id: int) -> set[int]:
        """Append ``df`` and return its distinct days. Note that ``df`` is evaluated twice."""
        spark = df.sparkSession
        days = {day for (day,) in df.select("day").distinct().collect()}
        segments = self._parts(spark, batch_id - 1) if batch_id else set()
        counts = Counter(day for day, _ in segments)
        to_compact = {
            (day, written_by)
            for day, written_by in segments
            if day in days and counts[day] + 1 >= self._compact_every
        }
        output_df = (
            df.union(self._read(spark, to_compact, df.schema)) if to_compact else df
        )
        self._batches.write(
            output_df.withColumn("of_day", col("day")).hint("rebalance", "day"),
            batch_id,
            "of_day",
        )
        manifest = sorted(segments - to_compact | {(day, batch_id) for day in days})
        self._manifests.write(
            create_small_dataframe(spark, manifest, _MANIFEST_SCHEMA).coalesce(1),
            batch_id,
        )
        return days

    def read(
        self,
        spark: SparkSession,
        days: Collection[int],
        batch_id: int,
        schema: StructType,
    ) -> DataFrame:
        """Read the rows for ``days`` as of the end of batch ``batch_id``."""
        return self._read(
            spark,
            [segment for segment in self._parts(spark, batch_id) if segment[0] in days],
            schema,
        )

    def _parts(self, spark: SparkSession, batch_id: int) -> set[tuple[int, int]]:
        """Collect the active segments from a batch's manifest. There are fewer than ``compact_every`` per day."""
        return set(
            map(
                tuple,
                spark.read.schema(_MANIFEST_SCHEMA)
                .parquet(self._manifests.path(batch_id))
                .collect(),
            )
        )

    def _read(
        self,
        spark: SparkSession,
        segments: Collection[tuple[int, int]],
        schema: StructType,
    ) -> DataFrame:
        paths = [
            files.join_path(self._batches.path(written_by), f"of_day={day}")
            for day, written_by in segments
        ]
        return spark.read.schema(schema).parquet(*paths)


class KeyedTable:
    """A merge-on-read table with one row per non-null ``key``, supporting batch upserts and deletes.

    Readers merge the latest snapshot with the batches after it. The first batch is a snapshot,
    and a new one is written every ``snapshot_every`` batches, which bounds the read cost.
    Snapshots are sorted by ``cluster_by``, if given, to enable data skipping when filtering on that column.
    """

    def __init__(
        self,
        location: str,
        key: Sequence[str],
        snapshot_every: int = 50,
        cluster_by: str | None = None,
    ):
        self._batches = _NumberedPartitions(location, BATCH)
        self._snapshots = _NumberedPartitions(location, _SNAPSHOT)
        self._key = list(key)
        self._snapshot_every = snapshot_every
        self._cluster_by = cluster_by

    def last_batch(self, spark: SparkSession, before: int | None = None) -> int | None:
        """Return the latest committed batch ID, or None if the table doesn't exist yet."""
        snapshot_ids, delta_ids = self._parts(spark, before)
        return max(snapshot_ids + delta_ids, default=None)

    def upsert(
        self, df: DataFrame, batch_id: int, remove: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` (one row per key) and delete the keys in ``remove``, which must not also appear in ``df``."""
        spark = df.sparkSession
        snapshot_ids, delta_ids = self._parts(spark, before=batch_id)
        if not snapshot_ids:
            self._write_snapshot(df, batch_id)
            return
        changes_df = df.withColumn(_TOMBSTONE_COLUMN, lit(False))
        if remove is not None:
            tombstones_df = remove.select(
                *self._key, lit(True).alias(_TOMBSTONE_COLUMN)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._batches.write(changes_df, batch_id)
        if len(delta_ids) + 1 >= self._snapshot_every:
            self._write_snapshot(
                self._combine(spark, snapshot_ids, [*delta_ids, batch_id]), batch_id
            )

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read the current table state, or its state just prior to batch ``before``."""
        return self._combine(spark, *self._parts(spark, before))

    def _write_snapshot(self, df: DataFrame, batch_id: int) -> None:
        self._snapshots.write(
            df.sortWithinPartitions(self._cluster_by) if self._cluster_by else df,
            batch_id,
        )

    def _parts(
        self, spark: SparkSession, before: int | None
    ) -> tuple[list[int], list[int]]:
        """Return the ID of the latest snapshot, if any, and the IDs of the delta batches after it."""
        if before is None:
            before = 1 + max(
                self._snapshots.numbers(spark) + self._batches.numbers(spark),
                default=-1,
            )
        snapshot_id = next(
            (i for i in reversed(range(before)) if self._snapshots.has(spark, i)), None
        )
        if snapshot_id is None:
            return [], []
        return [snapshot_id], [
            i for i in range(snapshot_id + 1, before) if self._batches.has(spark, i)
        ]

    def _combine(
        self, spark: SparkSession, snapshot_ids: list[int], delta_ids: list[int]
    ) -> DataFrame:
        snapshot_df = self._snapshots.read(spark, snapshot_ids).drop(_SNAPSHOT)
        if not delta_ids:
            return snapshot_df
        changes_df = self._batches.read(spark, delta_ids)
        row_number = F.row_number().over(
            Window.partitionBy(*self._key).orderBy(desc(BATCH))
        )
        upserts_df = changes_df.withColumn("_age", row_number).filter(
            (col("_age") == 1) & ~col(_TOMBSTONE_COLUMN)
        )
        unchanged_df = snapshot_df.join(
            changes_df.select(*self._key), self._key, "left_anti"
        )
        return unchanged_df.select(*snapshot_df.columns).union(
            upserts_df.select(*snapshot_df.columns)
        )

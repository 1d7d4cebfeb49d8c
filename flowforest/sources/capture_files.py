"""Read capture files, the headerless CSV files that sensors deliver.

Every file under a capture folder is treated as a capture regardless of its name, except for the marker, checksum
and temporary files left by copy tools. Its ``file_name`` is its path relative to the folder. A large capture may
also arrive as a ``file_name=<name>`` folder of part files, which are treated as one file, concatenated in name order.
"""

import itertools
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    when,
    xxhash64,
)

from flowforest.errors import InputError
from flowforest.runtime import (
    broadcast_if_small,
    checkpoint,
    get_shuffle_partitions,
    create_small_dataframe,
    temporary_folder,
)
from flowforest.sources import files

_IGNORED_PATH_PATTERN = re.compile(
    r"_SUCCESS|_(started|committed)_.*|_(common_|spark_)?metadata|_temporary|\.spark-staging.*|\.DS_Store"
    r"|.*\.(crc|md5|sha1|sha256|sha512|_COPYING_)|.*_\$folder\$"
)
# Spark skips names that start with _ or a dot, so such files are copied with this prefix on each path component.
_COPY_PREFIX = "copy-"


def is_capture(name: str) -> bool:
    """Return whether ``name``, a path relative to a capture folder, is a capture file."""
    return not any(map(_IGNORED_PATH_PATTERN.fullmatch, name.split("/")))


def list_capture_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the capture files in ``folder`` as relative paths."""
    if not files.exists(spark, folder):
        raise InputError(f"there is nothing at {folder}")
    root, names = files.join_path(files.qualify_path(spark, folder), ""), []
    for depth in itertools.count():
        matches = files.glob_paths(spark, files.escape_glob(root) + "*/" * depth + "*")
        if not matches:
            break
        names += [location.removeprefix(root) for location in matches]
    folders = {name.rpartition("/")[0] for name in names}
    return [name for name in names if name not in folders and is_capture(name)]


def read_capture_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read a capture folder or file as rows of ``file_name``, ``line_no`` (1-based) and ``line_text``."""
    with temporary_folder(spark, "captures") as staging_dir:
        scan = CaptureScan(spark, location, staging_dir)
        return scan.numbered(checkpoint(scan.lines))


class CaptureScan:
    """A single scan of the capture files at ``location``, optionally restricted to ``names``.

    ``lines`` holds each ``line_text`` and its position within its file block. Lines are read as text because a
    CSV parser would interpret quotes and skip blank lines. Large files are read in parallel blocks, and line
    numbers depend on the preceding blocks, so materialize ``lines`` before passing it to :meth:`numbered`.
    ``staging_dir`` is a shared folder for copies of hidden files, which Spark would otherwise skip.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        staging_dir: str,
        names: Sequence[str] | None = None,
    ):
        self._folder = files.qualify_path(spark, location)
        self._copies = files.qualify_path(spark, files.join_path(staging_dir, "copies"))
        if files.is_file(spark, location):
            self._folder, *names = self._folder.rsplit("/", 1)
        elif names is None:
            names = list_capture_files(spark, location)
        hidden = {name for name in names if re.search(r"(^|/)[_.]", name)}
        self.lines = _read_text_files(
            spark,
            self._folder,
            [name for name in names if name not in hidden],
            copied=False,
        )
        if hidden:
            self.lines = self.lines.union(
                _read_text_files(
                    spark, self._copies, self._copy(spark, sorted(hidden)), copied=True
                )
            )

    def numbered(self, lines_df: DataFrame) -> DataFrame:
        """Replace the block positions in a materialized copy of ``lines`` with ``file_name`` and ``line_no``."""
        spark = lines_df.sparkSession
        block_id = xxhash64("path", "block").alias("block_id")
        original_name = regexp_replace(
            _relative_path(spark, self._copies), f"(^|/){_COPY_PREFIX}", "$1"
        )
        partition_value = regexp_extract("name", "^file_name=([^/]+)/", 1)
        cumulative_lines = F.sum("line_count").over(
            Window.partitionBy("file_name").orderBy("name", "block")
        )
        block_offsets = (
            lines_df.groupBy("copied", "path", "block")
            .agg(count("*").alias("line_count"), F.max("read_order").alias("last_read"))
            .withColumn(
                "name",
                when(col("copied"), original_name).otherwise(
                    _relative_path(spark, self._folder)
                ),
            )
            .withColumn(
                "file_name",
                when(
                    partition_value != "", _url_decode_path(partition_value)
                ).otherwise(col("name")),
            )
            .select(
                block_id,
                "file_name",
                (cumulative_lines - col("last_read")).alias("shift"),
            )
        )
        data_columns = lines_df.drop("copied", "path", "block", "read_order").columns
        return (
            lines_df.select(block_id, "read_order", *data_columns)
            .join(broadcast_if_small(block_offsets), "block_id")
            .select(
                "file_name",
                (col("read_order") + col("shift")).alias("line_no"),
                *data_columns,
            )
        )

    def _copy(self, spark: SparkSession, names: Sequence[str]) -> list[str]:
        """Copy the files to the staging folder on the executors and return the copies' relative paths."""
        staged_names = [re.sub("(^|/)", rf"\1{_COPY_PREFIX}", name) for name in names]
        folders = self._folder, self._copies

        def copy_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            (source_fs, source_dir), (target_fs, target_dir) = map(
                files.for_python, folders
            )
            for batch in batches:
                for row in batch.to_pylist():
                    target_path = files.join_path(target_dir, row["copy"])
                    target_fs.create_dir(target_path.rpartition("/")[0])
                    fs.copy_files(
                        files.join_path(source_dir, row["name"]),
                        target_path,
                        source_fs,
                        target_fs,
                    )
                yield batch

        manifest = create_small_dataframe(
            spark, zip(names, staged_names, strict=True), "name string, copy string"
        )
        manifest.repartition(min(len(names), get_shuffle_partitions(spark))).mapInArrow(
            copy_partition, manifest.schema
        ).count()
        return staged_names


def _read_text_files(
    spark: SparkSession, folder: str, names: Sequence[str], copied: bool
) -> DataFrame:
    locations = [files.escape_glob(files.join_path(folder, name)) for name in names]
    return spark.read.text(locations, lineSep="\n", recursiveFileLookup=True).select(
        lit(copied).alias("copied"),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )


def _relative_path(spark: SparkSession, folder: str) -> Column:
    prefix_pattern = f"^[^/]*(?://[^/]*)?(?:/[^/]+){{{files.depth(spark, folder)}}}/"
    return _url_decode_path(regexp_replace("path", prefix_pattern, ""))


def _url_decode_path(path: Column) -> Column:
    return url_decode(replace(path, lit("+"), lit("%2B")))

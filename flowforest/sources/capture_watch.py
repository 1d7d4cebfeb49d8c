"""Streaming source for the names of capture files arriving in a folder.

Spark's built-in file source skips names that start with _ or a dot, so this source lists the folder itself.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from flowforest.sources.capture_files import is_capture
from flowforest.sources.files import join_path, for_python, qualify_path


def stream_capture_names(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``name`` of each existing or new capture file once. Files must appear atomically, e.g. by rename."""
    spark.dataSource.register(CaptureListingSource)
    return (
        spark.readStream.format(CaptureListingSource.name())
        .load(qualify_path(spark, folder))
        .dropDuplicates()
    )


class CaptureListingSource(DataSource):
    """Data source that emits all capture file names in a folder whenever the listing changes."""

    def schema(self) -> str:
        return "name string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _ListingReader(self.options["path"])


class _ListingReader(DataSourceStreamReader):
    """Stream reader that uses a hash of the listing as its offset, keeping offsets small for any number of files."""

    def __init__(self, folder: str):
        self._folder = folder

    def initialOffset(self) -> dict:
        return {"listing": ""}

    def latestOffset(self) -> dict:
        return {
            "listing": hashlib.sha256("\0".join(self._names()).encode()).hexdigest()
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        yield from pa.table({"name": pa.array(self._names(), pa.string())}).to_batches(
            10_000
        )

    def _names(self) -> list[str]:
        file_system, path = for_python(self._folder)
        entries = file_system.get_file_info(
            fs.FileSelector(path, allow_not_found=True, recursive=True)
        )
        names = (
            entry.path.removeprefix(join_path(path, ""))
            for entry in entries
            if entry.is_file
        )
        return sorted(filter(is_capture, names))

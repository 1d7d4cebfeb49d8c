"""Read tables from a data folder, which holds one Parquet file or folder ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowforest.sources import files
from flowforest.sources.catalog import Field, catalog_fields


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return files.join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``network_sessions`` table."""
    return read_table(spark, data_dir, "network_sessions")


def read_fields(spark: SparkSession, data_dir: str) -> list[Field]:
    """Read the field definitions from the ``feature_catalog`` table."""
    return catalog_fields(read_table(spark, data_dir, "feature_catalog"))


def stream_parquet(
    spark: SparkSession,
    location: str,
    schema: StructType | str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream existing and new Parquet files from ``location``.

    If ``schema`` is omitted, at least one file must already exist so that it can be inferred.
    """
    reader = spark.readStream.schema(schema or spark.read.parquet(location).schema)
    if files.is_file(spark, location):
        # The file source treats a plain path as a folder, but accepts a glob that matches a single file.
        location = f"{files.escape_glob(location[:-1])}[{location[-1]}]"
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(location)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir`` as a stream."""
    return stream_parquet(spark, get_table_path(data_dir, name))

"""Collections: the stored tables and document sets that jobs read and overwrite."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowforest.errors import IncompleteTableError
from flowforest.runtime import map_concurrently
from flowforest.sources import files

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"
}
_LOSSLESS_CSV_OPTIONS = {
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FILE_FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"ignoreNullFields": "false", **_MICROSECOND_TIMESTAMP_OPTIONS},
    "csv": {
        "header": "true",
        "escape": '"',
        **_LOSSLESS_CSV_OPTIONS,
        **_MICROSECOND_TIMESTAMP_OPTIONS,
    },
}
# Spark also reads a quoted empty string as null unless nullValue is set to something else.
_READ_OPTIONS = {"csv": {"nullValue": "\x00null\x00"}}


@dataclass(frozen=True)
class Collection:
    """A named dataset backed by files or a Spark connector.

    For the file formats ``parquet``, ``orc``, ``json`` (JSON Lines) and ``csv`` (with a
    header), ``location`` is a path. Any other format names a connector on the classpath, such as
    ``mongodb``; ``location`` is then the collection name and ``options`` holds the connection settings.

    In CSV, an empty field is null and ``""`` is an empty string. Quoted fields may span lines, so each
    CSV file is read by a single task; set the ``multiLine`` option to false for large files without multiline fields.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def is_files(self) -> bool:
        """Whether the collection is backed by files rather than a connector."""
        return self.format in _FILE_FORMAT_OPTIONS

    @property
    def _spark_options(self) -> dict[str, str]:
        if self.is_files:
            return {
                **_FILE_FORMAT_OPTIONS[self.format],
                **self.options,
                "path": str(self.location),
            }
        return {**self.options, "collection": self.location}

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read all records, inferring the schema if ``schema`` is omitted."""
        if self.is_files and self._was_interrupted(spark):
            raise IncompleteTableError(
                f"{self.location} is half written; run the job that writes it again"
            )
        reader = spark.read.format(self.format).options(
            **_READ_OPTIONS.get(self.format, {}) | self._spark_options
        )
        return (reader.schema(schema) if schema else reader).load()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the collection with ``df``, discarding any output of previous or interrupted runs."""
        if self.is_files:
            files.require_safe_to_overwrite(df.sparkSession, self.location)
        self._write(df, "overwrite")

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the collection."""
        self._write(df, "append")

    def store(self, df: DataFrame) -> DataFrame:
        """Overwrite the collection with ``df`` and return the records read back from storage."""
        self.replace(df)
        return self.read(df.sparkSession, df.schema)

    def _write(self, df: DataFrame, mode: str) -> None:
        df.write.format(self.format).options(**self._spark_options).mode(mode).save()

    def _was_interrupted(self, spark: SparkSession) -> bool:
        write_started = files.exists(
            spark, files.join_path(self.location, "_temporary")
        )
        return write_started and not files.exists(
            spark, files.join_path(self.location, "_SUCCESS")
        )


def get_file_collection(folder: str, name: str, format: str = "parquet") -> Collection:
    """Return the file-backed collection ``name`` in ``folder``."""
    return Collection(files.join_path(folder, name), format)


def write_reports(
    folder: str, reports: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each report as a Parquet table at ``<folder>/<name>`` and return the tables read back from storage."""
    spark = next(iter(reports.values())).sparkSession
    saved_reports = map_concurrently(
        spark,
        lambda name: get_file_collection(folder, name).store(reports[name]),
        reports,
    )
    return dict(zip(reports, saved_reports, strict=True))

"""Path helpers and read-only operations for any file system that Spark can access."""

import re

from pyarrow import fs
from pyspark.sql import SparkSession

from flowforest.errors import InputError


def join_path(folder: str, *parts: str) -> str:
    """Join ``folder`` and ``parts`` into a single path."""
    return "/".join([str(folder).rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that ``location`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(location))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including the file system scheme."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def for_python(qualified_location: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a :func:`qualify_path` result, for use outside the JVM."""
    if qualified_location.startswith("file:"):
        return fs.LocalFileSystem(), qualified_location.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", qualified_location))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the qualified paths matching the glob ``pattern``, fetched from the JVM as a single string."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    matches = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.globStatus(path)
    )
    return (
        spark._jvm.scala.Predef.genericWrapArray(matches).mkString("\0").split("\0")
        if matches
        else []
    )


def depth(spark: SparkSession, location: str) -> int:
    """Return the number of components in the absolute path of ``location``."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).depth()


def require_safe_to_overwrite(
    spark: SparkSession, location: str, output_glob: str = "part-*"
) -> None:
    """Raise ``InputError`` if ``location`` contains anything other than previous Spark output.

    Only entries matching ``output_glob`` and marker files count as Spark output. This prevents a
    mistyped output path from overwriting capture files or a folder of other tables.
    """
    file_system, path = resolve_hadoop_path(spark, location)
    if file_system.exists(path):
        _, allowed_glob = resolve_hadoop_path(
            spark,
            join_path(
                escape_glob(location),
                "{" + output_glob + ",_SUCCESS,_temporary,.*.crc}",
            ),
        )
        if len(file_system.globStatus(allowed_glob) or ()) < len(
            file_system.listStatus(path)
        ):
            raise InputError(
                f"{location} holds something other than an earlier output, so it won't be replaced"
            )


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it doesn't exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    return (
        [entry.getPath().getName() for entry in file_system.listStatus(path)]
        if file_system.exists(path)
        else []
    )

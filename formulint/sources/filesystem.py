"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# Entries that a completed or interrupted write can leave in an output directory.
_OUTPUT_ENTRIES_GLOB = (
    "{part-*,_SUCCESS,_temporary,_schema,_version,_made_from,_outdated,"
    "__magic*,.*.crc,.spark-staging-*}"
)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file, or a directory with entries that Spark would read."""
    return len(_list_statuses(spark, path, "[!_.]*")) > 0


def file_sizes(spark: SparkSession, folder: str, pattern: str = "*") -> dict[str, int]:
    """Map file names matching a glob to their sizes in bytes. Empty if the directory is missing."""
    return {
        status.getPath().getName(): status.getLen()
        for status in _list_statuses(spark, folder, pattern)
    }


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given a URI such as those from ``DataFrame.inputFiles``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, spark._jvm.java.net.URI(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def check_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if the directory contains anything other than previous output."""
    if len(_list_statuses(spark, folder, "*")) > len(
        _list_statuses(spark, folder, _OUTPUT_ENTRIES_GLOB)
    ):
        raise FileExistsError(
            f"{folder} holds files that are not part of an earlier output"
        )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file. The destination must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"{path} cannot be renamed to {new_path}")


def _list_statuses(
    spark: SparkSession, folder: str, pattern: str
) -> Sequence[JavaObject]:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return fs.listStatus(hadoop_path, _hadoop_class(spark, "GlobFilter")(pattern))


def _hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve_hadoop_path(
    spark: SparkSession, path: str | JavaObject
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

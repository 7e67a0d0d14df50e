"""Hadoop FileSystem helpers that resolve paths the same way as Spark's readers."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system's scheme and host."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """Return the entry names matching the glob, or an empty list if the directory is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{directory}/{pattern}")
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def has_success_marker(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{directory}/{_SUCCESS_MARKER}")


def write_success_marker(spark: SparkSession, directory: str) -> None:
    """Add a ``_SUCCESS`` marker to a directory, such as one populated by several writes."""
    touch(spark, f"{directory}/{_SUCCESS_MARKER}")


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a directory to a path that does not exist yet."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(
        *_get_filesystem_and_path(spark, source),
        *_get_filesystem_and_path(spark, target),
        False,
        hadoop_conf,
    )


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete it on exit."""
    temp_dir = f"{parent}/{name}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)

"""File and directory helpers for any Hadoop-compatible file system that Spark can access."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark lists it."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def get_modification_time(spark: SparkSession, location: str) -> int:
    """Return when a file or a directory's listing was last modified, in epoch milliseconds."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getFileStatus(path).getModificationTime()


def list_names(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file, raising an error if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path, False).close()


@contextmanager
def temporary(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named temporary directory under `parent` and delete it on exit."""
    location = f"{parent}/temporary-{uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    try:
        yield location
    finally:
        file_system.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

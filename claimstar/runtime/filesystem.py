"""Helpers built on the Hadoop FileSystem API, so they support any URI that Spark can read."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, uri: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``uri``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, uri: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, uri)
    return file_system.exists(path)


def make_folder(spark: SparkSession, uri: str) -> None:
    file_system, path = resolve_hadoop_path(spark, uri)
    file_system.mkdirs(path)


def create_atomically(
    spark: SparkSession, directory: str, name: str, content: bytes
) -> bool:
    """Create a small file atomically. Return False if the target already exists."""
    file_system, target_path = resolve_hadoop_path(spark, f"{directory}/{name}")
    _, temp_path = resolve_hadoop_path(spark, f"{directory}/_draft-{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return not file_system.exists(target_path) and file_system.rename(
        temp_path, target_path
    )


def _list_statuses(
    spark: SparkSession, directory: str, pattern: str
) -> list[JavaObject]:
    file_system, path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(path):
        return []
    return file_system.listStatus(
        path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )


def list_entry_names(
    spark: SparkSession, directory: str, pattern: str = "*"
) -> list[str]:
    """Return sorted entry names matching a glob, or an empty list if the directory is missing."""
    return sorted(
        entry.getPath().getName() for entry in _list_statuses(spark, directory, pattern)
    )


def list_file_names(spark: SparkSession, directory: str, pattern: str) -> set[str]:
    """Return the names of regular files in the directory that match a glob."""
    files = (
        entry for entry in _list_statuses(spark, directory, pattern) if entry.isFile()
    )
    return {entry.getPath().getName() for entry in files}


def count_entries(spark: SparkSession, directory: str, pattern: str = "*") -> int:
    """Count the directory entries that match a glob, without fetching their names."""
    return len(_list_statuses(spark, directory, pattern))

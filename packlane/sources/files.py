"""Thin wrappers around the Hadoop FileSystem API that work on any storage Spark can read."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size of a folder's files in bytes."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it doesn't exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(path)
    )
    # For thousands of paths, one "{path,path}" string is much faster than a Py4J call per path.
    listing = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    parent = paths[0].getParent().toString() if paths else folder
    return sorted(f",{listing[1:-1]}".split(f",{parent}/")[1:])


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path of ``location``, without the URI scheme and host."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().getPath()


def modified_millis(spark: SparkSession, location: str) -> int:
    """Return a file's modification time in milliseconds since the Unix epoch."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getFileStatus(path).getModificationTime()


def rename(spark: SparkSession, folder: str, destination: str) -> None:
    """Rename a folder. Raise ``OSError`` if ``destination`` already exists or the rename fails."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if exists(spark, destination) or not file_system.rename(
        path, _resolve_hadoop_path(spark, destination)[1]
    ):
        raise OSError(f"Could not rename {folder} to {destination}.")


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file that must not exist yet."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/packlane-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder

"""Folder and small-file utilities built on the Hadoop FileSystem API, for local, HDFS and object-store paths."""

from __future__ import annotations

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class StagingFolder:
    """A hidden, uniquely named folder for staging output before it is moved into place or discarded.

    The library only ever deletes staging folders, and only in the run that created them.
    """

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.spark = spark
        self.path = f"{parent}/_drafts/{uuid.uuid4().hex}"

    def discard(self) -> None:
        file_system, path = _resolve_hadoop_path(self.spark, self.path)
        file_system.delete(path, True)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically in other processes."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's files and subfolders, or an empty list if the folder does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def list_paths(spark: SparkSession, folder: str) -> list[str]:
    return [f"{folder}/{name}" for name in list_names(spark, folder)]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    file_system, path = _resolve_hadoop_path(spark, target)
    if file_system.exists(path):
        raise FileExistsError(f"{target} already exists")
    file_system.mkdirs(path.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], path):
        raise OSError(f"Could not move {source} to {target}")


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically by writing to a temporary file and renaming it."""
    file_system, path = _resolve_hadoop_path(spark, f"{location}.unfinished")
    with closing(file_system.create(path)) as stream:
        stream.write(text.encode())
    move(spark, f"{location}.unfinished", location)


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file to signal completion."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


def is_data_file(name: str) -> bool:
    return name.endswith(".parquet") and not name.startswith((".", "_"))


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

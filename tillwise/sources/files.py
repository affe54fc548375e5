"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or directory matched by a glob pattern."""

    path: str
    size: int
    is_file: bool

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def glob_entries(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List the files and directories that match a glob pattern, sorted by path."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    return sorted(
        FileEntry(status.getPath().toString(), status.getLen(), status.isFile())
        for status in file_system.globStatus(hadoop_path) or []
    )


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    parent_dir = path.rsplit("/", 1)[0]
    file_system, temp_path = resolve_path(spark, f"{parent_dir}/.draft-{uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    _, target_path = resolve_path(spark, path)
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"{path} was written by another run")

"""File system operations that Spark's readers and writers do not provide, implemented with the Hadoop FileSystem API."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path components onto a folder path or URI."""
    return posixpath.join(folder, *names)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths in a folder that match a glob, or an empty list if the folder is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, join(folder, pattern))
    return sorted(
        join(folder, status.getPath().getName())
        for status in file_system.globStatus(hadoop_path) or ()
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent folders. Fails if the file exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def create_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted when the application exits. Fails if the path exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path) or not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot create a new folder at {path}")
    file_system.deleteOnExit(hadoop_path)


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder created by `create_temporary_folder` immediately. This is a no-op for any other path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.cancelDeleteOnExit(hadoop_path):
        file_system.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically, creating parent folders as needed."""
    folder, name = posixpath.split(path)
    file_system, temp_path = _resolve_hadoop_path(
        spark, join(folder, f"_{name}.{uuid.uuid4().hex}")
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, _resolve_hadoop_path(spark, path)[1]):
        raise OSError(f"cannot create {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file is rewritten, or when a folder's file count or size changes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    status = file_system.getFileStatus(hadoop_path)
    return f"{path} {summary.getFileCount()} {summary.getLength()} {status.getModificationTime()}"

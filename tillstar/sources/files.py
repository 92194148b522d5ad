"""File utilities for any file system available through the session's Hadoop configuration."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _locate(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None if none match."""
    fs, hadoop_path = _locate(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, failing if the destination already exists."""
    fs, dest_path = _locate(spark, new_path)
    if fs.exists(dest_path) or not fs.rename(_locate(spark, path)[1], dest_path):
        raise FileExistsError(f"{path} cannot be renamed to {new_path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a file atomically by renaming a temporary file, failing if `path` already exists."""
    fs, dest_path = _locate(spark, path)
    _, temp_path = _locate(
        spark, posixpath.join(posixpath.dirname(path), f"_{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(dest_path) or not fs.rename(temp_path, dest_path):
        raise FileExistsError(f"{path} was written by someone else")


class OwnedFolder:
    """A new folder with a random name. These are the only paths this library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = posixpath.join(parent, f"{label}-{uuid.uuid4().hex}")
        self._file_system, self._located = _locate(spark, self.path)
        self._file_system.mkdirs(self._located)

    def remove(self) -> None:
        self._file_system.delete(self._located, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._located)

"""File and folder operations for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrameWriter, SparkSession

# Spark creates this marker file in the output folder as the last step of a successful write.
_SUCCESS_MARKER = "_SUCCESS"


class FileEntry(NamedTuple):
    """A file or subfolder in a folder listing."""

    name: str
    path: str
    is_folder: bool


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_sql_location(spark: SparkSession, path: str) -> str:
    """Format a path as a SQL string literal for a table's LOCATION clause."""
    return "'" + re.sub(r"(['\\])", r"\\\1", qualify_path(spark, path)) + "'"


def literal_path(path: str) -> str:
    """Escape glob characters so readers treat `path` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List a folder's entries by name in code-point order. Return an empty list if the folder does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    entries = (
        (status.getPath().getName(), status.isDirectory()) for status in statuses
    )
    return sorted(
        FileEntry(name, f"{folder}/{name}", is_folder) for name, is_folder in entries
    )


def with_success_marker(writer: DataFrameWriter) -> DataFrameWriter:
    """Enable the `_SUCCESS` marker for a write, even if it is disabled in the cluster configuration."""
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def list_completed_folders(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of subfolders that contain a `_SUCCESS` marker."""
    fs, marker_glob = _get_filesystem_and_path(
        spark, f"{literal_path(folder)}/*/{_SUCCESS_MARKER}"
    )
    return {
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(marker_glob) or []
    }


def is_completed(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains a `_SUCCESS` marker."""
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def mark_completed(spark: SparkSession, folder: str) -> None:
    """Write a `_SUCCESS` marker to indicate that a folder is complete."""
    write_text(spark, f"{folder}/{_SUCCESS_MARKER}", "")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising OSError if the target exists or the rename fails."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot rename {source} to {target}")


class OwnedFolders:
    """Track the folders a writer created in this run, which are the only ones it may delete."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: list[str] = []

    def add(self, path: str) -> None:
        """Register a folder created by the writer."""
        self._paths.append(path)

    def remove_except(self, keep_paths: Collection[str]) -> None:
        """Delete all tracked folders except those in `keep_paths`."""
        for path in [path for path in self._paths if path not in keep_paths]:
            fs, hadoop_path = _get_filesystem_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._paths.remove(path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, creating parent folders as needed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in UTF-8."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 text file, or return None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()

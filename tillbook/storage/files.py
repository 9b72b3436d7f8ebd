"""Helpers for listing folders and managing small metadata files on any Hadoop file system."""

import json
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def generate_unique_name() -> str:
    """Generate a random name to avoid collisions between writers."""
    return uuid.uuid4().hex[:16]


def to_absolute_uri(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI."""
    file_system, path = resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def get_modification_time(spark: SparkSession, location: str) -> datetime:
    """Return the file's last modification time in UTC."""
    file_system, path = resolve_path(spark, location)
    return datetime.fromtimestamp(
        file_system.getFileStatus(path).getModificationTime() / 1000, UTC
    )


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    file_system, path = resolve_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding dotfiles. A missing folder counts as empty."""
    file_system, path = resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    names = (entry.getPath().getName() for entry in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith("."))


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file, failing if the destination already exists."""
    file_system, path = resolve_path(spark, location)
    _, new_path = resolve_path(spark, new_location)
    if file_system.exists(new_path) or not file_system.rename(path, new_path):
        raise FileExistsError(f"Could not create {new_location}")


def write_json(
    spark: SparkSession,
    location: str,
    content: Any,
    approve: Callable[[], None] | None = None,
) -> None:
    """Write a new JSON file atomically. The pre-commit hook `approve` can raise to abort."""
    temp_location = f"{location.rsplit('/', 1)[0]}/.{generate_unique_name()}"
    file_system, path = resolve_path(spark, temp_location)
    stream = file_system.create(path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    if approve:
        approve()
    rename(spark, temp_location, location)


def read_json(spark: SparkSession, location: str) -> Any:
    """Read and parse a small JSON file."""
    file_system, path = resolve_path(spark, location)
    stream = file_system.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


class CommitLog:
    """An append-only log of JSON records in a folder, numbered consecutively from 1.

    The latest record is found by exponential search, which avoids listing the folder.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._known = 0

    def append(self, content: Any, approve: Callable[[], None] | None = None) -> None:
        """Append a record atomically using `write_json`."""
        write_json(self.spark, self._location(self._length() + 1), content, approve)

    def newest_first(self) -> Iterator[Any]:
        """Lazily read the records from newest to oldest."""
        return (
            read_json(self.spark, self._location(n))
            for n in range(self._length(), 0, -1)
        )

    def last(self) -> Any | None:
        """Return the latest record, or None if the log is empty."""
        return next(self.newest_first(), None)

    def _location(self, version: int) -> str:
        return f"{self.folder}/{version:012d}.json"

    def _length(self) -> int:
        stride = 1
        while stride:
            if exists(self.spark, self._location(self._known + stride)):
                self._known, stride = self._known + stride, 2 * stride
            else:
                stride //= 2
        return self._known

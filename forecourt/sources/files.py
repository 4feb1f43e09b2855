"""Read and write small JSON records on any Hadoop file system that Spark is configured for."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def file_size(spark: SparkSession, location: str) -> int | None:
    """Return the file size in bytes, or None if the location is a directory."""
    filesystem, path = hadoop_path(spark, location)
    status = filesystem.getFileStatus(path)
    return status.getLen() if status.isFile() else None


def read_json(spark: SparkSession, location: str) -> Any:
    """Read one JSON document."""
    filesystem, path = hadoop_path(spark, location)
    stream = filesystem.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, location: str, document: Any) -> None:
    """Atomically write a new JSON document, raising ``FileExistsError`` if the location already exists."""
    filesystem, path = hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(json.dumps(document, indent=1, default=str).encode())
    finally:
        stream.close()
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(f"{location} was written by someone else")


@dataclass(frozen=True)
class Journal:
    """An append-only log of JSON files in a directory, numbered from 1. The latest record is the current one."""

    spark: SparkSession
    folder: str

    def latest(self) -> dict | None:
        """Return the latest record, or None if the journal is empty."""
        count = self._count()
        return read_json(self.spark, self._location(count)) if count else None

    def add(self, record: dict) -> None:
        """Append ``record`` as the latest entry."""
        write_json(self.spark, self._location(self._count() + 1), record)

    def _location(self, sequence_number: int) -> str:
        return f"{self.folder}/{sequence_number:08d}.json"

    def _count(self) -> int:
        """Count records by exponential search. Sequence numbers are contiguous, so no directory listing is needed."""

        def is_missing(sequence_number: int) -> bool:
            filesystem, path = hadoop_path(self.spark, self._location(sequence_number))
            return not filesystem.exists(path)

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

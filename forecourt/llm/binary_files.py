"""Executor-side streaming I/O on shared storage for file formats that Spark cannot write."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.files import hadoop_path

_BUFFER_BYTES = 2**20


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified URI. Raises ``FileExistsError`` if it is not empty."""
    filesystem, path = hadoop_path(spark, folder)
    if filesystem.exists(path) and filesystem.listStatusIterator(path).hasNext():
        raise FileExistsError(f"{folder} is not empty")
    filesystem.mkdirs(path)
    return filesystem.makeQualified(path).toString()


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List the ``path`` of each matching file, partitioned by file size. File contents are not read."""
    return spark.read.load(folder, "binaryFile", pathGlobFilter=pattern).select("path")


def write_file(folder: str, filename: str, chunks: Iterable[bytes]) -> int:
    """Write a file and return its size in bytes.

    Data is written to a hidden temporary file and then renamed, so a failed task leaves no partial output visible
    to readers and a retried task overwrites its previous output.
    """
    filesystem, directory = _resolve_filesystem(folder)
    temp_path = f"{directory}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        bytes_written = sum(map(stream.write, chunks))
    filesystem.move(temp_path, f"{directory}/{filename}")
    return bytes_written


def open_file(uri: str) -> pa.NativeFile:
    """Open a buffered input stream over the file's raw bytes, without decompression."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))

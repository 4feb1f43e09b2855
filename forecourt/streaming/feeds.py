"""Streaming sources that replay stored data, for backfills and for testing jobs on historical data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.exports import stream_lines
from forecourt.sources.scratch import create_temp_dir

REPLAY_BATCHES = 3

_MIN_ROWS_PER_TASK = 20_000


def replay_table(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = ("*",),
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the given columns of a Parquet table in approximately ``batches`` micro-batches.

    A directory with enough files is streamed in place. Otherwise the table is first split into smaller temporary
    files, so the stream cannot be resumed after the application exits.
    """
    df = spark.read.parquet(path).select(*columns)
    num_files = _count_files(spark, path)
    if num_files < max(batches, 2):
        path = f"{create_temp_dir(spark, 'replay')}/rows"
        row_count = df.count()
        files_per_batch = min(
            _items_per_batch(row_count, batches * _MIN_ROWS_PER_TASK),
            spark.sparkContext.defaultParallelism,
        )
        df.write.option(
            "maxRecordsPerFile", _items_per_batch(row_count, batches * files_per_batch)
        ).parquet(path)
        num_files = _count_files(spark, path)
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", _items_per_batch(num_files, batches))
        .parquet(path)
    )


def replay_exports(
    spark: SparkSession, exports_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream a directory of CSV files in approximately ``batches`` micro-batches."""
    return stream_lines(
        spark, exports_dir, _items_per_batch(_count_files(spark, exports_dir), batches)
    )


def _count_files(spark: SparkSession, path: str) -> int:
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).count()


def _items_per_batch(num_items: int, num_batches: int) -> int:
    return max(1, math.ceil(num_items / num_batches))

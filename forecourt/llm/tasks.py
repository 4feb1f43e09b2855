"""Helpers for running Python code in Spark tasks on Arrow batches of a few megabytes."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from forecourt.session import TUNING_CONFIG, apply_session_defaults

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

BATCH_BYTES = 4 * 2**20
MAX_MODEL_BYTES = 64 * 2**20


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Enable skew join handling and limit Arrow batches by bytes, because 10,000 documents can be gigabytes."""
    return apply_session_defaults(
        spark,
        {
            **TUNING_CONFIG,
            "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
        },
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def read_model(path: str) -> bytes:
    """Read a tokenizer file, enforcing a size limit because it is sent to every executor."""
    if Path(path).stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is larger than {MAX_MODEL_BYTES:,} bytes")
    return Path(path).read_bytes()


def make_row_udf(
    func_factory: Callable[[], Callable], return_type: str, *columns: Column
) -> Column:
    """Apply a row-wise UDF that ``func_factory`` builds once per task. Array values are passed as NumPy arrays."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def evaluate(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or func_factory()
            arrays = batch if isinstance(batch, tuple) else (batch,)
            yield pa.array(
                list(map(func, *(a.to_numpy(zero_copy_only=False) for a in arrays))),
                arrow_type,
            )

    return arrow_udf(evaluate, data_type)(*columns)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, which takes and yields rows as tuples."""
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def evaluate(batches):
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for chunk in chunk_by_weight(func(rows), _estimate_row_bytes, BATCH_BYTES):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(evaluate, schema)


def chunk_by_weight(
    items: Iterable, weight_func: Callable[..., int], limit: int
) -> Iterator[list]:
    """Group consecutive items into chunks, yielding each chunk once its total weight reaches or exceeds ``limit``."""
    chunk, weight = [], 0
    for item in items:
        chunk.append(item)
        weight += weight_func(item)
        if weight >= limit:
            yield chunk
            chunk, weight = [], 0
    if chunk:
        yield chunk


def _estimate_row_bytes(row: tuple) -> int:
    return (
        sum(
            (
                len(value)
                if isinstance(value, (str, bytes))
                else getattr(value, "nbytes", 32)
            )
            for value in row
        )
        + 64
    )

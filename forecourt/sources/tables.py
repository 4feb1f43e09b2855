"""Helpers for tables outside the warehouse: catalog tables, Parquet inputs and DataFrames of fitted parameters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.sources.files import file_size

# Approximate size of a Parquet row group. Each row group is read by a single task.
_ROW_GROUP_BYTES = 128 * 2**20
# Partitions smaller than this are not worth the task overhead.
_MIN_PARTITION_BYTES = 256 * 2**10


class RowCountError(RuntimeError):
    """Raised when rows are lost or duplicated between two steps."""


def check_row_count(description: str, actual: int, expected: int) -> None:
    """Raise ``RowCountError`` if the actual and expected row counts differ."""
    if actual != expected:
        raise RowCountError(
            f"{description}: found {actual:,} rows, expected {expected:,}"
        )


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table or view from the session catalog."""
    return spark.table(name)


def write_table(
    df: DataFrame, name: str, format: str = "parquet", partition_by: Sequence[str] = ()
) -> int:
    """Overwrite a catalog table and its schema, then read it back and return the validated row count.

    Atomicity depends on the format: Delta and Iceberg tables stay readable during the write, Parquet tables do not.
    """
    observation = Observation()
    writer = df.observe(observation, count("*").alias("rows")).write.option(
        "overwriteSchema", "true"
    )
    writer.saveAsTable(name, format, "overwrite", list(partition_by) or None)
    row_count = read_table(df.sparkSession, name).count()
    check_row_count(f"Reading back {name}", row_count, observation.get["rows"])
    return row_count


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    format: str = "parquet",
) -> None:
    """Register existing files as an external catalog table. No files are copied or deleted."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql("DROP TABLE IDENTIFIER(?)", [name])
    spark.catalog.createTable(name, path, format, schema)


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a Parquet table from ``data_dir``.

    Set ``spread`` for jobs with expensive per-row work. It repartitions the table across the available cores if it
    is a single file with too few row groups to use them all. Larger tables are never shuffled.
    """
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    size_bytes = file_size(spark, path) if spread else None
    num_cores = spark.sparkContext.defaultParallelism
    if (
        size_bytes is None
        or not 2 * _MIN_PARTITION_BYTES <= size_bytes < num_cores * _ROW_GROUP_BYTES / 2
    ):
        return df
    return df.repartition(min(num_cores, size_bytes // _MIN_PARTITION_BYTES))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame of known size from local rows. Missing keys become null and extra keys are ignored."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver. Raise ``ValueError`` rather than truncate if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"More than {limit:,} {description}")
    return rows

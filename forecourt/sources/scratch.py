"""Scratch space on the cluster's shared storage, so that intermediate data survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.files import hadoop_path

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory in ``spark.checkpoint.dir``, also setting it as Spark's checkpoint directory if unset.

    Falls back to the context's checkpoint directory and then, in local mode only, to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="forecourt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory. Data written there is not cleaned up automatically."""
    return f"{get_shared_dir(spark)}/forecourt-{label}-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """Create a temporary directory on shared storage that is deleted when the application exits."""
    temp_dir = new_scratch_path(spark, label)
    filesystem, path = hadoop_path(spark, temp_dir)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return temp_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint, preserving partitioning and row order within partitions."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back.

    Besides truncating lineage, this gives Spark accurate size statistics. A join against the result is broadcast
    if its size is under ``spark.sql.autoBroadcastJoinThreshold``, and is otherwise shuffled with skew handling.
    """
    spark = df.sparkSession
    path = f"{create_temp_dir(spark, 'stage')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""Sampling and train/test splits based on each row's key and a seed, so reruns and retries are deterministic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from forecourt.functions.measures import percentage, stable_uniform
from forecourt.operators.segments import summary_stats

SAMPLE_THRESHOLD = 10_000
SAMPLE_FRACTION = 0.1


def preview(
    df: DataFrame,
    n: int,
    where: Column | None = None,
    seed: int | None = None,
    key: str = "record_id",
) -> DataFrame:
    """Return up to ``n`` rows matching ``where``, sampled uniformly if a seed is given and arbitrary otherwise."""
    filtered_df = df if where is None else df.filter(where)
    return (
        filtered_df
        if seed is None
        else filtered_df.orderBy(stable_uniform(key, seed, "preview"), key)
    ).limit(n)


def sampling_rate(
    df: DataFrame, threshold: int = SAMPLE_THRESHOLD, fraction: float = SAMPLE_FRACTION
) -> float:
    """Return ``fraction`` if ``df`` has more than ``threshold`` rows, otherwise 1."""
    return fraction if df.count() > threshold else 1.0


def sample(
    df: DataFrame, fraction: float, seed: int, key: Column | str = "record_id"
) -> DataFrame:
    """Return a Bernoulli sample, keeping each row independently with probability ``fraction``."""
    return (
        df.filter(stable_uniform(key, seed, "sample") < fraction)
        if fraction < 1
        else df
    )


def sample_if_large(
    df: DataFrame,
    seed: int,
    threshold: int = SAMPLE_THRESHOLD,
    fraction: float = SAMPLE_FRACTION,
    key: Column | str = "record_id",
) -> DataFrame:
    """Sample ``df`` if it has more than ``threshold`` rows, otherwise return it unchanged."""
    return sample(df, sampling_rate(df, threshold, fraction), seed, key)


def assign_split(
    df: DataFrame, train_fraction: float, seed: int, key: str = "record_id"
) -> DataFrame:
    """Add a ``split`` column of ``train`` or ``test``. A row's assignment does not depend on other rows."""
    return df.withColumn(
        "split",
        when(stable_uniform(key, seed, "split") < train_fraction, "train").otherwise(
            "test"
        ),
    )


def partition_by_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test DataFrames according to an existing ``split`` column."""
    return df.filter(col("split") == "train"), df.filter(col("split") == "test")


def train_test_split(
    df: DataFrame, train_fraction: float, seed: int, key: str = "record_id"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into disjoint train and test DataFrames that together contain every row."""
    train_df, test_df = partition_by_split(assign_split(df, train_fraction, seed, key))
    return train_df.drop("split"), test_df.drop("split")


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test DataFrames, recording each row's source in ``split``."""
    return train_df.withColumn("split", lit("train")).unionByName(
        test_df.withColumn("split", lit("test"))
    )


def split_summary(df: DataFrame, value_col: str) -> DataFrame:
    """Return each split's row count and percentage, with the mean and median of ``value_col`` to check balance."""
    total_rows = df.agg(count("*")).scalar()
    return summary_stats(df, value_col, ["split"]).select(
        "split",
        "row_count",
        percentage("row_count", total_rows, places=2).alias("percentage"),
        f"mean_{value_col}",
        f"median_{value_col}",
    )

"""Drift detection between a model's training data and new data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from forecourt.functions.aggregates import has_multiple_values
from forecourt.functions.missing import finite_or_null
from forecourt.operators.columns import fill_category
from forecourt.operators.ranking import running_totals
from forecourt.operators.reshaping import explode_rows


def numeric_drift(
    train_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute drift metrics over the finite values of each numeric column.

    Returns ``feature``, ``train_n``, ``new_n``, ``train_mean``, ``new_mean``, ``mean_shift`` in training standard
    deviations, and ``max_gap``, the exact Kolmogorov-Smirnov distance between the two distributions.
    """
    finite_cols = [finite_or_null(name).alias(name) for name in columns]
    combined_df = train_df.select(lit(False).alias("is_new"), *finite_cols).union(
        new_df.select(lit(True), *finite_cols)
    )

    def build_stats(name: str) -> dict:
        train_col = when(~col("is_new"), col(name))
        new_col = when(col("is_new"), col(name))
        return {
            "feature": name,
            "train_n": count(train_col),
            "new_n": count(new_col),
            "train_mean": avg(train_col),
            "new_mean": avg(new_col),
            "mean_shift": when(
                has_multiple_values(train_col),
                try_divide(avg(new_col) - avg(train_col), stddev_pop(train_col)),
            ),
        }

    counts_df = (
        combined_df.unpivot("is_new", list(columns), "feature", "value")
        .filter(col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(count_if(~col("is_new")).alias("train"), count_if("is_new").alias("new"))
    )
    cdf_diff = F.abs(
        try_divide("train_through", "train_total")
        - try_divide("new_through", "new_total")
    )
    ks_df = (
        running_totals(counts_df, ["feature"], "value", ["train", "new"])
        .groupBy("feature")
        .agg(F.max(cdf_diff).alias("max_gap"))
    )
    return combined_df.agg(explode_rows(map(build_stats, columns))).join(
        broadcast(ks_df), "feature", "left"
    )


def unseen_values(
    train_df: DataFrame, new_df: DataFrame, columns: Sequence[str], time_col: str
) -> DataFrame:
    """Return categories in ``new_df`` but not ``train_df``, with their ``rows``, ``share`` and ``first_seen``."""
    known_df = (
        fill_category(train_df, columns)
        .unpivot([], list(columns), "feature", "category")
        .distinct()
    )
    new_counts_df = (
        fill_category(new_df, columns)
        .unpivot(time_col, list(columns), "feature", "category")
        .groupBy("feature", "category")
        .agg(count("*").alias("rows"), F.min(time_col).alias("first_seen"))
    )
    share = col("rows") / new_df.agg(count("*")).scalar()
    unseen_df = new_counts_df.join(known_df, ["feature", "category"], "left_anti")
    return unseen_df.select(
        "feature", "category", "rows", share.alias("share"), "first_seen"
    )

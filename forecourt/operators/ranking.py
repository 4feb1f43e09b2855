"""Exact running totals, order statistics and quantiles for groups of any size.

Spark's ``median`` and ``percentile`` hold a group's values in one task's memory, and an ordered window sorts a
group in one task. These operators first aggregate to a count per distinct value, then assign the values to narrow
range buckets. Each group is ordered in two stages: across bucket totals, and within each bucket. A window partition
therefore holds at most one group's bucket totals or one bucket's distinct values. Bucketing is skipped only if a row
count shows that every group is small.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    isnan,
    lit,
    log1p,
    monotonically_increasing_id,
    percentile,
    row_number,
    signum,
    spark_partition_id,
    when,
)

from forecourt.functions.aggregates import alias_columns
from forecourt.operators.joins import join_on_group
from forecourt.sources.scratch import materialize

# Maximum number of rows from one group that a single task should hold in memory.
SMALL_GROUP_ROWS = 500_000

# Limits relative bucket width to about 0.1%. At that width, values from zero to a million span about 14,000 buckets.
_MIN_BUCKETS_PER_LOG_UNIT = 1024

Rank = Callable[[Column], Column]


def bucket_index(value: str, rows: int = 0, centre: float = 0.0) -> Column:
    """Return the log-scale bucket index of a value. The index is monotonically non-decreasing in the value.

    Bucket width shrinks with the square root of ``rows``, which keeps both bucket count and bucket size small.
    """
    offset = col(value).cast("double") - centre
    return floor(
        signum(offset)
        * log1p(F.abs(offset))
        * max(_MIN_BUCKETS_PER_LOG_UNIT, math.isqrt(rows))
    )


def _value_counts(
    df: DataFrame, by: Sequence[str], value: str, weight: str | None
) -> DataFrame:
    row_count = F.sum(weight) if weight else count("*")
    return (
        df.filter(col(value).isNotNull() & ~isnan(value))
        .groupBy(*by, value)
        .agg(row_count.alias("rows"))
    )


def _repartition_by_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.repartition(*by) if by else df


def _cumulative_window(by: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _add_cumulative_sums(
    df: DataFrame, by: Sequence[str], order_by: str, weights: Sequence[str]
) -> DataFrame:
    window = _cumulative_window(by, order_by)
    frames = {
        "through": window,
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    sums = {
        f"{weight}_{suffix}": F.sum(weight).over(frame)
        for weight in weights
        for suffix, frame in frames.items()
    }
    return df.withColumns(sums)


def _compute_bucket_totals(
    bucketed_df: DataFrame, by: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Compute each weight's exclusive cumulative sum, inclusive cumulative sum and group total per bucket."""
    bucket_sums_df = bucketed_df.groupBy(*by, "_band").agg(
        *[F.sum(weight).alias(weight) for weight in weights]
    )
    exclusive_sums = {
        f"{weight}_before": col(f"{weight}_through") - col(weight) for weight in weights
    }
    return (
        _add_cumulative_sums(bucket_sums_df, by, "_band", weights)
        .withColumns(exclusive_sums)
        .drop(*weights)
    )


def _cumulative_sums_within_buckets(
    by: Sequence[str], value: str, weights: Sequence[str]
) -> dict[str, Column]:
    window = _cumulative_window([*by, "_band"], value)
    return {
        f"{weight}_through": col(f"{weight}_before") + F.sum(weight).over(window)
        for weight in weights
    }


def running_totals(
    counts_df: DataFrame, by: Sequence[str], value: str, weights: Sequence[str]
) -> DataFrame:
    """Add ``<weight>_through``, the group's inclusive cumulative sum ordered by ``value``, and ``<weight>_total``.

    ``counts_df`` must have one row per group and distinct value, and no null or NaN values.
    """
    materialized_df = materialize(counts_df)
    row_count = materialized_df.count()
    if row_count <= SMALL_GROUP_ROWS:
        return _add_cumulative_sums(materialized_df, by, value, weights)
    bucketed_df = materialized_df.withColumn("_band", bucket_index(value, row_count))
    return (
        join_on_group(
            bucketed_df,
            _compute_bucket_totals(bucketed_df, by, weights),
            [*by, "_band"],
            "inner",
        )
        .withColumns(_cumulative_sums_within_buckets(by, value, weights))
        .drop("_band", *[f"{weight}_before" for weight in weights])
    )


def order_statistics(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    ranks: Mapping[str, Rank],
    rows: int,
    centre: float = 0.0,
    weight: str | None = None,
) -> DataFrame:
    """Return each group's value count ``n`` and the value at each rank, ignoring null and NaN.

    Each rank is a function from ``n`` to a zero-based position. Only buckets containing a requested rank are sorted.
    Buckets are sized for groups of up to ``rows`` rows. They are narrowest around ``centre``, so set it to a typical
    value for data that is clustered far from zero, such as IDs.
    """
    counts_df = _value_counts(df, by, value, weight).withColumn(
        "_band", bucket_index(value, rows, centre)
    )
    positions = {name: rank(col("rows_total")) for name, rank in ranks.items()}
    in_bucket = [
        (col("rows_before") <= pos) & (pos < col("rows_through"))
        for pos in positions.values()
    ]
    target_buckets_df = _compute_bucket_totals(counts_df, by, ["rows"]).filter(
        reduce(or_, in_bucket)
    )
    candidates_df = join_on_group(counts_df, target_buckets_df, [*by, "_band"], "inner")
    rank_values = {
        name: F.min(when(pos < col("rows_through"), col(value)))
        for name, pos in positions.items()
    }
    # Only a few buckets per group remain, so one shuffle by group serves both the window and the aggregation.
    return (
        _repartition_by_group(candidates_df, by)
        .withColumns(_cumulative_sums_within_buckets(by, value, ["rows"]))
        .groupBy(*by)
        .agg(
            coalesce(F.max("rows_total"), lit(0)).alias("n"),
            *alias_columns(rank_values),
        )
    )


def quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    levels: Mapping[str, float],
    max_group_size: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return each group's count ``n`` and exact quantile at each level, interpolated at ``level * (n - 1)``.

    ``max_group_size`` is an upper bound on the rows per group and defaults to the total row count. If it is small
    enough, Spark's built-in ``percentile`` gives the same result in fewer steps. For pre-aggregated input,
    ``weight`` names the column that holds each value's frequency.
    """
    max_rows = df.count() if max_group_size is None else max_group_size
    if max_rows <= SMALL_GROUP_ROWS:
        percentiles = percentile(
            value, [float(level) for level in levels.values()], col("rows")
        )
        return (
            _repartition_by_group(_value_counts(df, by, value, weight), by)
            .groupBy(*by)
            .agg(
                coalesce(F.sum("rows"), lit(0)).alias("n"),
                percentiles.alias("at_levels"),
            )
            .select(
                *by,
                "n",
                *[col("at_levels")[i].alias(name) for i, name in enumerate(levels)],
            )
        )

    def round_rank(
        round_fn: Callable[[Column], Column], level: float, n: Column
    ) -> Column:
        return round_fn((n - 1) * float(level))

    ranks, results = {}, {}
    for name, level in levels.items():
        ranks[f"{name}_below"] = partial(round_rank, floor, level)
        ranks[f"{name}_above"] = partial(round_rank, ceil, level)
        lower = col(f"{name}_below").cast("double")
        upper = col(f"{name}_above").cast("double")
        position = (col("n") - 1) * float(level)
        fraction = position - floor(position)
        results[name] = when(lower == upper, lower).otherwise(
            lower * (1 - fraction) + upper * fraction
        )
    return order_statistics(df, by, value, ranks, max_rows, weight=weight).select(
        *by, "n", *alias_columns(results)
    )


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a zero-based global row index in the given order.

    Each task sorts one range partition, and only the per-partition counts are combined to compute index offsets.
    """
    helper_cols = {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
    sorted_df = materialize(df.orderBy(*order_by).withColumns(helper_cols))
    partition_stats_df = sorted_df.groupBy("_range").agg(
        count("*").alias("rows"), F.max("_id").alias("last")
    )
    offsets_df = partition_stats_df.select(
        "_range",
        (F.sum("rows").over(_cumulative_window([], "_range")) - col("last") - 1).alias(
            "_shift"
        ),
    )
    return (
        sorted_df.join(offsets_df, "_range")
        .withColumn(name, col("_id") + col("_shift"))
        .drop(*helper_cols, "_shift")
    )


def top_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows in the given order, with a one-based row number in ``place``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("place", row_number().over(Window.orderBy(*order_by)))
    )


def top_rows_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a one-based row number in ``place``.

    Spark applies the limit in each task before the shuffle, so even a skewed group shuffles only ``k`` rows per task.
    """
    return df.withColumn(
        "place", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    ).filter(col("place") <= k)

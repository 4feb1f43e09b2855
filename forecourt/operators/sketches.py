"""Sketch-based approximate aggregations with bounded error, computed in a single scan with fixed memory."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    from_json,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    to_json,
)


def approximate_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the exact row count ``n`` and a percentile estimate within ``rank_error`` for each group and ``pct``."""
    sketch = percentile_approx(
        value_col, [percent / 100 for percent in percents], round(1 / rank_error)
    )
    return (
        df.groupBy(*by)
        .agg(count("*").alias("n"), sketch.alias("estimates"))
        .select(*by, "n", posexplode("estimates").alias("position", value_col))
        .select(*by, lit(list(percents))[col("position")].alias("pct"), "n", value_col)
    )


def frequent_values(df: DataFrame, columns: Sequence[str], support: float) -> DataFrame:
    """Return frequent value combinations (heavy hitters), with ``count_estimate`` and ``total_rows``.

    Every combination with a relative frequency of at least ``support`` is reported, and none below half of it. Each
    task keeps a top-k sketch, so the long tail of rare values is never shuffled.
    """
    item = to_json(struct(*columns))
    # The sketch overcounts by at most 3.5 * rows / capacity, which here is under 4% of the support threshold.
    sketch = call_function(
        "approx_top_k", item, lit(math.ceil(2 / support)), lit(math.ceil(100 / support))
    )
    return (
        df.agg(sketch.alias("commonest"), count("*").alias("total_rows"))
        .select(inline("commonest"), "total_rows")
        .filter(col("count") >= 0.75 * support * col("total_rows"))
        .withColumn("item", from_json("item", df.select(*columns).schema))
        .select("item.*", col("count").alias("count_estimate"), "total_rows")
    )

"""One-hot encoding backed by a category lookup table, which supports any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    lit,
    posexplode,
    sort_array,
    struct,
)

from forecourt.functions.missing import category
from forecourt.operators.ranking import add_row_index
from forecourt.sources.scratch import materialize


def fit_indicators(
    train_df: DataFrame, columns: Sequence[str], drop_first: bool = True
) -> DataFrame:
    """Build a lookup table with the ``column``, ``value`` and ``position`` of each indicator.

    Nulls and empty strings are treated as one category. Positions are zero-based, ordered by column and then by value
    in code point order. With ``drop_first``, the first category of each column is omitted.
    """
    exploded = posexplode(array(*map(category, columns))).alias("column_no", "value")
    categories_df = materialize(train_df.select(exploded).distinct())
    if drop_first:
        # Safe to broadcast: one row per column, regardless of cardinality.
        first_categories_df = categories_df.groupBy("column_no").agg(
            F.min("value").alias("value")
        )
        categories_df = categories_df.join(
            broadcast(first_categories_df), ["column_no", "value"], "left_anti"
        )
    column_name = lit(list(columns))[col("column_no")]
    indexed_df = add_row_index(categories_df, ["column_no", "value"], "position")
    return materialize(
        indexed_df.select(
            column_name.alias("column"), "value", col("position").cast("int")
        )
    )


def encode_indicators(
    df: DataFrame, indicators_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``active``, the sorted positions of each row's nonzero indicators. Skip dropped and unseen categories."""
    match_cols = [f"_indicator_{i}" for i in range(len(columns))]
    for name, match_col in zip(columns, match_cols):
        lookup_df = indicators_df.filter(col("column") == name).select(
            struct("value", "position").alias(match_col)
        )
        df = df.join(lookup_df, category(name) == col(match_col)["value"], "left")
    positions = array(*(col(match_col)["position"] for match_col in match_cols))
    return df.withColumn("active", sort_array(array_compact(positions))).drop(
        *match_cols
    )

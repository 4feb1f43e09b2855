"""Exact one-dimensional nearest neighbour search that avoids a cross join within each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    isnull,
    sequence,
    size,
    sort_array,
    struct,
)

from forecourt.functions.missing import finite_or_null
from forecourt.operators.filters import complete
from forecourt.operators.ranking import running_totals, top_rows_per_group
from forecourt.sources.scratch import materialize


def find_nearest_neighbours(
    rows: DataFrame,
    candidates_df: DataFrame,
    by: Sequence[str],
    value_col: str,
    k: int,
    id_col: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add ``neighbours``: the ``k`` candidates in the row's group that are nearest in ``value_col``, nearest first.

    Each neighbour is a struct of ``gap`` (the absolute distance), ``id_col`` and the ``carry`` columns. Ties are
    broken by lowest ID. Rows with a null key or a non-finite value get an empty array.

    The distinct candidate values in each group are ranked in ascending order. A row's neighbours lie within ``k``
    ranks on either side of it, and are among the ``k`` lowest IDs for their value. That leaves at most
    ``2 * k * k`` candidates to compare, regardless of group size.
    """
    point_cols = [*by, value_col]
    is_valid = complete(by) & finite_or_null(value_col).isNotNull()
    top_candidates_df = top_rows_per_group(
        candidates_df.filter(is_valid).select(*point_cols, id_col, *carry),
        point_cols,
        [id_col],
        k,
    )
    points_df = (
        top_candidates_df.select(*point_cols, struct(id_col, *carry).alias("member"))
        .unionByName(
            rows.filter(is_valid).select(*point_cols), allowMissingColumns=True
        )
        .groupBy(*point_cols)
        .agg(
            collect_list("member").alias("members"),
            bool_or(isnull("member")).alias("asked"),
        )
        .withColumn("stops", (size("members") > 0).cast("int"))
    )
    ranked_df = materialize(running_totals(points_df, by, value_col, ["stops"]))

    rank = col("stops_through")
    candidate_points_df = ranked_df.filter(col("stops") == 1).select(
        *by, rank.alias("stop"), col(value_col).alias("at"), "members"
    )
    search_ranks_df = ranked_df.filter("asked").select(
        *point_cols, explode(sequence(rank - k + 1, rank + k)).alias("stop")
    )
    neighbour = struct(F.abs(col("at") - col(value_col)).alias("gap"), id_col, *carry)
    nearest_df = (
        search_ranks_df.join(candidate_points_df, [*by, "stop"])
        .select(*point_cols, "at", inline("members"))
        .groupBy(*point_cols)
        .agg(F.slice(sort_array(collect_list(neighbour)), 1, k).alias("neighbours"))
    )
    joined_df = rows.join(nearest_df, point_cols, "left")
    return joined_df.select(
        *rows.columns, coalesce("neighbours", array()).alias("neighbours")
    )

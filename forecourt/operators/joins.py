"""Helpers for joining per-group aggregates back to detail rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def join_on_group(
    rows: DataFrame, groups_df: DataFrame, by: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the non-key columns of ``groups_df`` to ``rows``. The join is null-safe, matching ``groupBy`` semantics.

    Use this instead of a window over the whole group, which would process the largest group in a single task. A join
    is either broadcast or has its skewed partitions split by adaptive query execution.
    """
    if not by:
        return rows.withColumns(
            {name: groups_df.select(name).scalar() for name in groups_df.columns}
        )
    key_aliases = {name: f"_group_{name}" for name in by}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(
        groups_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())

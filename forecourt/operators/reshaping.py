"""Helpers for reshaping data from wide to long format."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, stack


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator expression for ``select`` or ``agg`` that emits one row per mapping.

    Values may be columns or literals, and each field must have the same type in every row.
    """
    rows = list(rows)
    names = list(rows[0])
    return stack(
        lit(len(rows)), *[lit(row[name]) for row in rows for name in names]
    ).alias(*names)


def grouping_set_keys(
    grouping_set: Sequence[str], keys: Sequence[str]
) -> dict[str, Column | None]:
    """Return the key columns for one `explode_rows` row, with null for keys outside the grouping set."""
    return {key: col(key) if key in grouping_set else None for key in keys}

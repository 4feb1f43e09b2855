"""Narrow transformations for column names, types and missing values. None of them triggers a shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    nanvl,
)

from forecourt.functions.missing import UNKNOWN, category, quoted_col
from forecourt.functions.parsing import parse_plain_number
from forecourt.functions.text import first_keyword


def clean_column_names(names: Sequence[str], lower: bool = False) -> list[str]:
    """Trim column names and replace inner spaces with underscores. Raise ``ValueError`` if names collide."""
    cleaned = [name.strip().replace(" ", "_") for name in names]
    duplicates = [
        name
        for name, count in Counter(name.lower() for name in cleaned).items()
        if count > 1
    ]
    if duplicates:
        raise ValueError(f"Several columns would be named {', '.join(duplicates)}")
    return [name.lower() if lower else name for name in cleaned]


def normalize_names(df: DataFrame, lower: bool = False) -> DataFrame:
    """Rename all columns using `clean_column_names`."""
    return df.toDF(*clean_column_names(df.columns, lower))


def add_lineage(
    df: DataFrame,
    source: Column | str,
    record_id: Column | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Prepend the lineage columns ``record_id``, ``ingestion_timestamp`` and ``source_file``.

    ``source`` is a column or the path of a single source file. Generated IDs are unique but not consecutive.
    """
    lineage = {
        "record_id": monotonically_increasing_id() if record_id is None else record_id,
        "ingestion_timestamp": current_timestamp() if at is None else lit(at),
        "source_file": (
            lit(source.rpartition("/")[2]) if isinstance(source, str) else source
        ),
    }
    return df.withColumns(lineage).select(
        *lineage, *[quoted_col(name) for name in df.columns if name not in lineage]
    )


def conform(
    df: DataFrame, columns: Sequence[str] | Mapping[str, str], stamp: str | None = None
) -> DataFrame:
    """Select ``columns``, renaming them if given as ``{new: old}``.

    If ``stamp`` is set, add a column of that name with the current timestamp.
    """
    column_mapping = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    selected_df = df.select(
        *[quoted_col(old).alias(new) for new, old in column_mapping.items()]
    )
    return selected_df.withColumn(stamp, current_timestamp()) if stamp else selected_df


def coerce_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Values that cannot be cast, such as blank strings, become null."""
    return df.withColumns(
        {
            name: quoted_col(name).try_cast(data_type)
            for name, data_type in types.items()
        }
    )


def parse_numeric_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse string columns into numeric types. Unlike a cast, this rejects padding, ``NaN`` and exponents."""
    numeric_types = {
        name: data_type for name, data_type in types.items() if data_type != "string"
    }
    return df.withColumns(
        {
            name: parse_plain_number(quoted_col(name), data_type)
            for name, data_type in numeric_types.items()
        }
    )


def present_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the ``names`` that exist in ``df``. Matching is case-insensitive, as in Spark."""
    present = {name.lower() for name in df.columns}
    return [name for name in names if name.lower() in present]


def require_columns(df: DataFrame, names: Sequence[str], purpose: str) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from ``df``."""
    present = present_columns(df, names)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(f"The table lacks {purpose}: {', '.join(missing)}")


def fill_category(
    df: DataFrame, columns: Sequence[str], value: str = UNKNOWN
) -> DataFrame:
    """Replace nulls and empty strings in categorical columns with ``value``."""
    return df.withColumns({name: category(name, value) for name in columns})


def impute_by_rule(
    df: DataFrame, column: str, by: str, rules: Mapping[str, float], default: float
) -> DataFrame:
    """Impute null and NaN values from the first ``rules`` keyword found in column ``by``, or else ``default``."""
    observed = nanvl(col(column).cast("double"), lit(None))
    return df.withColumn(
        column, coalesce(observed, first_keyword(by, rules), lit(default))
    )

"""Expressions that normalize missing values (NaN, infinity, empty strings) to null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, when

UNKNOWN = "Unknown"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def finite_or_null(number: Column | str) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = as_column(number).cast("double")
    # Spark orders NaN above infinity, so one comparison excludes both.
    return when(F.abs(number) < math.inf, number)


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(as_column(text), lit(""))


def category(value: Column | str, unknown: str = UNKNOWN) -> Column:
    """Cast to string, replacing nulls and empty strings with the ``unknown`` label."""
    return coalesce(null_if_empty(as_column(value).cast("string")), lit(unknown))

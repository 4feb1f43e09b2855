"""Aggregate expressions that return null on degenerate input instead of an error or floating-point noise."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    signum,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from forecourt.functions.measures import residual
from forecourt.functions.missing import as_column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def has_multiple_values(value: Column | str) -> Column:
    """Return whether the group has at least two distinct values.

    Compares min and max because rounding error can give a constant column a nonzero variance.
    """
    return F.min(value) < F.max(value)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Compute Pearson's r, or null if either column is constant. Both values must be non-null in every row."""
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        when(F.abs(r) > 1, signum(r)).otherwise(r),
    )


def regression_metrics(
    actual: Column | str, predicted: Column | str
) -> dict[str, Column]:
    """Return ``rmse``, ``mae`` and ``r2`` aggregates over the rows where both values are finite."""
    error = residual(actual, predicted)
    valid_actual = when(error.isNotNull(), as_column(actual))
    mse = avg(error * error)
    return {
        "rmse": sqrt(mse),
        "mae": avg(F.abs(error)),
        "r2": when(
            has_multiple_values(valid_actual),
            1 - try_divide(mse, var_pop(valid_actual)),
        ),
    }


def residual_metrics(error: Column) -> dict[str, Column]:
    """Return ``mean_residual``, ``mae`` and ``rmse`` aggregates for a residual column."""
    return {
        "mean_residual": avg(error),
        "mae": avg(F.abs(error)),
        "rmse": sqrt(avg(error * error)),
    }

"""Row-level arithmetic expressions."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_date,
    date_from_unix_date,
    floor,
    lit,
    shiftrightunsigned,
    try_divide,
    unix_seconds,
    when,
    xxhash64,
)

from forecourt.functions.missing import as_column, finite_or_null

_SECONDS_PER_DAY = 86_400


def age_years(year: Column | str, as_of_year: int | None = None) -> Column:
    """Return the years from ``year`` to ``as_of_year`` (default: the current year). Next year's model has age -1."""
    reference_year = F.year(current_date()) if as_of_year is None else lit(as_of_year)
    return reference_year.cast("double") - as_column(year)


def row_mean(*values: Column | str) -> Column:
    """Return the row-wise mean, or null if any value is null."""
    return reduce(add, map(as_column, values)) / len(values)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or null if the denominator is not positive."""
    denominator = as_column(denominator)
    return when(denominator > 0, try_divide(as_column(numerator), denominator))


def percentage(
    part: Column | str, total: Column | str, places: int | None = None
) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up if ``places`` is set. Null if the total is zero."""
    percent = try_divide(as_column(part) * 100.0, as_column(total))
    return percent if places is None else F.round(percent, places)


def residual(actual: Column | str, predicted: Column | str) -> Column:
    """Return actual minus predicted (positive for underpredictions), or null unless both are finite."""
    return finite_or_null(actual) - finite_or_null(predicted)


def error_columns(actual: Column | str, predicted: Column | str) -> dict[str, Column]:
    """Return the residual, absolute error and percentage error expressions, keyed by column name."""
    error = residual(actual, predicted)
    return {
        "residual": error,
        "absolute_error": F.abs(error),
        "percentage_error": 100 * F.abs(try_divide(error, as_column(actual))),
    }


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def stable_uniform(key: Column | str, seed: int, salt: str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) by hashing the key, seed and salt.

    Unlike ``rand``, the result is stable across repartitioning and task retries. Different salts give independent
    draws, so a sample is not correlated with a split that uses the same seed.
    """
    return shiftrightunsigned(
        xxhash64(lit(f"{salt}:{seed}"), as_column(key)), 11
    ) / float(2**53)

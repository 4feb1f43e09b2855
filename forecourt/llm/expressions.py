"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    floor,
    get,
    lit,
    log2,
    lower,
    regexp_extract,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from forecourt.functions.constants import constant

# Matches a URL up to the end of its hostname, which is the only capture group.
URL_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"


def text_or_empty(name: str) -> Column:
    """Return the named column with nulls replaced by the empty string."""
    return coalesce(col(name), lit(""))


def url_host(url: Column) -> Column:
    """Extract the lowercase hostname from a URL, or the empty string if it has none."""
    return lower(regexp_extract(coalesce(url, lit("")), URL_HOST_PATTERN, 1))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a sortable document key that tolerates null or duplicate ids: id (nulls last), then text hash."""
    doc_id = col(id_column)
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(text_column).alias("digest"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, overwriting any with the same name."""
    temp_col = unique_column_name(df, "result")
    nested_df = df.withColumn(temp_col, struct)
    return nested_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in nested_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does not eliminate common subexpressions inside lambdas or conditional branches. Without this, an array
    indexed inside a lambda would be recomputed for every element.
    """
    return transform(array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or max, in log(n) passes (Hillis-Steele)."""

    def scan_step(acc: Column, power: Column) -> Column:
        offset = F.pow(lit(2), power).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= offset, combine(acc[i - offset], x)).otherwise(x),
        )

    return let(
        values,
        lambda xs: aggregate(
            sequence(lit(0), floor(log2(size(xs) + 1))), xs, scan_step
        ),
    )


def long_array(values: Sequence[int]) -> Column:
    """Build a constant bigint array that is a single query plan node regardless of its length."""
    return constant(list(values), "array<bigint>")


def count_at_most(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements of the ascending ``sorted_values`` that are at most ``value``, using binary search."""
    bounds = long_array(sorted_values)
    steps = array(
        *(lit(1 << power) for power in range(len(sorted_values).bit_length(), -1, -1))
    )

    def binary_search(target: Column) -> Column:
        return aggregate(
            steps,
            lit(0),
            lambda n, step: when(
                get(bounds, n + step - 1) <= target, n + step
            ).otherwise(n),
        )

    return let(value, binary_search)

"""Test helpers for comparing tables and running SQL over a data directory."""

import math
from contextlib import contextmanager
from pathlib import Path
from statistics import median

import duckdb
import pyarrow as pa
from pyspark.sql.types import StructType

from forecourt.sources.tables import create_small_dataframe


def make_df(spark, schema, rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    column_names = StructType.fromDDL(schema).names
    return create_small_dataframe(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )


def collect_sorted_tuples(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def run_sql(data_dir, statement, **tables):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and any additional Arrow tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def sql_rows(data_dir, statement, **tables):
    return run_sql(data_dir, statement, **tables).to_pylist()


def sql_value(data_dir, statement, **tables):
    return run_sql(data_dir, statement, **tables)[0][0].as_py()


def median_relative_error(rows):
    """Return the median relative error over the rows with a positive, finite price."""
    return median(
        abs(row.prediction / row.price - 1)
        for row in rows
        if row.price and 0 < row.price < math.inf
    )


def _sort_key(value):
    if isinstance(value, tuple | list):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.8g}"))
    return (0, 0) if value is None else (1, value)


def _close(found, expected):
    if isinstance(found, tuple | list) and isinstance(expected, tuple | list):
        return len(found) == len(expected) and all(map(_close, found, expected))
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(expected)
        )
    return found == expected


def _normalise_type(data_type):
    if pa.types.is_list(data_type):
        return f"list of {_normalise_type(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_tables_equal(found, expected):
    """Assert that two Arrow tables have the same schema and rows, ignoring row order."""
    assert [(f.name, _normalise_type(f.type)) for f in found.schema] == [
        (f.name, _normalise_type(f.type)) for f in expected.schema
    ]
    assert found.num_rows == expected.num_rows
    sort_columns = sorted(
        found.column_names,
        key=lambda name: "double" in _normalise_type(found.schema.field(name).type),
    )
    found_rows, expected_rows = (
        sorted(zip(*table.select(sort_columns).to_pydict().values()), key=_sort_key)
        for table in (found, expected)
    )
    mismatches = [pair for pair in zip(found_rows, expected_rows) if not _close(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ in {sort_columns}, first {mismatches[0]}"


@contextmanager
def override_spark_conf(spark, options):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def executed_plan(df):
    """Execute the query and return its final physical plan as text, after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )

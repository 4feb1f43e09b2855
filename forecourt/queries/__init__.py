"""Predefined queries over a directory of listing tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries apply the performance settings from
`forecourt.session.apply_session_defaults` to the session, and those that write tables use a new warehouse under the
shared scratch directory. Where a result can be expressed in plain SQL, the matching ``*_sql`` module holds the
equivalent DuckDB query, and the tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "profiling",
    "cleaning",
    "features",
    "models",
    "market",
    "predictions",
    "valuation",
    "streams",
)


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for topic in TOPICS
        for name, function in inspect.getmembers(
            import_module(f"{__name__}.{topic}"), inspect.isfunction
        )
        if function.__module__ == f"{__name__}.{topic}" and not name.startswith("_")
    }

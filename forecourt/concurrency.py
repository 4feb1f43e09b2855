"""Helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Apply ``action`` to each item in threads that inherit the caller's job group. Results are in input order."""

    def submit(pool: ThreadPoolExecutor, item: Item):
        # Each thread needs its own copy of the local properties, because Spark stores the SQL execution id there.
        return pool.submit(inheritable_thread_target(spark)(action), item)

    with ThreadPoolExecutor(at_once) as pool:
        futures = [submit(pool, item) for item in items]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)

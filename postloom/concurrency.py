"""Submit independent Spark jobs concurrently so that short stages don't leave cores idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    *funcs: Callable[[], Any], at_most: int | None = None
) -> list[Any]:
    """Run the callables in a thread pool and return their results in input order.

    Each callable inherits the caller's job group and scheduler pool.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(at_most or max(len(funcs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(func))
            for func in funcs
        ]
        return [future.result() for future in futures]


def map_concurrently(
    func: Callable[[Item], Result], items: Iterable[Item], at_most: int | None = None
) -> list[Result]:
    """Apply ``func`` to each item, with up to ``at_most`` concurrent calls."""
    return run_concurrently(*(partial(func, item) for item in items), at_most=at_most)

"""Submit independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_STORAGE_WORKERS = 64


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in input order.

    This lets small dimension builds use cores left idle by a large write. Each action inherits the
    caller's job group and scheduler pool. Exceptions are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_storage_calls[Item, Result](
    func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an I/O-bound storage call for each item in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(max_workers=_MAX_STORAGE_WORKERS) as pool:
        return list(pool.map(func, items))

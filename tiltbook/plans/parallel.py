"""Submit independent Spark actions concurrently, so that small ones do not leave cores idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 24


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run all actions and return their results in order. Failures are raised only after all finish."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        # Wrap each action separately; otherwise they would all share one set of job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def memoize(func: Callable[[], Any]) -> Callable[[], Any]:
    """Cache the result of ``func``. The first caller computes it while other threads block."""
    cached_func, lock = cache(func), Lock()

    def wrapper() -> Any:
        with lock:
            return cached_func()

    return wrapper

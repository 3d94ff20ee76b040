"""Helpers for running independent Spark actions concurrently to improve core utilization."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, wraps
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *funcs: Callable[[], object]) -> list:
    """Run each function in its own thread, inheriting the caller's job group and tags. Return the results in order."""
    with ThreadPoolExecutor(max(len(funcs), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]


def map_concurrently[T, R](
    spark: SparkSession, items: Iterable[T], func: Callable[[T], R]
) -> dict[T, R]:
    """Apply ``func`` concurrently to each distinct item of a small collection and return the results keyed by item."""
    keys = list(dict.fromkeys(items))
    return dict(
        zip(
            keys,
            run_concurrently(spark, *(partial(func, key) for key in keys)),
            strict=True,
        )
    )


def once[M: Callable](method: M) -> M:
    """Memoize a method per instance and arguments. Concurrent callers wait for the result instead of recomputing it."""

    @wraps(method)
    def wrapper(self, *args):
        lock, cache = (
            vars(self).setdefault("_once", {}).setdefault((method, args), (Lock(), []))
        )
        with lock:
            if not cache:
                cache.append(method(self, *args))
        return cache[0]

    return wrapper

"""Helpers for submitting independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 16


class locked_cached_property(cached_property):
    """A thread-safe cached property that is computed only once, even under concurrent access."""

    def __get__(self, instance: object, owner: type | None = None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply ``job`` to each item in a thread pool and return the results in input order.

    The threads only block on Spark, and they inherit the caller's job group.
    """
    pool = ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_JOBS))
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def batched(items: Sequence[Item], size: int) -> list[Sequence[Item]]:
    """Split ``items`` into consecutive batches of ``size``. The last batch may be smaller."""
    return [items[start : start + size] for start in range(0, len(items), size)]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run zero-argument jobs concurrently and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)

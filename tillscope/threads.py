"""Submit independent Spark jobs concurrently so straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], T]], max_workers: int | None = None
) -> list[T]:
    """Run ``jobs`` in threads that inherit the caller's job group and return results in order."""
    with ThreadPoolExecutor(max_workers=max_workers or len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]

"""Concurrent submission of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run the jobs in a thread pool and return their results in submission order.

    This overlaps one job's query planning and straggler tasks with the other jobs' work. Threads
    inherit the caller's scratch scope, job group and tags, so cancelling the caller cancels them.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        # Each job needs its own copy of the local properties, where Spark tracks the running query.
        wrapped_jobs = (inheritable_thread_target(spark)(job) for job in jobs)
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)

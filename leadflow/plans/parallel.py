"""Submitting independent Spark jobs side by side.

Writing one small dataset rarely fills a cluster, and the scheduler runs jobs
from several driver threads at once, so independent writes go out together
from a small thread pool. Results come back in the order they were given.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 4


def run_all(tasks: dict[str, Callable[[], T]], max_workers: int = MAX_CONCURRENT_JOBS) -> dict[str, T]:
    """Run every task (a function submitting Spark jobs); re-raise the first failure."""
    if len(tasks) <= 1 or max_workers <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}

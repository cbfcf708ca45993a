"""Helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_THREADS = 32


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> Iterator[Result]:
    """Run actions in a thread pool to make use of idle cores, and yield their results in order.

    Threads inherit the caller's job group and scheduler pool. An exception propagates only after
    all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        for future in futures:
            yield future.result()


def run_named_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run named actions concurrently and return their results keyed by name."""
    return dict(zip(actions, run_concurrently(spark, actions.values()), strict=True))

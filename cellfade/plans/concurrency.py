"""Run independent job steps concurrently to use cores that would otherwise be idle."""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently and return their results in order.

    Steps inherit the caller's job group, so they can be cancelled with it.
    """
    return list(iter_concurrent_results(spark, steps, at_once=len(steps)))


def iter_concurrent_results(
    spark: SparkSession, steps: Sequence[Callable[[], Any]], at_once: int
) -> Iterator[Any]:
    """Yield results in submission order as they become available, running at most ``at_once`` steps at a time."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = deque()
        for step in steps:
            if len(futures) == at_once:
                yield futures.popleft().result()
            futures.append(pool.submit(inheritable_thread_target(spark)(step)))
        while futures:
            yield futures.popleft().result()

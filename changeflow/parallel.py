"""Run independent steps concurrently so that large tables do not block small ones."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_STEPS = 4


def run_in_parallel(
    spark: SparkSession,
    steps: Sequence[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_STEPS,
) -> list[Result]:
    """Run the steps concurrently and return their results in input order.

    The steps' Spark jobs share the cluster and the job group. If a step fails, its exception is
    raised only once no other step is still running.
    """
    if max_workers <= 1 or len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap each step separately; otherwise the threads would share one set of Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]

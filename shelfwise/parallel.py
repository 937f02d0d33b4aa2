"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 6

Argument = TypeVar("Argument")
Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession,
    job: Callable[[Argument], Result],
    arguments: Iterable[Argument],
) -> list[Result]:
    """Call ``job`` for each argument, in the caller's job group, and return results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), argument)
            for argument in arguments
        ]
        return [future.result() for future in futures]

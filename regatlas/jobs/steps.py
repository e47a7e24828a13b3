"""Run the independent steps of a job concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run the steps in parallel threads to make use of idle cores, and return their results in order.

    Waits for all steps to finish before returning or raising. Steps inherit the caller's scratch scope and job group.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]

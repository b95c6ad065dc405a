"""Concurrent execution of independent Spark actions, so that none waits on another's straggler tasks."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[Result](
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run ``actions`` concurrently and return their results in order.

    Their Spark jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

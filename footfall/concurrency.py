"""Run independent Spark jobs concurrently so straggler tasks do not leave executors idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextvars import copy_context
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_CANCEL_INTERVAL_SECONDS = 0.2


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run ``jobs`` concurrently and return their results in input order.

    The first exception cancels the other Spark jobs and is re-raised once all of them have
    finished. Jobs inherit the caller's job group and scheduler pool.
    """
    jobs, tag = list(jobs), f"footfall-{uuid4().hex}"

    def run_with_tag(job: Callable[[], Result]) -> Result:
        spark.sparkContext.addJobTag(tag)
        return job()

    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_with_tag), job
            )
            for job in jobs
        ]
        try:
            completed = wait(futures, return_when=FIRST_EXCEPTION).done
        finally:
            # Retry the cancellation: a job that is still being planned has nothing to cancel yet.
            while wait(futures, timeout=_CANCEL_INTERVAL_SECONDS).not_done:
                spark.sparkContext.cancelJobsWithTag(tag)
    # On failure, skip the cancelled jobs so that the original exception is raised.
    return [future.result() for future in futures if future in completed]

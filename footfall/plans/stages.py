"""Status reporting for job stages."""

import logging
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal

from pyspark.sql import SparkSession

from footfall.concurrency import Result, run_concurrently

_log = logging.getLogger("footfall")


@dataclass(frozen=True)
class StageReport:
    stage: str
    status: Literal["started", "succeeded", "failed", "cancelled", "absent"]
    seconds: float = 0.0
    error: Exception | None = None


Reporter = Callable[[StageReport], None]


def log_report(report: StageReport) -> None:
    """Log a stage's status. This is the default reporter; pass another to send email or alerts."""
    if report.error:
        _log.error(
            "%s failed after %.1f s: %s", report.stage, report.seconds, report.error
        )
    elif report.status == "absent":
        _log.warning("%s: the file is absent", report.stage)
    else:
        _log.info("%s %s (%.1f s)", report.stage, report.status, report.seconds)


@contextmanager
def stage(name: str, report: Reporter) -> Iterator[None]:
    """Report the start and outcome of a block. Exceptions are reported and then re-raised."""
    report(StageReport(name, "started"))
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        report(StageReport(name, "failed", time.monotonic() - start_time, error))
        raise
    report(StageReport(name, "succeeded", time.monotonic() - start_time))


def run_parallel_stages(
    spark: SparkSession, stages: Mapping[str, Callable[[], Result]], report: Reporter
) -> list[Result]:
    """Run independent stages concurrently, cancelling the rest on the first failure.

    ``report`` is called from multiple threads, but the calls are serialized by a lock.
    """
    report_lock = threading.Lock()
    has_failed = threading.Event()

    def report_with_lock(stage_report: StageReport) -> None:
        with report_lock:
            if stage_report.error and has_failed.is_set():
                stage_report = replace(stage_report, status="cancelled", error=None)
            elif stage_report.error:
                has_failed.set()
            report(stage_report)

    def run_stage(name: str) -> Result:
        with stage(name, report_with_lock):
            return stages[name]()

    return run_concurrently(spark, [partial(run_stage, name) for name in stages])

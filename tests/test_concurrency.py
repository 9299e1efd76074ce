import threading
import time

import pytest

from footfall.concurrency import run_concurrently
from footfall.plans.stages import run_parallel_stages
from tests.runs import Stopped


def test_concurrent_jobs_preserve_result_order_and_inherit_scheduler_pool(spark):
    barrier = threading.Barrier(2, timeout=30)

    def run_job(name):
        barrier.wait()
        return name, spark.sparkContext.getLocalProperty("spark.scheduler.pool")

    spark.sparkContext.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        results = run_concurrently(
            spark, [lambda: run_job("first"), lambda: run_job("second")]
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", None)
    assert results == [("first", "nightly"), ("second", "nightly")]


def test_first_failure_cancels_other_stages(spark):
    def long_running_stage():
        time.sleep(0.5)
        spark.range(10**15, numPartitions=1).selectExpr("max(hash(id))").collect()

    def failing_stage():
        raise Stopped

    reports = []
    with pytest.raises(Stopped):
        run_parallel_stages(
            spark,
            {"endless": long_running_stage, "failing": failing_stage},
            reports.append,
        )
    status_by_stage = {report.stage: report.status for report in reports}
    assert status_by_stage == {"endless": "cancelled", "failing": "failed"}

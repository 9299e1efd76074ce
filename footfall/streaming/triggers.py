"""Persist the notifications of new export files that trigger a pipeline run."""

from pyspark.sql import DataFrame, SparkSession

from footfall.sources import dataset, scratch
from footfall.sources.notices import RAW_BUCKET, SENDER, filter_export_notices
from footfall.streaming.runner import StreamRun


def record_triggers(
    notices: DataFrame,
    folder: str,
    run: StreamRun,
    sender: str = SENDER,
    bucket: str = RAW_BUCKET,
) -> DataFrame:
    """Append deduplicated export notifications from ``notices`` to ``folder``; return the table.

    The state holds every notification id, so duplicates are dropped however late they arrive.
    Spark's file sink guarantees exactly-once output across restarts.
    """
    triggers = filter_export_notices(notices, sender, bucket).dropDuplicates(
        ["notice_id"]
    )
    run.write(triggers.writeStream.format("parquet").option("path", folder))
    return notices.sparkSession.read.schema(triggers.schema).parquet(folder)


def query_arrival_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the object store's notifications and return those for new export files."""
    work_dir = scratch.new_scratch_path(spark, "triggers")
    notices = dataset.stream(spark, data_dir, "file_notices")
    return record_triggers(
        notices, f"{work_dir}/table", StreamRun(f"{work_dir}/progress")
    )

"""Streaming totals per day, event type and platform."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, year

from footfall.functions import measures
from footfall.operators.flatten import flatten
from footfall.sources import dataset, scratch
from footfall.streaming.runner import StreamRun
from footfall.streaming.tables import LiveTable

KEYS = ("event_date", "event_name", "platform")
SCHEMA = """
    event_date date, event_name string, platform string,
    total_events bigint, revenue_usd double, total_engagement_sec double
"""


def keep_daily_totals(raw: DataFrame, folder: str, run: StreamRun) -> DataFrame:
    """Maintain daily totals in ``folder`` from a stream of nested exports, and return them.

    The state has one row per group, so it grows with the number of dates, not with event volume.
    """
    table = LiveTable(raw.sparkSession, folder, SCHEMA, KEYS, part=year("event_date"))
    totals_df = (
        flatten(raw)
        .groupBy(*KEYS)
        .agg(
            count("*").alias("total_events"),
            measures.revenue().cast("double").alias("revenue_usd"),
            measures.seconds(measures.engagement_msec()).alias("total_engagement_sec"),
        )
    )
    return table.keep(totals_df, run)


def query_stream_daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw events, and return the final daily totals."""
    scratch_dir = scratch.new_scratch_path(spark, "daily-totals")
    raw = dataset.stream(spark, data_dir, "raw_events")
    return keep_daily_totals(
        raw, f"{scratch_dir}/table", StreamRun(f"{scratch_dir}/progress")
    )

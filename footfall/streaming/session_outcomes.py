"""Live table of each session's bounce or conversion status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from footfall.functions.events import SESSION_KEY
from footfall.functions.times import MICROS_PER_DAY, MICROS_PER_SECOND, period_number
from footfall.operators.sessions import sessions
from footfall.sources import dataset, scratch
from footfall.streaming.runner import StreamRun
from footfall.streaming.tables import PARTITION_DAYS, LiveTable

SCHEMA = """
    user_pseudo_id string, session_id bigint, started_at timestamp, ended_at timestamp,
    total_events bigint, pageviews bigint, revenue_usd double, outcome string
"""
MAX_PARTITIONS = 512


def keep_session_outcomes(
    events: DataFrame, folder: str, run: StreamRun, partition_days: int = PARTITION_DAYS
) -> DataFrame:
    """Upsert one row per session into ``folder`` and return the table.

    The state holds each session's exact totals, so a later page view reverses a bounce and a later
    refund reverses a conversion. A session id is usually its start time in epoch seconds, so
    partitioning on it co-locates active sessions. Other ids just spread over more partitions.
    """
    period = period_number(
        col("session_id"), partition_days * MICROS_PER_DAY // MICROS_PER_SECOND
    )
    partition = pmod(period, lit(MAX_PARTITIONS))
    outcome = when(col("converted"), "converted").when(col("bounced"), "bounced")
    outcomes = sessions(
        events,
        F.min("event_timestamp").alias("started_at"),
        F.max("event_timestamp").alias("ended_at"),
    ).withColumns(
        {
            "total_events": col("events"),
            "revenue_usd": col("revenue").cast("double"),
            "outcome": outcome.otherwise("other"),
        }
    )
    return LiveTable(events.sparkSession, folder, SCHEMA, SESSION_KEY, partition).keep(
        outcomes, run
    )


def query_stream_session_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the curated events and return each session's final status."""
    work_dir = scratch.new_scratch_path(spark, "session-outcomes")
    events = dataset.stream(spark, data_dir, "curated_events")
    return keep_session_outcomes(
        events, f"{work_dir}/table", StreamRun(f"{work_dir}/progress")
    )

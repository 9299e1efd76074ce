"""Session-level reports: bounces, gap-based sessionization and recovery of missing session IDs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    timestamp_micros,
    when,
)

from footfall.functions import measures
from footfall.functions.events import (
    SESSION_KEY,
    VISITOR_KEY,
    all_not_null,
    is_page_view,
    moment,
)
from footfall.functions.numbers import total
from footfall.functions.times import MICROS_PER_MINUTE, period_number
from footfall.operators.sessions import aggregate_sessions
from footfall.operators.timeline import asof_join
from footfall.sources import dataset
from footfall.sources.scratch import materialize

TIMEOUT_MINUTES = 30


def bounced_sessions(events: DataFrame) -> DataFrame:
    """Return sessions the profile counts as bounces, including null keys, with the page viewed."""
    page_columns = ("page_location", "page_title")
    return (
        aggregate_sessions(
            events,
            F.min("event_date").alias("session_date"),
            *[
                F.max(when(is_page_view(), col(name))).alias(name)
                for name in page_columns
            ],
        )
        .where("bounced")
        .select(
            *SESSION_KEY,
            *page_columns,
            "session_date",
            col("events").alias("total_events"),
            measures.seconds(col("engagement_msec")).alias("engagement_time_sec"),
        )
    )


def gap_sessions(events: DataFrame, gap_minutes: int = TIMEOUT_MINUTES) -> DataFrame:
    """Sessionize events, starting a new session after more than ``gap_minutes`` of inactivity.

    Use this when session IDs are missing or stuck. Events are grouped into time buckets as wide as
    the gap, so no bucket contains a session boundary. The window only needs each bucket's first
    and last timestamps, which limits skew: a hot visitor key contributes one row per bucket
    instead of one per event.
    """
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    partial_aggregates = materialize(
        events.where(all_not_null(VISITOR_KEY, "event_timestamp"))
        .groupBy(*SESSION_KEY, period_number(moment(), gap_micros).alias("slot"))
        .agg(
            F.min(moment()).alias("first"),
            F.max(moment()).alias("last"),
            count("*").alias("events"),
            measures.pageviews().alias("pageviews"),
            measures.revenue().alias("revenue"),
        )
    )
    visitor_window = Window.partitionBy(VISITOR_KEY).orderBy("slot")
    exceeds_gap = col("first") - lag("last").over(visitor_window) > gap_micros
    bucket_sessions = (
        partial_aggregates.groupBy(VISITOR_KEY, "slot")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("follows_break", exceeds_gap)
        .select(
            VISITOR_KEY,
            "slot",
            count_if("follows_break").over(visitor_window).alias("visit"),
        )
    )
    return (
        partial_aggregates.join(bucket_sessions, [VISITOR_KEY, "slot"])
        .groupBy(VISITOR_KEY, "visit")
        .agg(
            timestamp_micros(F.min("first")).alias("started_at"),
            timestamp_micros(F.max("last")).alias("ended_at"),
            F.sum("events").alias("events"),
            F.sum("pageviews").alias("pageviews"),
            count_distinct("session_id").alias("given_sessions"),
            total(when(~all_not_null("session_id"), col("events"))).alias(
                "events_without_session"
            ),
            F.sum("revenue").cast("double").alias("revenue_usd"),
        )
        .drop("visit")
    )


def recovered_sessions(
    events: DataFrame, gap_minutes: int = TIMEOUT_MINUTES
) -> DataFrame:
    """Infer missing session IDs per visitor and timestamp using an as-of join.

    In the marts, events without a session ID form their own group, which can look like a bounce.
    Here they get the visitor's latest non-null session ID if it was seen at most ``gap_minutes``
    earlier, and null otherwise. Timestamp ties are broken by the smallest session ID.
    """
    valid_events = events.where(all_not_null(VISITOR_KEY, "event_timestamp"))
    without_session = (
        valid_events.where(~all_not_null("session_id"))
        .groupBy(VISITOR_KEY, moment())
        .agg(count("*").alias("events"), measures.pageviews().alias("pageviews"))
    )
    known_sessions = (
        valid_events.where(all_not_null("session_id"))
        .groupBy(VISITOR_KEY, moment())
        .agg(F.min("session_id").alias("session_id"))
    )
    is_recent = col("match.moment") >= col("moment") - gap_minutes * MICROS_PER_MINUTE
    return asof_join(without_session, known_sessions, [VISITOR_KEY], "moment").select(
        VISITOR_KEY,
        timestamp_micros("moment").alias("event_timestamp"),
        "events",
        "pageviews",
        when(is_recent, col("match.session_id")).alias("session_id"),
    )


def query_bounced_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with one page view and no revenue."""
    return bounced_sessions(dataset.events(spark, data_dir))


def query_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions rebuilt with a 30-minute inactivity timeout."""
    return gap_sessions(dataset.events(spark, data_dir))


def query_recovered_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing session IDs where the visitor had a recently active session."""
    return recovered_sessions(dataset.events(spark, data_dir))

"""Metrics from the sessions mart and the daily marts, at a grain that is easy to verify."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_distinct, when

from footfall.functions import measures
from footfall.functions.events import SESSION_KEY, VISITOR_KEY, is_page_view
from footfall.operators.relational import top_per_group
from footfall.operators.sessions import aggregate_sessions
from footfall.sources import dataset


def query_page_view_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page view events."""
    page_views = dataset.events(spark, data_dir).where(is_page_view())
    return page_views.select("event_date", *SESSION_KEY, "page_title", "page_location")


def query_latest_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event date, which is the reference date for recency."""
    return dataset.events(spark, data_dir).agg(
        F.max("event_date").alias("latest_event_date")
    )


def query_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by date and event name."""
    events = dataset.events(spark, data_dir)
    return events.groupBy("event_date", "event_name").agg(
        count("*").alias("total_events")
    )


def query_revenue_engagement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue and engagement by date and event name, defaulting to 0."""
    events = dataset.events(spark, data_dir)
    return events.groupBy("event_date", "event_name").agg(
        measures.revenue().cast("double").alias("revenue_usd"),
        measures.engagement_msec().alias("engagement_msec"),
    )


def query_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct visitors, session ids and dates per event name (not additive across days)."""
    events = dataset.events(spark, data_dir)
    return events.groupBy("event_name").agg(
        count_distinct(VISITOR_KEY).alias("unique_users"),
        count_distinct("session_id").alias("unique_sessions"),
        count_distinct("event_date").alias("active_days"),
    )


def query_conditional_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders with revenue and distinct viewed URLs per date."""
    events = dataset.events(spark, data_dir)
    return events.groupBy("event_date").agg(
        measures.transactions().alias("transactions"),
        count_distinct(when(is_page_view(), col("page_location"))).alias(
            "pages_viewed"
        ),
    )


def query_avg_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average engagement per view by page title. Views without engagement count as 0."""
    page_views = dataset.events(spark, data_dir).where(is_page_view())
    avg_engagement = measures.seconds(measures.engagement_msec()) / count("*")
    return page_views.groupBy("page_title").agg(
        avg_engagement.alias("avg_engagement_sec")
    )


def query_engagement_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's engagement time in seconds."""
    engagement = measures.seconds(col("engagement_msec")).alias("engagement_time_sec")
    return aggregate_sessions(dataset.events(spark, data_dir)).select(
        *SESSION_KEY, engagement
    )


def query_session_page_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing page as the sessions mart defines it: the max title viewed per session."""
    landing_page = F.max(when(is_page_view(), col("page_title"))).alias("landing_page")
    return dataset.events(spark, data_dir).groupBy(*SESSION_KEY).agg(landing_page)


def query_top_one_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's earliest page view, for comparison with the mart's landing page."""
    page_views = dataset.events(spark, data_dir).where(is_page_view())
    order_by = [asc_nulls_last("event_timestamp"), asc_nulls_last("page_title")]
    first_views = top_per_group(page_views, SESSION_KEY, order_by)
    return first_views.select(*SESSION_KEY, "event_timestamp", "page_title")

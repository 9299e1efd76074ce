"""The sessions mart: one row per visitor and session id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from footfall.functions import measures
from footfall.functions.events import CHANNEL_COLUMNS, SESSION_KEY, is_page_view
from footfall.marts.store import Mart, MartStore
from footfall.operators.relational import aggregate_and_join
from footfall.schemas import column_names
from footfall.sources import dataset

DIM_SESSIONS = Mart(
    "dim_sessions",
    """
    user_pseudo_id string, session_id bigint, session_date date,
    total_events bigint, pages_viewed bigint, landing_page string,
    country string, city string, device_category string, device_os string,
    traffic_source string, traffic_medium string, traffic_campaign string,
    platform string, session_number bigint,
    engagement_time_sec double, session_revenue_usd double, converted int
    """,
    events_column="total_events",
    revenue_column="session_revenue_usd",
    date_column="session_date",
)

# Maps each mart column to the event column whose maximum value it holds.
SESSION_ATTRIBUTES = {
    "country": "geo_country",
    "city": "geo_city",
    **{
        name: name
        for name in ("device_category", "device_os", *CHANNEL_COLUMNS, "platform")
    },
    "session_number": "ga_session_number",
}


def dim_sessions(events: DataFrame) -> DataFrame:
    """Aggregate activity, attributes, engagement and conversion per session.

    A session that crosses midnight is one row, dated by its first day. ``pages_viewed`` counts
    distinct URLs. ``landing_page`` is the lexicographic maximum of the viewed titles, not the
    first one; see the entry and exit report for actual entry pages.
    """
    partial_aggs = events.groupBy(*SESSION_KEY, *SESSION_ATTRIBUTES.values()).agg(
        F.min("event_date").alias("first_date"),
        count("*").alias("events"),
        measures.engagement_msec().alias("engagement_msec"),
        measures.revenue().alias("revenue"),
    )
    session_pages = (
        events.where(is_page_view())
        .groupBy(*SESSION_KEY, "page_location")
        .agg(F.max("page_title").alias("page_title"))
    )
    activity_exprs = [
        F.min("first_date").alias("session_date"),
        F.sum("events").alias("total_events"),
        *measures.max_attributes(SESSION_ATTRIBUTES),
        measures.seconds(F.sum("engagement_msec")).alias("engagement_time_sec"),
        F.sum("revenue").cast("double").alias("session_revenue_usd"),
        (F.sum("revenue") > 0).cast("int").alias("converted"),
    ]
    page_exprs = [
        count("page_location").alias("pages_viewed"),
        F.max("page_title").alias("landing_page"),
    ]
    return (
        aggregate_and_join(
            SESSION_KEY, (partial_aggs, activity_exprs), (session_pages, page_exprs)
        )
        .fillna({"pages_viewed": 0})
        .select(*column_names(DIM_SESSIONS.schema))
    )


def query_dim_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the sessions mart as a table and return it."""
    df = dim_sessions(dataset.events(spark, data_dir))
    return MartStore.in_scratch(spark).replace(DIM_SESSIONS, df)

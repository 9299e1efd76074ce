"""The two daily marts. Their distinct counts are exact and are not additive across rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from footfall.functions import measures
from footfall.functions.events import CHANNEL_COLUMNS, VISITOR_KEY, is_page_view
from footfall.functions.numbers import to_money
from footfall.marts.store import Mart, MartStore
from footfall.operators.distincts import count_distincts
from footfall.schemas import column_names
from footfall.sources import dataset

FACT_DAILY_EVENTS = Mart(
    "fact_daily_events",
    """
    event_date date, event_name string, geo_country string, geo_city string,
    device_category string, platform string,
    traffic_source string, traffic_medium string, traffic_campaign string,
    total_events bigint, unique_users bigint, unique_sessions bigint,
    revenue_usd double, transactions bigint, total_engagement_sec double
    """,
    events_column="total_events",
    revenue_column="revenue_usd",
    date_column="event_date",
)

FACT_PAGE_PERFORMANCE = Mart(
    "fact_page_performance",
    """
    event_date date, page_title string, page_location string,
    geo_country string, device_category string, traffic_source string,
    pageviews bigint, unique_users bigint, sessions bigint,
    total_engagement_sec double, avg_engagement_sec double
    """,
    events_column="pageviews",
    date_column="event_date",
)

EVENT_GRAIN = (
    "event_date",
    "event_name",
    "geo_country",
    "geo_city",
    "device_category",
    "platform",
    *CHANNEL_COLUMNS,
)
PAGE_GRAIN = (
    "event_date",
    "page_title",
    "page_location",
    "geo_country",
    "device_category",
    "traffic_source",
)

# Grain columns that rarely change within a session. Shuffling by these alone keeps a session's
# events in the same partition, where they compress much better.
STABLE_COLUMNS = {
    FACT_DAILY_EVENTS: [name for name in EVENT_GRAIN if name != "event_name"],
    FACT_PAGE_PERFORMANCE: [
        name for name in PAGE_GRAIN if not name.startswith("page_")
    ],
}


def fact_daily_events(events: DataFrame) -> DataFrame:
    """Aggregate volume, reach, revenue and engagement by date, event, location, device and channel.

    Sessions are counted by id alone, so a session id shared by two visitors counts once.
    """
    distinct_columns = {
        "unique_users": col(VISITOR_KEY),
        "unique_sessions": col("session_id"),
        "transactions": measures.order_id(),
    }
    sum_columns = {
        "total_events": lit(1),
        "revenue": to_money("purchase_revenue_usd"),
        "engagement_msec": col("engagement_time_msec"),
    }
    return (
        count_distincts(events, EVENT_GRAIN, distinct_columns, sum_columns)
        .withColumn("revenue_usd", col("revenue").cast("double"))
        .withColumn("total_engagement_sec", measures.seconds(col("engagement_msec")))
        .select(*column_names(FACT_DAILY_EVENTS.schema))
    )


def fact_page_performance(events: DataFrame) -> DataFrame:
    """Aggregate views, reach and engagement by date, page, country, device and source.

    Only page views count, so engagement recorded on a page's other events is excluded, and
    views without engagement lower the average.
    """
    distinct_columns = {"unique_users": col(VISITOR_KEY), "sessions": col("session_id")}
    sum_columns = {"pageviews": lit(1), "engagement_msec": col("engagement_time_msec")}
    return (
        count_distincts(
            events.where(is_page_view()), PAGE_GRAIN, distinct_columns, sum_columns
        )
        .withColumn("total_engagement_sec", measures.seconds(col("engagement_msec")))
        .withColumn(
            "avg_engagement_sec", col("total_engagement_sec") / col("pageviews")
        )
        .select(*column_names(FACT_PAGE_PERFORMANCE.schema))
    )


def query_fact_daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily events mart as a table and return it."""
    df = fact_daily_events(dataset.events(spark, data_dir))
    return MartStore.in_scratch(spark).replace(FACT_DAILY_EVENTS, df)


def query_fact_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the page performance mart as a table and return it."""
    df = fact_page_performance(dataset.events(spark, data_dir))
    return MartStore.in_scratch(spark).replace(FACT_PAGE_PERFORMANCE, df)

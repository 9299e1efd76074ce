"""Page reports: top pages, engagement and page co-occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, desc, when

from footfall.functions import measures
from footfall.functions.events import (
    SESSION_KEY,
    VISITOR_KEY,
    all_not_null,
    has_event_name,
    is_page_view,
    page,
)
from footfall.functions.numbers import ratio, total
from footfall.functions.ordering import frequency_sort_key
from footfall.functions.times import week_start
from footfall.operators.cooccurrence import frequent_pairs
from footfall.operators.relational import null_safe_join, top_per_group
from footfall.sources import dataset
from footfall.sources.scratch import materialize


def top_pages_by_country(events: DataFrame, count: int = 10) -> DataFrame:
    """Return the top pages per week and country, with their share of that group's page views."""
    group_keys = ["week_start", "geo_country"]
    page_stats = materialize(
        events.where(is_page_view() & all_not_null("event_date", "page_location"))
        .groupBy(week_start("event_date").alias("week_start"), "geo_country", page())
        .agg(
            F.count("*").alias("pageviews"),
            count_distinct(VISITOR_KEY).alias("visitors"),
        )
    )
    top_pages = top_per_group(
        page_stats, group_keys, [desc("pageviews"), "page"], count
    )
    group_totals = page_stats.groupBy(*group_keys).agg(
        F.sum("pageviews").alias("all_views")
    )
    return null_safe_join(top_pages, group_totals, group_keys).select(
        *group_keys,
        "rank_no",
        "page",
        "pageviews",
        "visitors",
        ratio("pageviews", "all_views").alias("view_share"),
    )


def page_engagement(events: DataFrame) -> DataFrame:
    """Aggregate engagement per page, both over all events and over page views only."""
    page_events = events.where(all_not_null("page_location"))
    pageview_msec = when(is_page_view(), col("engagement_time_msec"))
    engagement = page_events.groupBy(page()).agg(
        measures.pageviews().alias("pageviews"),
        count_if(has_event_name("scroll")).alias("scrolls"),
        count_distinct(VISITOR_KEY).alias("visitors"),
        measures.seconds(measures.engagement_msec()).alias("engagement_sec"),
        measures.seconds(total(pageview_msec)).alias("pageview_engagement_sec"),
    )
    titles = (
        page_events.where(all_not_null("page_title"))
        .groupBy(page(), "page_title")
        .count()
        .groupBy("page")
        .agg(
            F.min(frequency_sort_key("page_title", "count"))["page_title"].alias(
                "title"
            )
        )
    )
    sec_per_view = ratio("engagement_sec", "pageviews")
    return titles.join(engagement, "page", "right").withColumn(
        "engagement_sec_per_view", sec_per_view
    )


def pages_viewed_together(events: DataFrame, min_sessions: int = 5) -> DataFrame:
    """Return page pairs that co-occur in at least ``min_sessions`` sessions, with their lift."""
    views = events.where(is_page_view() & all_not_null(*SESSION_KEY, "page_location"))
    baskets = views.select(*SESSION_KEY, page().alias("item"))
    return frequent_pairs(baskets, SESSION_KEY, min_sessions).withColumnsRenamed(
        {
            "item_a": "page_a",
            "item_b": "page_b",
            "support": "sessions_both",
            "support_a": "sessions_a",
            "support_b": "sessions_b",
        }
    )


def query_top_pages_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed pages per week and country."""
    return top_pages_by_country(dataset.events(spark, data_dir))


def query_page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement per page, including events that the page mart excludes."""
    return page_engagement(dataset.events(spark, data_dir))


def query_pages_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages viewed in the same sessions, for cross-links and related products."""
    return pages_viewed_together(dataset.events(spark, data_dir))

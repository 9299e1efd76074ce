"""Column subsets of the two visitor marts, each computed from only the inputs it needs."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions import measures
from footfall.functions.events import VISITOR_KEY, is_page_view
from footfall.marts.profile import MODAL_ATTRIBUTES, dim_visitor_profile
from footfall.marts.users import USER_ATTRIBUTES, dim_users
from footfall.sources import dataset


def _select_profile_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return dim_visitor_profile(dataset.events(spark, data_dir)).select(
        VISITOR_KEY, *columns
    )


def query_seen_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's first-seen and last-seen dates."""
    return _select_profile_columns(spark, data_dir, "first_seen_date", "last_seen_date")


def query_day_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days between each visitor's first and last visit, and their active day count."""
    return _select_profile_columns(
        spark, data_dir, "days_since_first_visit", "active_days"
    )


def query_visitor_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days between each visitor's last visit and the latest event date overall."""
    return _select_profile_columns(
        spark, data_dir, "last_seen_date", "days_since_last_visit"
    )


def query_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source, medium and campaign of each visitor's first event."""
    return _select_profile_columns(spark, data_dir, *measures.ACQUISITION_COLUMNS)


def query_pageview_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's event and page view counts."""
    return _select_profile_columns(spark, data_dir, "total_events", "total_pageviews")


def query_bounce_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's session and bounce counts."""
    return _select_profile_columns(spark, data_dir, "total_sessions", "bounce_sessions")


def query_conversion_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's type (new or returning), conversion flag and high-value flag."""
    return _select_profile_columns(
        spark, data_dir, "visitor_type", "has_converted", "is_high_value"
    )


def query_avg_session_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average session number across each visitor's events."""
    return _select_profile_columns(spark, data_dir, "avg_session_number")


def query_rounded_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's revenue and engagement, rounded to two decimal places."""
    return _select_profile_columns(
        spark, data_dir, "total_revenue_usd", "total_engagement_sec"
    )


def query_per_session_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's per-session averages and bounce rate; null without sessions."""
    ratio_columns = (
        "avg_revenue_per_session",
        "avg_pages_per_session",
        "bounce_rate",
        "avg_engagement_sec_per_session",
    )
    return _select_profile_columns(spark, data_dir, *ratio_columns)


def query_null_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's unrounded revenue and engagement, defaulting to 0 instead of null."""
    events = dataset.events(spark, data_dir)
    return events.groupBy(VISITOR_KEY).agg(
        measures.revenue().cast("double").alias("revenue_usd"),
        measures.engagement_msec().alias("engagement_msec"),
    )


def query_top_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most viewed page title for each visitor with at least one page view."""
    page_views = dataset.events(spark, data_dir).where(is_page_view())
    return dim_visitor_profile(page_views).select(
        VISITOR_KEY, "most_visited_page_title"
    )


def query_modal_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's most frequent device, platform, country, city, browser and OS."""
    return _select_profile_columns(spark, data_dir, *MODAL_ATTRIBUTES)


def query_max_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users mart attributes, each aggregated as the maximum value per visitor."""
    return dim_users(dataset.events(spark, data_dir)).select(
        VISITOR_KEY, *USER_ATTRIBUTES
    )


def query_visitor_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile enrichments: bounces, first touch, top page and modal attributes."""
    enrichment_columns = (
        *measures.ACQUISITION_COLUMNS,
        "most_visited_page_title",
        *MODAL_ATTRIBUTES,
    )
    return _select_profile_columns(
        spark, data_dir, "bounce_sessions", *enrichment_columns
    )

"""Definitions of visitors, sessions, page views and sales in terms of curated columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, unix_micros

from footfall.functions.urls import strip_query_and_fragment

VISITOR_KEY = "user_pseudo_id"
SESSION_KEY = (VISITOR_KEY, "session_id")
CHANNEL_COLUMNS = ("traffic_source", "traffic_medium", "traffic_campaign")

# Source field for ``purchase_revenue_usd`` in the nested exports.
RAW_REVENUE_COLUMN = "ecommerce.purchase_revenue_in_usd"


def has_event_name(event_name: str) -> Column:
    """Check whether the event name matches exactly, including case and whitespace."""
    return col("event_name") == event_name


def is_page_view() -> Column:
    return has_event_name("page_view")


def is_sale() -> Column:
    """Check for positive revenue. The event name is ignored because orders can be re-sent."""
    return col("purchase_revenue_usd") > 0


def all_not_null(*columns: str) -> Column:
    """Check that no column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    condition = col(columns[0]).isNotNull()
    for column in columns[1:]:
        condition &= col(column).isNotNull()
    return condition


def page() -> Column:
    """Return the event's URL without its query string and fragment."""
    return strip_query_and_fragment("page_location").alias("page")


def moment() -> Column:
    """Return the event time in epoch microseconds, independent of time zone settings."""
    return unix_micros("event_timestamp").alias("moment")

"""Business metric definitions shared by marts, reports and live tables."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, when

from footfall.functions.events import CHANNEL_COLUMNS, is_page_view, is_sale
from footfall.functions.numbers import to_money, total
from footfall.functions.ordering import nulls_last_sort_key

ACQUISITION_COLUMNS = {
    "acquisition_source": "traffic_source",
    "acquisition_medium": "traffic_medium",
    "acquisition_campaign": "traffic_campaign",
}


def pageviews() -> Column:
    return count_if(is_page_view())


def revenue() -> Column:
    """Sum exact net revenue across all event names, including refunds and duplicates."""
    return total(to_money("purchase_revenue_usd"))


def order_id() -> Column:
    """Return the transaction id for a sale, or null for any other event."""
    return when(is_sale(), col("transaction_id"))


def transactions() -> Column:
    """Count distinct order ids on sales, so a re-sent purchase is counted once."""
    return count_distinct(order_id())


def engagement_msec() -> Column:
    return total("engagement_time_msec")


def seconds(msec: Column) -> Column:
    return msec / 1000


def max_attributes(attributes: Mapping[str, str]) -> list[Column]:
    """Return the max non-null value for each ``alias: column``. Strings compare in byte order."""
    return [F.max(column).alias(alias) for alias, column in attributes.items()]


def first_touch() -> Column:
    """Return the group's first row by date, timestamp and channel, as a struct of those columns."""
    return F.min(nulls_last_sort_key("event_date", "event_timestamp", *CHANNEL_COLUMNS))


def acquisition_columns(touchpoint: Column) -> list[Column]:
    """Extract the three acquisition columns from a :func:`first_touch` struct."""
    return [
        touchpoint[column].alias(alias) for alias, column in ACQUISITION_COLUMNS.items()
    ]


def is_bounce(session_pageviews: Column, session_revenue: Column) -> Column:
    """Check for exactly one page view and no net revenue, ignoring other events and engagement."""
    return (session_pageviews == 1) & (session_revenue == 0)


def visitor_type(session_count: Column) -> Column:
    """Return ``New`` for exactly one session, otherwise ``Returning`` (even for zero sessions)."""
    return when(session_count == 1, "New").otherwise("Returning")

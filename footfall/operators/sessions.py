"""Session-level aggregation of events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from footfall.functions import measures
from footfall.functions.events import SESSION_KEY, all_not_null


def aggregate_sessions(
    events: DataFrame, *extra_aggs: Column, attributes: Sequence[str] = ()
) -> DataFrame:
    """Aggregate events to one row per visitor and session ID, including null keys.

    Each row has ``events``, ``pageviews``, ``revenue``, ``engagement_msec``, ``bounced`` and
    ``converted``, the maximum of each column in ``attributes``, and any ``extra_aggs``.
    Spark prunes unused columns all the way down to the scan.
    """
    return (
        events.groupBy(*SESSION_KEY)
        .agg(
            count("*").alias("events"),
            measures.pageviews().alias("pageviews"),
            measures.revenue().alias("revenue"),
            measures.engagement_msec().alias("engagement_msec"),
            *[F.max(attribute).alias(attribute) for attribute in attributes],
            *extra_aggs,
        )
        .withColumns(
            {
                "bounced": measures.is_bounce(col("pageviews"), col("revenue")),
                "converted": col("revenue") > 0,
            }
        )
    )


def sessions(
    events: DataFrame, *extra_aggs: Column, attributes: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`aggregate_sessions` to events with non-null visitor and session IDs."""
    return aggregate_sessions(
        events.where(all_not_null(*SESSION_KEY)), *extra_aggs, attributes=attributes
    )


def converted_sessions(events: DataFrame) -> DataFrame:
    """Return the keys of sessions with positive net revenue, reading only rows with revenue."""
    revenue_sessions = sessions(events.where(all_not_null("purchase_revenue_usd")))
    return revenue_sessions.where("converted").select(*SESSION_KEY, "converted")

"""First-touch, last-touch and linear models for attributing revenue to channels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from footfall.functions import measures
from footfall.functions.events import (
    CHANNEL_COLUMNS,
    VISITOR_KEY,
    all_not_null,
    is_sale,
    moment,
)
from footfall.functions.numbers import ratio
from footfall.functions.times import MICROS_PER_DAY
from footfall.operators.lookups import Lookup
from footfall.operators.relational import union_by_name
from footfall.operators.sessions import sessions
from footfall.operators.timeline import asof_join, range_sum
from footfall.sources import dataset
from footfall.sources.scratch import materialize

DIRECT = "(direct)"
LOOKBACK_DAYS = 30

# Sum shares as decimals so that a share leaving the range is subtracted without rounding error.
_SHARE_TYPE = "decimal(36,18)"


def first_touch_attribution(events: DataFrame) -> DataFrame:
    """Attribute each visitor's lifetime revenue to the channel of their first event."""
    # Pre-aggregating by channel and date needs no sort and leaves few rows to rank.
    daily_channel_stats = (
        events.where(all_not_null(VISITOR_KEY))
        .groupBy(VISITOR_KEY, "event_date", *CHANNEL_COLUMNS)
        .agg(
            F.min("event_timestamp").alias("event_timestamp"),
            F.min("session_id").alias("least_session"),
            F.max("session_id").alias("greatest_session"),
            bool_or(is_sale()).alias("converted"),
            measures.revenue().alias("revenue"),
        )
    )
    visitors = daily_channel_stats.groupBy(VISITOR_KEY).agg(
        *measures.acquisition_columns(measures.first_touch()),
        (F.min("least_session") < F.max("greatest_session")).alias("returned"),
        bool_or("converted").alias("converted"),
        F.sum("revenue").alias("revenue"),
    )
    return (
        visitors.groupBy(*measures.ACQUISITION_COLUMNS)
        .agg(
            count("*").alias("visitors"),
            count_if("returned").alias("returning_visitors"),
            count_if("converted").alias("converted_visitors"),
            F.sum("revenue").cast("double").alias("revenue_usd"),
        )
        .withColumn("revenue_per_visitor", ratio("revenue_usd", "visitors"))
    )


def last_touch_attribution(
    events: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Attribute each sale to the visitor's latest non-direct event in the prior ``lookback_days``.

    That event may be the sale itself. Sales with no visitor, timestamp or matching touch get null
    channel columns, so every sale is counted exactly once. Refunds are ignored.
    """
    sales = materialize(
        events.where(is_sale())
        .groupBy(VISITOR_KEY, moment())
        .agg(count("*").alias("sale_rows"), measures.revenue().alias("revenue"))
    )
    has_join_keys = all_not_null(VISITOR_KEY, "moment")
    buyers = Lookup(
        sales.where(has_join_keys).select(VISITOR_KEY).distinct(), [VISITOR_KEY]
    )
    non_direct_events = events.where(
        (col("traffic_source") != DIRECT) & all_not_null(VISITOR_KEY, "event_timestamp")
    )
    touches = (
        buyers.narrow(non_direct_events)
        .select(VISITOR_KEY, moment(), *CHANNEL_COLUMNS)
        .distinct()
    )
    joined_sales = asof_join(
        sales.where(has_join_keys), touches, [VISITOR_KEY], "moment"
    )
    last_touch = when(
        col("match.moment") >= col("moment") - lookback_days * MICROS_PER_DAY,
        col("match"),
    )
    return (
        union_by_name(joined_sales, sales.where(~has_join_keys))
        .groupBy(*[last_touch[name].alias(name) for name in CHANNEL_COLUMNS])
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            F.sum("revenue").cast("double").alias("revenue_usd"),
        )
    )


def linear_attribution(
    events: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Split each conversion equally across the visitor's sessions in the prior ``lookback_days``.

    Joining conversions to their touches would be quadratic for a hot visitor key. Instead, a
    backward range sum counts each conversion's touches, and a forward range sum adds up the
    shares attributed to each session.
    """
    channel_columns = ["traffic_source", "traffic_medium"]
    lookback_micros = lookback_days * MICROS_PER_DAY
    timestamped_events = events.where(all_not_null("event_timestamp"))
    buyers = Lookup(
        timestamped_events.where(is_sale()).select(VISITOR_KEY).distinct(),
        [VISITOR_KEY],
    )
    session_starts = materialize(
        sessions(
            buyers.narrow(timestamped_events),
            F.min(moment()).alias("moment"),
            attributes=channel_columns,
        )
        .groupBy(VISITOR_KEY, "moment", *channel_columns)
        .agg(
            count("*").alias("sessions"),
            count_if("converted").alias("won"),
            F.sum(when(col("converted"), col("revenue"))).alias("earned"),
        )
    )
    touches = {"touches": col("sessions")}
    touch_counts = materialize(
        range_sum(
            session_starts, [VISITOR_KEY], "moment", touches, before=lookback_micros
        )
    )
    shares = {
        "conversions": ratio("won", "touches").cast(_SHARE_TYPE),
        "revenue_usd": ratio("earned", "touches").cast(_SHARE_TYPE),
    }
    attributed_totals = [
        F.sum(col(name).cast("double") * col("sessions")).alias(name) for name in shares
    ]
    return (
        range_sum(touch_counts, [VISITOR_KEY], "moment", shares, after=lookback_micros)
        .where(col("conversions") > 0)
        .groupBy(*channel_columns)
        .agg(*attributed_totals)
    )


def query_first_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lifetime revenue by each visitor's acquisition channel."""
    return first_touch_attribution(dataset.events(spark, data_dir))


def query_last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by the last non-direct channel within a 30-day lookback window."""
    return last_touch_attribution(dataset.events(spark, data_dir))


def query_linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversions split equally across the sessions in a 30-day lookback window."""
    return linear_attribution(dataset.events(spark, data_dir))

"""Summary metrics by date, channel, geography and technology."""

from itertools import compress, product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_date,
    weekday,
)

from footfall.functions import measures
from footfall.functions.events import (
    CHANNEL_COLUMNS,
    SESSION_KEY,
    VISITOR_KEY,
    all_not_null,
    moment,
)
from footfall.functions.numbers import ratio, total
from footfall.functions.times import MICROS_PER_HOUR, period_start
from footfall.operators.distincts import aggregate_members_by_level
from footfall.operators.relational import union_by_name
from footfall.operators.sessions import sessions
from footfall.operators.timeline import running_sum
from footfall.sources import dataset

GEO_COLUMNS = ("geo_continent", "geo_country", "geo_region", "geo_city")
TECHNOLOGY_COLUMNS = ("platform", "device_category", "device_os", "device_browser")


def _outcome_counts() -> list[Column]:
    return [
        count("*").alias("sessions"),
        count_if("bounced").alias("bounces"),
        count_if("converted").alias("conversions"),
    ]


def _outcome_rates() -> dict[str, Column]:
    return {
        "bounce_rate": ratio("bounces", "sessions"),
        "conversion_rate": ratio("conversions", "sessions"),
    }


def _totals(*names: str) -> list[Column]:
    return [total(name).alias(name) for name in names]


def daily_overview(events: DataFrame) -> DataFrame:
    """Return visitors, sessions, bounces, conversions and revenue per date.

    Session outcomes use all of a session's dated events and are attributed to its first date.
    Events with a null date are excluded.
    """
    valid_events = events.where(all_not_null("event_date"))
    # Both windows run after aggregation, on at most one row per date in each partition.
    is_first_day = col("event_date") == F.min("event_date").over(
        Window.partitionBy(VISITOR_KEY)
    )
    prior_week_window = (
        Window.partitionBy(weekday("event_date"))
        .orderBy(unix_date("event_date"))
        .rangeBetween(-7, -7)
    )
    daily_visitor_metrics = (
        valid_events.groupBy(VISITOR_KEY, "event_date")
        .agg(
            count("*").alias("events"),
            measures.pageviews().alias("pageviews"),
            measures.revenue().alias("revenue"),
        )
        .withColumn("is_new", all_not_null(VISITOR_KEY) & is_first_day)
    )
    daily_session_metrics = (
        sessions(valid_events, F.min("event_date").alias("event_date"))
        .groupBy("event_date")
        .agg(*_outcome_counts())
    )
    return (
        union_by_name(daily_visitor_metrics, daily_session_metrics)
        .groupBy("event_date")
        .agg(
            *_totals("events", "pageviews"),
            count(VISITOR_KEY).alias("visitors"),
            count_if("is_new").alias("new_visitors"),
            total("revenue").cast("double").alias("revenue_usd"),
            *_totals("sessions", "bounces", "conversions"),
        )
        .withColumns(_outcome_rates())
        .withColumn("visitors_week_before", F.max("visitors").over(prior_week_window))
    )


def channel_performance(events: DataFrame) -> DataFrame:
    """Return session counts and outcomes per source, medium and campaign.

    As in the sessions mart, each channel column takes its maximum value within the session.
    """
    return (
        sessions(events, attributes=CHANNEL_COLUMNS)
        .groupBy(*CHANNEL_COLUMNS)
        .agg(
            *_outcome_counts(),
            count_distinct(VISITOR_KEY).alias("visitors"),
            F.sum("revenue").cast("double").alias("revenue_usd"),
            measures.seconds(F.sum("engagement_msec")).alias("engagement_sec"),
        )
        .withColumns(
            {
                **_outcome_rates(),
                "revenue_per_session": ratio("revenue_usd", "sessions"),
                "avg_engagement_sec": ratio("engagement_sec", "sessions"),
            }
        )
        .drop("engagement_sec")
    )


def geo_rollup(events: DataFrame) -> DataFrame:
    """Return exact reach and revenue at each level from global (``geo_level`` 0) to city (4).

    Events are pre-aggregated to one row per city and session before being expanded to five levels.
    Each later aggregation drops one grouping key: first the session, then the visitor.
    """
    city_sessions = events.groupBy(*GEO_COLUMNS, *SESSION_KEY).agg(
        count("*").alias("events"), measures.revenue().alias("revenue")
    )
    grouping_sets = [GEO_COLUMNS[:depth] for depth in range(len(GEO_COLUMNS) + 1)]
    return (
        aggregate_members_by_level(
            city_sessions, grouping_sets, SESSION_KEY, ["events", "revenue"]
        )
        .groupBy(col("level").alias("geo_level"), *GEO_COLUMNS)
        .agg(
            *_totals("events"),
            count_distinct(VISITOR_KEY).alias("visitors"),
            count_if(all_not_null(*SESSION_KEY)).alias("sessions"),
            total("revenue").cast("double").alias("revenue_usd"),
        )
    )


def technology_cube(events: DataFrame) -> DataFrame:
    """Return session outcomes for every grouping set of platform, device, OS and browser.

    ``rolled_up`` is a bitmask of the omitted columns (8, 4, 2 and 1, in that order), which
    distinguishes a rolled-up null from a null in the data.
    """
    outcome_columns = ("sessions", "bounces", "conversions")
    visitor_outcomes = (
        sessions(events, attributes=TECHNOLOGY_COLUMNS)
        .groupBy(*TECHNOLOGY_COLUMNS, VISITOR_KEY)
        .agg(*_outcome_counts())
    )
    column_masks = product([True, False], repeat=len(TECHNOLOGY_COLUMNS))
    grouping_sets = [list(compress(TECHNOLOGY_COLUMNS, mask)) for mask in column_masks]
    return (
        aggregate_members_by_level(
            visitor_outcomes, grouping_sets, [VISITOR_KEY], outcome_columns
        )
        .groupBy(col("level").alias("rolled_up"), *TECHNOLOGY_COLUMNS)
        .agg(*_totals(*outcome_columns), count("*").alias("visitors"))
    )


def concurrent_sessions(events: DataFrame) -> DataFrame:
    """Return session starts per UTC hour and the peak concurrency measured at those starts.

    A session is open from its first event through its last. It contributes +1 to a running sum at
    its start and -1 one microsecond after its end, so the cost is independent of its duration.
    """
    session_intervals = sessions(
        events.where(all_not_null("event_timestamp")),
        F.min(moment()).alias("start"),
        F.max(moment()).alias("end"),
    )
    boundary_deltas = array(
        struct(col("start").alias("moment"), lit(1).alias("change")),
        struct((col("end") + 1).alias("moment"), lit(-1).alias("change")),
    )
    net_changes = (
        session_intervals.select(inline(boundary_deltas))
        .groupBy("moment")
        .agg(F.sum("change").alias("net"), count_if(col("change") > 0).alias("started"))
    )
    peak = F.min(struct(-col("open"), "moment", "open"))
    return (
        running_sum(net_changes, [], "moment", {"open": col("net")})
        .where(col("started") > 0)
        .groupBy(
            timestamp_micros(period_start(col("moment"), MICROS_PER_HOUR)).alias(
                "hour_start"
            )
        )
        .agg(
            F.sum("started").alias("sessions_started"),
            peak["open"].alias("peak_open"),
            timestamp_micros(peak["moment"]).alias("peak_at"),
        )
    )


def query_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the site's daily summary metrics."""
    return daily_overview(dataset.events(spark, data_dir))


def query_channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report session metrics per source, medium and campaign."""
    return channel_performance(dataset.events(spark, data_dir))


def query_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact reach and revenue at every geographic level from global to city."""
    return geo_rollup(dataset.events(spark, data_dir))


def query_technology_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bounces and conversions per technology combination to find compatibility issues."""
    return technology_cube(dataset.events(spark, data_dir))


def query_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly session starts and peak concurrency for capacity planning."""
    return concurrent_sessions(dataset.events(spark, data_dir))

"""Audience reports: visitor segments, habits, activity and retention."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    first,
    inline,
    lead,
    least,
    lit,
    struct,
    when,
)

from footfall.functions import measures
from footfall.functions.events import VISITOR_KEY, all_not_null, is_sale
from footfall.functions.numbers import ratio, total
from footfall.functions.ordering import frequency_sort_key
from footfall.functions.times import week_start
from footfall.marts.profile import MODAL_ATTRIBUTES, segment_labels
from footfall.operators.calendar import explode_date_range
from footfall.operators.relational import scalar_aggregate, union_by_name
from footfall.operators.sessions import aggregate_sessions
from footfall.operators.tallies import count_low_cardinality_values
from footfall.sources import dataset
from footfall.sources.scratch import materialize

HABIT_ATTRIBUTES = (*MODAL_ATTRIBUTES.values(), "device_language")
ACTIVITY_WINDOWS = (1, 7, 28)


def visitor_segments(events: DataFrame) -> DataFrame:
    """Return size, revenue and recency per profile segment. Null ids count as one visitor."""
    visitors = (
        aggregate_sessions(
            events,
            count_if(is_sale()).alias("sales"),
            F.max("event_date").alias("last_date"),
        )
        .groupBy(VISITOR_KEY)
        .agg(
            count("session_id").alias("total_sessions"),
            F.sum("sales").alias("sales"),
            F.sum("revenue").alias("revenue"),
            F.max("last_date").alias("last_date"),
        )
        .withColumn(
            "days_away",
            datediff(scalar_aggregate(events, F.max("event_date")), "last_date"),
        )
    )
    # The unpartitioned window is safe because there are at most six segments.
    total_visitors = F.sum(count("*")).over(Window.partitionBy())
    return visitors.groupBy(
        *[label.alias(name) for name, label in segment_labels().items()]
    ).agg(
        count("*").alias("visitors"),
        ratio(count("*"), total_visitors).alias("visitor_share"),
        F.sum("total_sessions").alias("sessions"),
        F.sum("revenue").cast("double").alias("revenue_usd"),
        avg("days_away").alias("avg_days_since_last_visit"),
    )


def visitor_habits(
    events: DataFrame, attributes: Sequence[str] = HABIT_ATTRIBUTES
) -> DataFrame:
    """Return the mode of each string attribute per visitor, with its share of their events.

    Null counts as a value. Ties resolve to the smallest value, with nulls last.
    """
    most_frequent = F.min(frequency_sort_key())
    return (
        count_low_cardinality_values(
            events.where(all_not_null(VISITOR_KEY)), [VISITOR_KEY], attributes
        )
        .groupBy(VISITOR_KEY, "attribute")
        .agg(
            most_frequent["value"].alias("top_value"),
            F.max("occurrences").alias("top_events"),
            ratio(F.max("occurrences"), F.sum("occurrences")).alias("top_share"),
            count("*").alias("distinct_values"),
        )
    )


def rolling_active_visitors(events: DataFrame) -> DataFrame:
    """Return exact rolling 1-, 7- and 28-day active visitor counts for every date.

    Each active day starts an interval that ends after the window length or on the visitor's next
    active day, whichever is first. A visitor's intervals never overlap, so a running sum of starts
    (+1) and ends (-1) gives the distinct count without exploding each row across 28 days.
    """
    event_date = col("event_date")
    next_active_date = lead(event_date).over(
        Window.partitionBy(VISITOR_KEY).orderBy(event_date)
    )
    # Both windows have at most one row per date in each partition.
    intervals = (
        events.where(col("is_active_user") & all_not_null(VISITOR_KEY, "event_date"))
        .select(VISITOR_KEY, event_date)
        .distinct()
        .withColumn(
            "gap",
            least(datediff(next_active_date, event_date), lit(max(ACTIVITY_WINDOWS))),
        )
        .groupBy(event_date, "gap")
        .count()
    )

    def build_delta(days: int, date: Column, sign: int) -> Column:
        visitor_delta = (col("count") * sign).alias("change")
        return struct(lit(days).alias("days"), date.alias("event_date"), visitor_delta)

    def get_interval_end(days: int) -> Column:
        return date_add(event_date, least("gap", lit(days)))

    start_deltas = [build_delta(days, event_date, 1) for days in ACTIVITY_WINDOWS]
    end_deltas = [
        build_delta(days, get_interval_end(days), -1) for days in ACTIVITY_WINDOWS
    ]
    date_bounds = events.agg(
        F.min(event_date).alias("first"), F.max(event_date).alias("last")
    )
    calendar = explode_date_range(date_bounds, col("first"), col("last"))

    def count_active_visitors(days: int) -> Column:
        net_change = total(when(col("days") == days, col("change")))
        return (
            F.sum(net_change).over(Window.orderBy(event_date)).alias(f"active_{days}d")
        )

    return (
        union_by_name(
            calendar, intervals.select(inline(array(*start_deltas, *end_deltas)))
        )
        .groupBy(event_date)
        .agg(
            *map(count_active_visitors, ACTIVITY_WINDOWS),
            (count("first") > 0).alias("in_calendar"),
        )
        .where("in_calendar")
        .drop("in_calendar")
        .withColumn("stickiness", ratio("active_1d", "active_28d"))
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Return weekly retention and revenue for cohorts defined by the week of the first visit."""
    # Both windows have at most one row per week in each partition.
    activity = materialize(
        events.where(all_not_null(VISITOR_KEY, "event_date"))
        .groupBy(VISITOR_KEY, week_start("event_date").alias("week"))
        .agg(measures.revenue().alias("revenue"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(VISITOR_KEY)))
        .groupBy("cohort_week", "week")
        .agg(count("*").alias("visitors"), F.sum("revenue").alias("revenue"))
    )
    calendar = explode_date_range(
        activity.select("cohort_week").distinct(),
        col("cohort_week"),
        scalar_aggregate(activity, F.max("week")),
    ).select("cohort_week", week_start("event_date").alias("week"))
    cohort_window = Window.partitionBy("cohort_week").orderBy("week")
    cohort_size = first("visitors").over(cohort_window)
    cumulative_revenue = F.sum("revenue").over(cohort_window)
    return (
        union_by_name(activity, calendar)
        .groupBy("cohort_week", "week")
        .agg(total("visitors").alias("visitors"), total("revenue").alias("revenue"))
        .select(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_number"),
            cohort_size.alias("cohort_size"),
            col("visitors").alias("active_visitors"),
            ratio("visitors", cohort_size).alias("retention"),
            col("revenue").cast("double").alias("revenue_usd"),
            ratio(cumulative_revenue, cohort_size).alias(
                "cumulative_revenue_per_visitor"
            ),
        )
    )


def query_visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, returning, converted and high-value visitors with their revenue and recency."""
    return visitor_segments(dataset.events(spark, data_dir))


def query_visitor_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each visitor's most frequent device, platform, location, browser, OS and language."""
    return visitor_habits(dataset.events(spark, data_dir))


def query_rolling_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rolling 1-, 7- and 28-day active visitor counts."""
    return rolling_active_visitors(dataset.events(spark, data_dir))


def query_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and revenue by weekly cohort."""
    return cohort_retention(dataset.events(spark, data_dir))

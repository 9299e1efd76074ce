"""Visitor lifecycle reports. Events with a null date or visitor id are excluded.

Window functions run after aggregation, on at most one row per date in each partition.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    lead,
    product,
    row_number,
    struct,
)

from footfall.functions import measures
from footfall.functions.events import VISITOR_KEY, all_not_null, is_sale
from footfall.functions.numbers import ratio, total
from footfall.marts.profile import segment_labels, visitor_days
from footfall.operators.relational import scalar_aggregate, union_by_name
from footfall.operators.sessions import sessions
from footfall.sources import dataset


def visitor_history(events: DataFrame) -> DataFrame:
    """Return each visitor's segment history (SCD Type 2), with one row per validity interval.

    A refresh overwrites the profile, so use this to look up a segment as of the end of an
    earlier day. ``valid_from`` is inclusive; ``valid_until`` is exclusive and is null for the
    current record.
    """
    valid_events = events.where(all_not_null(VISITOR_KEY, "event_date"))
    daily_sales = valid_events.groupBy(VISITOR_KEY, "event_date").agg(
        count_if(is_sale()).alias("sales"), measures.revenue().alias("revenue")
    )
    start_date = F.min("event_date").alias("event_date")
    session_starts = sessions(valid_events, start_date).select(
        VISITOR_KEY, "event_date", "session_id"
    )

    visitor_window = Window.partitionBy(VISITOR_KEY).orderBy("event_date")
    labels = segment_labels()
    segment = struct(*labels)
    return (
        union_by_name(daily_sales, session_starts)
        .groupBy(VISITOR_KEY, "event_date")
        .agg(
            F.sum(count("session_id")).over(visitor_window).alias("total_sessions"),
            F.sum(total("sales")).over(visitor_window).alias("sales"),
            F.sum(total("revenue")).over(visitor_window).alias("revenue"),
        )
        .withColumns(labels)
        .withColumn("is_change", ~segment.eqNullSafe(lag(segment).over(visitor_window)))
        .where("is_change")
        .select(
            VISITOR_KEY,
            col("event_date").alias("valid_from"),
            lead("event_date").over(visitor_window).alias("valid_until"),
            *labels,
        )
    )


def return_curve(events: DataFrame) -> DataFrame:
    """Estimate the share of visitors who return within ``days``, per first-touch medium.

    Recent visitors have had little time to return and would bias a simple ratio downward. The
    Kaplan-Meier estimator handles this right-censoring by counting them only for the days observed.
    ``at_risk`` counts visitors observed for at least that long who had not returned earlier.
    """
    valid_events = events.where(all_not_null(VISITOR_KEY, "event_date"))
    visitor_window = Window.partitionBy(VISITOR_KEY).orderBy("event_date")
    observation_end = coalesce(
        "next_date", scalar_aggregate(valid_events, F.max("event_date"))
    )
    duration_counts = (
        visitor_days(valid_events)
        .withColumn("next_date", lead("event_date").over(visitor_window))
        .withColumn("day_no", row_number().over(visitor_window))
        .where(col("day_no") == 1)
        .withColumn("days", datediff(observation_end, "event_date"))
        .groupBy(col("touch.traffic_medium").alias("acquisition_medium"), "days")
        .agg(count("*").alias("visitors"), count("next_date").alias("returned"))
    )
    medium_window = Window.partitionBy("acquisition_medium")
    survival_probability = product(1 - ratio("returned", "at_risk")).over(
        medium_window.orderBy("days")
    )
    return (
        duration_counts.withColumn(
            "at_risk", F.sum("visitors").over(medium_window.orderBy(desc("days")))
        )
        .where(col("returned") > 0)
        .withColumn("share_returned", 1 - survival_probability)
        .select("acquisition_medium", "days", "at_risk", "returned", "share_returned")
    )


def query_visitor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date ranges in which each visitor was returning, converted or high-value."""
    return visitor_history(dataset.events(spark, data_dir))


def query_return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how soon visitors return on a later day, per acquisition medium."""
    return return_curve(dataset.events(spark, data_dir))

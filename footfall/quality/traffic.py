"""Bot detection and daily traffic anomaly detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lag,
    least,
    struct,
    timestamp_micros,
    weekday,
    when,
)

from footfall.functions import measures
from footfall.functions.events import VISITOR_KEY, all_not_null, is_page_view, moment
from footfall.functions.numbers import ratio, total
from footfall.functions.times import MICROS_PER_SECOND
from footfall.operators.calendar import explode_date_range
from footfall.operators.lookups import Lookup
from footfall.operators.relational import scalar_aggregate, union_by_name
from footfall.operators.timeline import range_sum
from footfall.sources import dataset
from footfall.sources.scratch import materialize

WEEKS_COMPARED = 4


def robot_visitors(events: DataFrame, views: int = 30, seconds: int = 60) -> DataFrame:
    """Return traffic metrics for visitors with at least ``views`` page views in under ``seconds``."""
    candidates = Lookup(
        events.where(all_not_null(VISITOR_KEY))
        .groupBy(VISITOR_KEY)
        .agg(count("*").alias("total_events"), measures.pageviews().alias("pageviews"))
        .where(col("pageviews") >= views),
        [VISITOR_KEY],
    )
    page_views = events.where(
        is_page_view() & all_not_null(VISITOR_KEY, "event_timestamp")
    )
    view_counts = candidates.narrow(page_views).groupBy(VISITOR_KEY, moment()).count()
    peak = F.min(struct(-col("burst"), "moment", "burst"))
    window_micros = seconds * MICROS_PER_SECOND - 1
    return (
        range_sum(
            view_counts,
            [VISITOR_KEY],
            "moment",
            {"burst": col("count")},
            after=window_micros,
        )
        .where(col("burst") >= views)
        .groupBy(VISITOR_KEY)
        .agg(
            peak["burst"].alias("peak_pageviews"),
            timestamp_micros(peak["moment"]).alias("peak_start"),
        )
        .join(candidates.rows.drop("pageviews"), VISITOR_KEY)
        .withColumn(
            "event_share", ratio("total_events", scalar_aggregate(events, count("*")))
        )
    )


def traffic_anomalies(events: DataFrame, factor: float = 2.0) -> DataFrame:
    """Compare each medium's daily event count with its same-weekday median of the prior four weeks.

    A day is ``high`` or ``low`` if it deviates by more than a factor of ``factor``. Missing days
    are zero-filled so that outages are detected.
    """
    daily_counts = materialize(
        events.where(all_not_null("event_date"))
        .groupBy("traffic_medium", "event_date")
        .count()
    )
    min_date = scalar_aggregate(daily_counts, F.min("event_date"))
    max_date = scalar_aggregate(daily_counts, F.max("event_date"))
    date_spine = explode_date_range(
        daily_counts.select("traffic_medium").distinct(), min_date, max_date
    )
    weekday_window = Window.partitionBy("traffic_medium", weekday("event_date"))
    lagged_counts = [
        lag("events", weeks).over(weekday_window.orderBy("event_date"))
        for weeks in range(1, WEEKS_COMPARED + 1)
    ]
    trimmed_sum = sum(lagged_counts) - least(*lagged_counts) - greatest(*lagged_counts)
    anomaly_label = (
        when(col("events") > col("expected") * factor, "high")
        .when(col("events") < col("expected") / factor, "low")
        .otherwise("usual")
    )
    return (
        union_by_name(daily_counts, date_spine)
        .groupBy("traffic_medium", "event_date")
        .agg(total("count").alias("events"))
        .withColumn("expected", trimmed_sum / 2)
        .where(all_not_null("expected"))
        .withColumn("verdict", anomaly_label)
    )


def query_robot_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify likely bots by their page view rate."""
    return robot_visitors(dataset.events(spark, data_dir))


def query_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a medium's traffic deviates sharply from its baseline."""
    return traffic_anomalies(dataset.events(spark, data_dir))

"""Forecast two weeks of daily visitors per traffic medium from historical data."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    date_sub,
    datediff,
    floor,
    lit,
    percentile,
    posexplode,
    when,
)

from footfall.functions.events import VISITOR_KEY, all_not_null
from footfall.functions.numbers import ratio, total
from footfall.models.holdout import HOLDOUT_DAYS, with_age
from footfall.operators.calendar import explode_date_range
from footfall.operators.relational import (
    null_safe_join,
    scalar_aggregate,
    union_by_name,
)
from footfall.sources import dataset
from footfall.sources.scratch import materialize

# Weight of the most recent day. Weights are integers, so sums do not depend on row order.
_FULL_WEIGHT = 1_000_000


class HalfLives(NamedTuple):
    """Decay half-lives, in days, for the weekly seasonality, medium shares and traffic level."""

    pattern: float = 56
    shares: float = 21
    level: float = 10


def traffic_forecast(
    events: DataFrame, half_lives: HalfLives = HalfLives()
) -> DataFrame:
    """Return forecast and actual visitors per holdout date for each medium seen in the history.

    A single medium is too noisy to estimate its own weekly seasonality, so the site total is
    forecast and then allocated by each medium's share. The full history is used, with recent days
    weighted most heavily.
    """
    half_lives = HalfLives(*half_lives)
    daily_visitors = with_age(
        materialize(
            events.where(all_not_null("event_date"))
            .groupBy("traffic_medium", "event_date")
            .agg(count_distinct(VISITOR_KEY).alias("visitors"))
        )
    )
    history = daily_visitors.where(col("age") >= HOLDOUT_DAYS)
    weighted_visitors = total(
        col("visitors") * _decay_weight(col("age") - HOLDOUT_DAYS, half_lives.shares)
    )
    medium_shares = (
        history.groupBy("traffic_medium")
        .agg(weighted_visitors.alias("recent"))
        .withColumn(
            "share", ratio("recent", scalar_aggregate(history, weighted_visitors))
        )
    )
    latest_date = scalar_aggregate(daily_visitors, F.max("event_date"))
    date_spine = explode_date_range(
        medium_shares, date_sub(latest_date, HOLDOUT_DAYS - 1), latest_date
    )
    site_forecast = _forecast_site_totals(
        history, date_sub(latest_date, HOLDOUT_DAYS), half_lives
    )
    return (
        null_safe_join(
            date_spine, daily_visitors, ["traffic_medium", "event_date"], "left"
        )
        .withColumn("weekday", F.weekday("event_date"))
        .join(site_forecast, "weekday", "left")
        .select(
            "traffic_medium",
            "event_date",
            coalesce("visitors", lit(0)).alias("actual_visitors"),
            coalesce(col("share") * col("expected"), lit(0.0)).alias(
                "forecast_visitors"
            ),
        )
    )


def _decay_weight(days_ago: Column, half_life: float) -> Column:
    """Return a day's exponentially decayed weight, with a minimum of 1."""
    return floor(_FULL_WEIGHT * F.pow(0.5, days_ago / half_life)) + 1


def _forecast_site_totals(
    history: DataFrame, end_date: Column, half_lives: HalfLives
) -> DataFrame:
    """Forecast the ``expected`` visitors across all media for each ``weekday``.

    Each weekday's median is scaled by how recent days compare with their own weekday medians.
    Medians keep the forecast robust to outliers such as campaigns and outages.
    """

    def weighted_median(value: Column | str, half_life: float) -> Column:
        return percentile(value, 0.5, _decay_weight(col("ago"), half_life))

    start_date_df = history.agg(F.min("event_date").alias("first"))
    date_spine = explode_date_range(start_date_df, col("first"), end_date)
    weekday_window = Window.partitionBy("weekday")
    daily_totals = (
        union_by_name(history, date_spine)
        .groupBy("event_date")
        .agg(total("visitors").alias("visitors"))
        .withColumn("ago", datediff(end_date, "event_date"))
        .withColumn("weekday", F.weekday("event_date"))
        .withColumn(
            "usual",
            weighted_median("visitors", half_lives.pattern).over(weekday_window),
        )
    )
    level = weighted_median(ratio("visitors", "usual"), half_lives.level)
    # Fall back to the average for weekdays missing from a short history.
    baselines = [
        coalesce(F.max(when(col("weekday") == weekday, col("usual"))), avg("usual"))
        for weekday in range(7)
    ]
    weekday_forecasts = array(
        *[baseline * coalesce(level, lit(1.0)) for baseline in baselines]
    )
    return daily_totals.agg(weekday_forecasts.alias("week")).select(
        posexplode("week").alias("weekday", "expected")
    )


def query_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual visitors for the last 14 days."""
    return traffic_forecast(dataset.events(spark, data_dir))

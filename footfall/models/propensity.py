"""Predict each known visitor's probability of purchasing within the next 14 days."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    when,
)

from footfall.functions.events import VISITOR_KEY, all_not_null, has_event_name, is_sale
from footfall.functions.numbers import total
from footfall.models.classifier import train_and_score, log_bucket
from footfall.models.holdout import HOLDOUT_DAYS, with_age
from footfall.sources import dataset
from footfall.sources.scratch import materialize, materialize_with_metrics


def purchase_propensity(events: DataFrame) -> DataFrame:
    """Score visitors seen before the holdout and report the actual outcome in ``bought``.

    Each visitor snapshot takes its features from before a cutoff and its label from the period
    after it. The full history is split into such periods to train the model, which then scores the
    snapshot at the holdout cutoff. Periods last 14 days, or a third of the history if that is
    shorter, in which case the predicted probability is compounded to 14 days.
    """
    daily_activity, (max_age,) = materialize_with_metrics(
        with_age(events)
        .where(all_not_null(VISITOR_KEY))
        .groupBy(VISITOR_KEY, "age")
        .agg(
            count("*").alias("events"),
            count_if(has_event_name("add_to_cart")).alias("carts"),
            count_if(is_sale()).alias("sales"),
        ),
        oldest=greatest(F.max("age"), lit(HOLDOUT_DAYS)),
    )
    period_days = min(max((max_age - HOLDOUT_DAYS + 1) // 3, 1), HOLDOUT_DAYS)
    cutoffs = list(range(HOLDOUT_DAYS, max_age + 1, period_days))
    is_holdout = col("cutoff") == HOLDOUT_DAYS
    horizon = when(is_holdout, HOLDOUT_DAYS).otherwise(period_days)
    days_before_cutoff = col("age") - col("cutoff")
    is_history = days_before_cutoff >= 0
    purchased_in_horizon = days_before_cutoff.between(-horizon, -1) & (col("sales") > 0)

    def sum_history(column: str) -> Column:
        return total(when(is_history, col(column)))

    features = {
        "days_away": F.min(when(is_history, days_before_cutoff)),
        "active_days": count_if(is_history),
        "recent_days": count_if(days_before_cutoff.between(0, HOLDOUT_DAYS - 1)),
        "past_events": sum_history("events"),
        "past_carts": sum_history("carts"),
        "past_sales": sum_history("sales"),
    }
    snapshots = materialize(
        daily_activity.withColumn("cutoff", explode(lit(cutoffs)))
        .groupBy(VISITOR_KEY, "cutoff")
        .agg(
            sum_history("events").alias("history_events"),
            bool_or(purchased_in_horizon).cast("int").alias("bought"),
            *[log_bucket(value).alias(name) for name, value in features.items()],
        )
        .where(col("history_events") > 0)
    )
    train_df = snapshots.where(~is_holdout)
    holdout_df = snapshots.where(is_holdout)
    scored = train_and_score(train_df, holdout_df, list(features), "bought")
    compounded_score = 1 - F.pow(1 - col("score"), HOLDOUT_DAYS / period_days)
    return scored.select(
        VISITOR_KEY, "history_events", "bought", compounded_score.alias("score")
    )


def query_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known visitor's purchase probability and actual outcome for the last 14 days."""
    return purchase_propensity(dataset.events(spark, data_dir))

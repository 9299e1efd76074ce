"""Streaming matching of checkouts to purchases, used to detect payment issues."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    explode,
    isnotnull,
    timestamp_micros,
    unix_micros,
    when,
)

from footfall.functions.events import SESSION_KEY, all_not_null, has_event_name, moment
from footfall.functions.times import MICROS_PER_DAY, MICROS_PER_MINUTE, period_number
from footfall.sources import dataset, scratch
from footfall.streaming.runner import StreamRun
from footfall.streaming.tables import PARTITION_DAYS, LiveTable

COMPLETION_TIME = 30 * MICROS_PER_MINUTE

KEYS = (*SESSION_KEY, "checkout_at")
SCHEMA = """
    user_pseudo_id string, session_id bigint, checkout_at timestamp, purchased_at timestamp,
    completed boolean
"""


def match_checkouts(events: DataFrame) -> DataFrame:
    """Match each distinct checkout to its session's first purchase in the next 30 minutes.

    Sessions are split into 30-minute buckets to keep groups small, even for a stuck session. Each
    bucket holds its own checkout timestamps and the purchase timestamps from it and the next one.
    """
    is_checkout = has_event_name("begin_checkout")
    is_purchase = has_event_name("purchase")
    bucket = period_number(moment(), COMPLETION_TIME)
    buckets = when(is_purchase, array(bucket - 1, bucket)).otherwise(array(bucket))

    def is_in_completion_window(purchase_time: Column) -> Column:
        return purchase_time.between(col("checkout"), col("checkout") + COMPLETION_TIME)

    first_purchase = array_min(F.filter("purchases", is_in_completion_window))
    return (
        events.where(
            (is_checkout | is_purchase) & all_not_null(*SESSION_KEY, "event_timestamp")
        )
        .withColumn("half_hour", explode(buckets))
        .groupBy(*SESSION_KEY, "half_hour")
        .agg(
            collect_set(when(is_checkout, moment())).alias("checkouts"),
            collect_set(when(is_purchase, moment())).alias("purchases"),
        )
        .withColumn("checkout", explode("checkouts"))
        .select(
            *SESSION_KEY,
            timestamp_micros("checkout").alias("checkout_at"),
            timestamp_micros(first_purchase).alias("purchased_at"),
        )
        .withColumn("completed", isnotnull("purchased_at"))
    )


def keep_checkouts(
    events: DataFrame, folder: str, run: StreamRun, partition_days: int = PARTITION_DAYS
) -> DataFrame:
    """Maintain and return the checkout completion table, handling out-of-order events.

    A stream-stream join would emit an unmatched checkout only after the watermark passed, and would
    drop late purchases. An aggregation emits it immediately, and again when its bucket changes.
    """
    partition_expr = period_number(
        unix_micros("checkout_at"), partition_days * MICROS_PER_DAY
    )
    table = LiveTable(events.sparkSession, folder, SCHEMA, KEYS, partition_expr)
    return table.keep(match_checkouts(events), run)


def query_stream_checkout_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the curated events, and return every checkout with its completion status."""
    scratch_dir = scratch.new_scratch_path(spark, "checkouts")
    events = dataset.stream(spark, data_dir, "curated_events")
    return keep_checkouts(
        events, f"{scratch_dir}/table", StreamRun(f"{scratch_dir}/progress")
    )

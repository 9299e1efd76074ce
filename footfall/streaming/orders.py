"""Streaming deduplication of orders into a live table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, current_timestamp, lit, struct

from footfall.functions.events import RAW_REVENUE_COLUMN, VISITOR_KEY, all_not_null
from footfall.functions.ordering import nulls_last_sort_key
from footfall.functions.times import (
    MICROS_PER_DAY,
    period_number,
    whole_second_timestamp,
)
from footfall.sources import dataset, scratch
from footfall.sources.raw import is_export
from footfall.streaming.runner import StreamRun
from footfall.streaming.tables import PARTITION_DAYS, LiveTable

# ``filed_under`` is the partition key: the period of the order's earliest purchase event in the
# first batch that contained it. Late-arriving events do not change it, so an order never moves
# between partitions.
SCHEMA = """
    transaction_id string, purchased_at timestamp, user_pseudo_id string, amount_usd double,
    deliveries bigint, filed_under bigint
"""


def keep_unique_purchases(
    raw: DataFrame, folder: str, run: StreamRun, partition_days: int = PARTITION_DAYS
) -> DataFrame:
    """Upsert one row per order from a stream of nested exports into ``folder``; return the table.

    The state holds each order's delivery count and its first purchase event, ordered by timestamp,
    visitor and amount. That event need not arrive first, so arrival order does not matter.
    """
    event_micros = coalesce("event_timestamp", lit(0))
    purchases = raw.select(
        col("ecommerce.transaction_id").alias("transaction_id"),
        "event_timestamp",
        VISITOR_KEY,
        col(RAW_REVENUE_COLUMN).alias("amount_usd"),
        period_number(event_micros, partition_days * MICROS_PER_DAY).alias("period"),
        current_timestamp().alias("batch_time"),
    ).where(all_not_null("transaction_id") & (col("amount_usd") > 0))
    first_purchase = F.min(
        nulls_last_sort_key("event_timestamp", VISITOR_KEY, "amount_usd")
    )
    orders = purchases.groupBy("transaction_id").agg(
        whole_second_timestamp(first_purchase["event_timestamp"]).alias("purchased_at"),
        *[first_purchase[name].alias(name) for name in (VISITOR_KEY, "amount_usd")],
        count("*").alias("deliveries"),
        F.min(struct("batch_time", "period"))["period"].alias("filed_under"),
    )
    table = LiveTable(
        raw.sparkSession, folder, SCHEMA, ["transaction_id"], col("filed_under")
    )
    return table.keep(orders, run).drop("filed_under")


def query_stream_unique_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw arrivals and return the final deduplicated orders table."""
    work_dir = scratch.new_scratch_path(spark, "orders")
    raw = dataset.stream(spark, data_dir, "raw_arrivals").where(is_export("file_path"))
    return keep_unique_purchases(
        raw, f"{work_dir}/table", StreamRun(f"{work_dir}/progress")
    )

"""Streaming active visitor counts over a 30-minute window that slides every five minutes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnull,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
)

from footfall.functions import measures
from footfall.functions.events import VISITOR_KEY, all_not_null, moment
from footfall.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    period_number,
    period_start,
)
from footfall.operators.relational import union_by_name
from footfall.sources import dataset, scratch
from footfall.streaming.runner import StreamRun
from footfall.streaming.tables import PARTITION_DAYS, LiveTable

SLIDE_DURATION = 5 * MICROS_PER_MINUTE
WINDOW_DURATION = 30 * MICROS_PER_MINUTE

SCHEMA = """
    window_start timestamp, window_end timestamp, events bigint, pageviews bigint, visitors bigint
"""

# To limit skew, each (visitor, slot) key is first salted and deduplicated across this many shards.
_NUM_SHARDS = 64


def keep_active_visitors(
    events: DataFrame, folder: str, run: StreamRun, partition_days: int = PARTITION_DAYS
) -> DataFrame:
    """Maintain and return exact event, page view and visitor counts per sliding window.

    Stateful deduplication ensures that each visitor is counted only once per window. A late event
    therefore updates all six of its windows correctly, regardless of their age.
    """
    slotted_df = events.where(all_not_null("event_timestamp")).withColumn(
        "slot", period_start(moment(), SLIDE_DURATION)
    )
    starts = array(
        *[col("slot") - offset for offset in range(0, WINDOW_DURATION, SLIDE_DURATION)]
    )
    window_start = explode(starts).alias("start")
    visitor_windows_df = (
        slotted_df.where(all_not_null(VISITOR_KEY))
        .select(
            VISITOR_KEY, "slot", (spark_partition_id() % _NUM_SHARDS).alias("share")
        )
        .dropDuplicates()
        .select(VISITOR_KEY, window_start)
        .dropDuplicates()
    )
    counts_df = (
        union_by_name(slotted_df.select("event_name", window_start), visitor_windows_df)
        .groupBy(
            timestamp_micros("start").alias("window_start"),
            timestamp_micros(col("start") + WINDOW_DURATION).alias("window_end"),
        )
        .agg(
            count_if(isnull(VISITOR_KEY)).alias("events"),
            measures.pageviews().alias("pageviews"),
            count(VISITOR_KEY).alias("visitors"),
        )
    )
    partition_expr = period_number(
        unix_micros("window_start"), partition_days * MICROS_PER_DAY
    )
    return LiveTable(
        events.sparkSession, folder, SCHEMA, ["window_start"], partition_expr
    ).keep(counts_df, run)


def query_stream_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the curated events, and return the final 30-minute windows."""
    scratch_dir = scratch.new_scratch_path(spark, "active-visitors")
    events = dataset.stream(spark, data_dir, "curated_events")
    return keep_active_visitors(
        events, f"{scratch_dir}/table", StreamRun(f"{scratch_dir}/progress")
    )

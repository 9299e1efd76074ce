"""Reach, overlap, percentiles and heavy hitters computed from bounded-size sketches.

Sketches are aggregated map-side, so only one per group and task is shuffled
instead of every visitor id.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    trunc,
    when,
    xxhash64,
)

from footfall.functions import measures
from footfall.functions.events import VISITOR_KEY, all_not_null, is_page_view
from footfall.functions.times import week_start
from footfall.marts.store import Mart, MartStore
from footfall.operators.relational import scalar_aggregate
from footfall.operators.sessions import sessions
from footfall.sources import dataset, partitions, scratch

# Base-2 logarithms of the sketch sizes. Their standard errors are about 0.8% and 0.4%.
REACH_PRECISION = 14
OVERLAP_PRECISION = 16

QUANTILES = {"p50_sec": 0.5, "p90_sec": 0.9, "p99_sec": 0.99}
URL_BUCKETS = 1 << 14
MEDIA_BLOCKS = 4

REACH_SUMMARIES = Mart(
    "reach_summaries",
    "event_date date, traffic_medium string, total_events bigint, visitors binary",
    date_column="event_date",
)


def _reach_sketch(column: str) -> Column:
    return hll_sketch_agg(_hash_or_null(column), REACH_PRECISION)


def _hash_or_null(column: str) -> Column:
    """Hash ids, preserving nulls. Sketches would otherwise skip the empty string, a valid id here."""
    return when(all_not_null(column), xxhash64(column))


def approx_daily_reach(events: DataFrame) -> DataFrame:
    """Estimate distinct visitors and session ids per date, country and device."""
    return events.groupBy("event_date", "geo_country", "device_category").agg(
        count("*").alias("total_events"),
        hll_sketch_estimate(_reach_sketch(VISITOR_KEY)).alias("approx_users"),
        hll_sketch_estimate(_reach_sketch("session_id")).alias("approx_sessions"),
    )


def reach_summaries(events: DataFrame) -> DataFrame:
    """Build one HLL visitor sketch of at most 16 kB per date and medium, for storage."""
    return (
        events.where(all_not_null("event_date"))
        .groupBy("event_date", "traffic_medium")
        .agg(
            count("*").alias("total_events"),
            _reach_sketch(VISITOR_KEY).alias("visitors"),
        )
    )


def store_reach_summaries(store: MartStore, events: DataFrame) -> DataFrame:
    """Overwrite the stored summaries for the dates in ``events`` and return the full table."""
    if not store.holds([REACH_SUMMARIES]):
        return store.replace(REACH_SUMMARIES, reach_summaries(events))
    summaries = scratch.materialize(reach_summaries(events))
    store.replace_dates(
        REACH_SUMMARIES, partitions.touched(summaries, "event_date"), summaries
    )
    return store.read(REACH_SUMMARIES)


def reach_by_period(summaries: DataFrame) -> DataFrame:
    """Merge :func:`reach_summaries` into daily, weekly, monthly and all-time reach per medium."""
    period_starts = {
        "day": col("event_date"),
        "week": week_start("event_date"),
        "month": trunc("event_date", "month"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        summaries.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start", "traffic_medium")
        .agg(
            F.sum("total_events").alias("total_events"),
            hll_sketch_estimate(hll_union_agg("visitors")).alias("approx_visitors"),
        )
    )


def audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate audience sizes and shared visitors for each pair of traffic media.

    The self-join uses one Theta sketch per medium instead of visitor rows. Media are hashed into
    blocks so that each pair of blocks can be processed in a separate task.
    """
    sketches = scratch.materialize(
        events.where(all_not_null(VISITOR_KEY, "traffic_medium"))
        .groupBy("traffic_medium")
        .agg(
            theta_sketch_agg(_hash_or_null(VISITOR_KEY), OVERLAP_PRECISION).alias(
                "sketch"
            )
        )
    )

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return sketches.select(
            col("traffic_medium").alias(f"medium_{suffix}"),
            col("sketch").alias(f"sketch_{suffix}"),
            theta_sketch_estimate("sketch").alias(f"approx_visitors_{suffix}"),
            pmod(F.hash("traffic_medium"), lit(MEDIA_BLOCKS)).alias(f"block_{suffix}"),
            explode(sequence(lit(0), lit(MEDIA_BLOCKS - 1))).alias(
                f"block_{other_suffix}"
            ),
        )

    size_columns = ("approx_visitors_a", "approx_visitors_b")
    overlap = theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b"))
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), ["block_a", "block_b"])
        .where(col("medium_a") < col("medium_b"))
        .select(
            "medium_a",
            "medium_b",
            *size_columns,
            least(overlap, *size_columns).alias("approx_shared"),
        )
    )


def engagement_percentiles(events: DataFrame) -> DataFrame:
    """Estimate session engagement percentiles per device and medium, within 0.01% rank error."""
    group_columns = ["device_category", "traffic_medium"]
    engagement = measures.seconds(col("engagement_msec"))
    percentiles = percentile_approx(
        engagement, list(QUANTILES.values()), accuracy=10_000
    )
    return (
        sessions(events, attributes=group_columns)
        .groupBy(*group_columns)
        .agg(
            count("*").alias("sessions"),
            *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max(engagement).alias("max_sec"),
        )
    )


def frequent_urls(events: DataFrame, one_in_n: int = 500) -> DataFrame:
    """Return URLs with at least ``1 / one_in_n`` of page views, without shuffling the long tail.

    The first pass counts views per hash bucket. A frequent URL must be in a frequent bucket,
    of which there are at most ``one_in_n``, so the second pass counts only URLs in those buckets.
    The resulting counts are exact.
    """
    views = events.where(is_page_view() & all_not_null("page_location")).select(
        "page_location",
        pmod(xxhash64("page_location"), lit(URL_BUCKETS)).alias("bucket"),
    )
    bucket_counts = scratch.materialize(views.groupBy("bucket").count())
    is_frequent = col("count") * one_in_n >= col("total_pageviews")
    frequent_buckets = (
        bucket_counts.withColumn(
            "total_pageviews", scalar_aggregate(bucket_counts, F.sum("count"))
        )
        .where(is_frequent)
        .drop("count")
    )
    return (
        views.join(broadcast(frequent_buckets), "bucket")
        .groupBy("page_location", "total_pageviews")
        .count()
        .where(is_frequent)
        .select(
            "page_location", col("count").alias("approx_pageviews"), "total_pageviews"
        )
    )


def query_approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate daily visitor and session counts per country and device."""
    return approx_daily_reach(dataset.events(spark, data_dir))


def query_mergeable_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily visitor sketches and merge them per period without rescanning the events."""
    events = dataset.events(spark, data_dir)
    return reach_by_period(store_reach_summaries(MartStore.in_scratch(spark), events))


def query_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report estimated audience overlap between traffic media."""
    return audience_overlap(dataset.events(spark, data_dir))


def query_engagement_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report engagement percentiles, which are more robust than the mean to stuck-tab outliers."""
    return engagement_percentiles(dataset.events(spark, data_dir))


def query_frequent_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report URLs that account for a significant share of all page views."""
    return frequent_urls(dataset.events(spark, data_dir))

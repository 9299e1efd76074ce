"""Completeness, lateness and consent checks for delivered export files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, datediff, when

from footfall.functions.events import RAW_REVENUE_COLUMN, VISITOR_KEY
from footfall.functions.numbers import to_money, ratio, total
from footfall.functions.times import parse_compact_date, utc_date
from footfall.sources import dataset
from footfall.sources.notices import filter_export_notices


def delivery_audit(notices: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Reconcile notices with deliveries, returning a status for each file found in either."""
    notices_per_file = notices.groupBy("file_path").agg(
        count_distinct("notice_id").alias("notices"),
        F.min("notice_time").alias("first_notice_at"),
    )
    events_per_file = deliveries.groupBy("file_path").agg(
        count("*").alias("events"), F.min("arrived_at").alias("arrived_at")
    )
    status = (
        when(col("notices") == 0, "unannounced")
        .when(col("events") == 0, "no_rows")
        .when(col("notices") > 1, "announced_again")
        .otherwise("ok")
    )
    files = notices_per_file.join(events_per_file, "file_path", "full").fillna(
        0, ["notices", "events"]
    )
    return files.withColumn("status", status)


def arrival_lateness(deliveries: DataFrame) -> DataFrame:
    """Count events by days from event date to arrival, with the cumulative share arrived."""
    days_late = datediff(utc_date("arrived_at"), parse_compact_date(col("event_date")))
    per_delay = deliveries.groupBy(days_late.alias("days_late")).agg(
        count("*").alias("events"),
        count_distinct("file_path").alias("files"),
        total(to_money(RAW_REVENUE_COLUMN)).cast("double").alias("revenue_usd"),
    )
    # The window input is small: one row per day of delay.
    has_known_delay = col("days_late").isNotNull()
    window = Window.partitionBy(has_known_delay)
    cumulative_share = ratio(
        F.sum("events").over(window.orderBy("days_late")), F.sum("events").over(window)
    )
    return per_delay.withColumn(
        "share_arrived", when(has_known_delay, cumulative_share)
    )


def consent_coverage(deliveries: DataFrame) -> DataFrame:
    """Summarize the events and revenue with analytics storage consent denied, per country.

    The curated table drops the consent fields, so this shows what the marts would lose by
    enforcing consent. Events with any other consent value count as neither granted nor denied.
    """
    consent = col("privacy_info.analytics_storage")
    is_denied = consent == "No"
    return deliveries.groupBy(col("geo.country").alias("geo_country")).agg(
        count("*").alias("events"),
        count_if(consent == "Yes").alias("granted_events"),
        count_if(is_denied).alias("denied_events"),
        count_distinct(when(is_denied, col(VISITOR_KEY))).alias("denying_visitors"),
        total(when(is_denied, to_money(RAW_REVENUE_COLUMN)))
        .cast("double")
        .alias("denied_revenue_usd"),
        ratio(count_if(is_denied), count("*")).alias("denied_share"),
    )


def query_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag export files that triggered no run, delivered no rows or had duplicate notices."""
    notices = filter_export_notices(dataset.notices(spark, data_dir))
    return delivery_audit(notices, dataset.deliveries(spark, data_dir))


def query_arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late events arrive, to help size the refresh lookback window."""
    return arrival_lateness(dataset.deliveries(spark, data_dir))


def query_consent_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of incoming traffic with consent denied, per country."""
    return consent_coverage(dataset.deliveries(spark, data_dir))

"""Schemas of the input tables and the curated table, as DDL strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RAW_SCHEMA = """
    event_date string,
    event_timestamp bigint,
    event_name string,
    event_value_in_usd double,
    is_active_user boolean,
    user_id string,
    user_pseudo_id string,
    user_first_touch_timestamp bigint,
    user_ltv struct<revenue: double, currency: string>,
    event_params array<struct<key: string, value: struct<string_value: string, int_value: bigint>>>,
    device struct<category: string, operating_system: string, browser: string, language: string,
                  web_info: struct<hostname: string>>,
    geo struct<country: string, region: string, city: string, continent: string>,
    traffic_source struct<source: string, medium: string, name: string>,
    platform string,
    stream_id string,
    ecommerce struct<purchase_revenue_in_usd: double, transaction_id: string,
                     total_item_quantity: bigint>
"""

# Rows from newer exports, which include consent status, plus source file metadata.
DELIVERY_SCHEMA = f"""
    file_path string,
    arrived_at timestamp,
    {RAW_SCHEMA},
    privacy_info struct<analytics_storage: string>
"""

CURATED_SCHEMA = """
    event_date date,
    event_timestamp timestamp,
    event_name string,
    event_value_in_usd double,
    is_active_user boolean,
    user_id string,
    user_pseudo_id string,
    user_first_touch_timestamp timestamp,
    user_ltv_revenue double,
    user_ltv_currency string,
    page_title string,
    page_location string,
    page_referrer string,
    session_id bigint,
    engagement_time_msec bigint,
    ga_session_number bigint,
    device_category string,
    device_os string,
    device_browser string,
    device_language string,
    hostname string,
    geo_country string,
    geo_region string,
    geo_city string,
    geo_continent string,
    traffic_source string,
    traffic_medium string,
    traffic_campaign string,
    platform string,
    stream_id string,
    purchase_revenue_usd double,
    transaction_id string,
    total_item_quantity bigint
"""

# Lineage column stored alongside the curated columns: each row's source export file, if any.
EXPORT = "_export"

CONSENT_SCHEMA = """
    change_id bigint,
    changed_at timestamp,
    user_pseudo_id string,
    analytics_storage string
"""

NOTICE_SCHEMA = """
    notice_id string,
    notice_time timestamp,
    notice_source string,
    detail_type string,
    detail struct<bucket: struct<name: string>, object: struct<key: string, size: bigint>>
"""


def column_names(schema: str) -> list[str]:
    """Return the top-level column names of a DDL schema, in order."""
    return StructType.fromDDL(schema).fieldNames()


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema, which the optimizer prunes from any plan."""
    return spark.range(0).limit(0).to(StructType.fromDDL(schema))

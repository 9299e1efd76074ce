"""Flatten nested export rows with a single projection, for both batch and streaming."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from footfall.functions.params import INT_VALUE_FIELD, STRING_VALUE_FIELD, event_param
from footfall.functions.times import parse_compact_date, whole_second_timestamp
from footfall.schemas import CURATED_SCHEMA, EXPORT, column_names

# Maps curated columns to their nested field paths in the export.
NESTED_FIELDS = {
    "user_ltv_revenue": "user_ltv.revenue",
    "user_ltv_currency": "user_ltv.currency",
    "device_category": "device.category",
    "device_os": "device.operating_system",
    "device_browser": "device.browser",
    "device_language": "device.language",
    "hostname": "device.web_info.hostname",
    "geo_country": "geo.country",
    "geo_region": "geo.region",
    "geo_city": "geo.city",
    "geo_continent": "geo.continent",
    "traffic_source": "traffic_source.source",
    "traffic_medium": "traffic_source.medium",
    "traffic_campaign": "traffic_source.name",
    "purchase_revenue_usd": "ecommerce.purchase_revenue_in_usd",
    "transaction_id": "ecommerce.transaction_id",
    "total_item_quantity": "ecommerce.total_item_quantity",
}

# Event parameters that become curated columns of the same name, mapped to their value fields.
CURATED_PARAMS = {
    "page_title": STRING_VALUE_FIELD,
    "page_location": STRING_VALUE_FIELD,
    "page_referrer": STRING_VALUE_FIELD,
    "session_id": INT_VALUE_FIELD,
    "engagement_time_msec": INT_VALUE_FIELD,
    "ga_session_number": INT_VALUE_FIELD,
}

TIMESTAMP_COLUMNS = ("event_timestamp", "user_first_touch_timestamp")


def flatten(raw_df: DataFrame, session_param: str = "session_id") -> DataFrame:
    """Flatten raw rows to the curated schema. Unparseable values become null; no row is dropped.

    The date comes from the export's date field (the shop's local date), not from the timestamp.
    ``session_param`` names the parameter that holds the session ID, for sites that use another
    key. The ``EXPORT`` column is preserved if present.
    """
    derived_columns = {
        "event_date": parse_compact_date(col("event_date")),
        **{name: whole_second_timestamp(col(name)) for name in TIMESTAMP_COLUMNS},
        **{name: col(path) for name, path in NESTED_FIELDS.items()},
        **{key: event_param(key, field) for key, field in CURATED_PARAMS.items()},
        "session_id": event_param(session_param, INT_VALUE_FIELD),
    }
    output_columns = column_names(CURATED_SCHEMA) + [
        name for name in raw_df.columns if name == EXPORT
    ]
    return raw_df.select(
        *[derived_columns.get(name, col(name)).alias(name) for name in output_columns]
    )


def extract_params(
    raw_df: DataFrame,
    param_fields: Mapping[str, str],
    keep_columns: Sequence[str] = ("user_pseudo_id", "event_name", "event_timestamp"),
) -> DataFrame:
    """Select ``keep_columns`` plus one column per ``key: value field`` in ``param_fields``."""
    return raw_df.select(
        *keep_columns,
        *[event_param(key, field).alias(key) for key, field in param_fields.items()]
    )

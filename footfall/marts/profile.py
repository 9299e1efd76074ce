"""The visitor profile: journey, segment, navigation, engagement, first touch and modal attributes.

The profile joins four aggregations, each reading only the columns it needs: sessions, days, modal
attributes and content. Each runs in stages, so rows for a skewed visitor key are partially
aggregated in every task before the shuffle. Selecting a subset of columns prunes unused
aggregations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, when
from pyspark.sql.types import NumericType, StructType

from footfall.functions import measures
from footfall.functions.events import (
    CHANNEL_COLUMNS,
    VISITOR_KEY,
    is_page_view,
    is_sale,
)
from footfall.functions.numbers import checked_cast, rounded_ratio
from footfall.marts.store import Mart
from footfall.operators.relational import (
    AggregationSpec,
    scalar_aggregate,
    aggregate_and_join,
)
from footfall.operators.sessions import aggregate_sessions
from footfall.operators.tallies import (
    distinct_count_of,
    mode_of,
    attribute_value_pair,
    count_values,
    count_low_cardinality_values,
)
from footfall.sources import dataset

DIM_VISITOR_PROFILE = Mart(
    "dim_visitor_profile",
    """
    user_pseudo_id string, first_seen_date date, last_seen_date date,
    total_sessions int, total_events int,
    days_since_first_visit int, days_since_last_visit int, active_days int,
    visitor_type string, has_converted smallint, is_high_value smallint,
    total_revenue_usd decimal(12,2), total_transactions int, avg_revenue_per_session decimal(10,2),
    total_pageviews int, unique_pages_visited int, most_visited_page_title string,
    avg_pages_per_session decimal(10,2), bounce_sessions int, bounce_rate decimal(8,4),
    total_engagement_sec decimal(14,2), avg_engagement_sec_per_session decimal(10,2),
    avg_session_number decimal(8,2), preferred_device string, preferred_platform string,
    acquisition_source string, acquisition_medium string, acquisition_campaign string,
    country string, city string, browser string, operating_system string
    """,
    events_column="total_events",
    revenue_column="total_revenue_usd",
    date_column="first_seen_date",
)

# Maps each profile column to the event column whose most frequent value it holds.
MODAL_ATTRIBUTES = {
    "preferred_device": "device_category",
    "preferred_platform": "platform",
    "country": "geo_country",
    "city": "geo_city",
    "browser": "device_browser",
    "operating_system": "device_os",
}


def dim_visitor_profile(events: DataFrame) -> DataFrame:
    """Build one 32-column profile per visitor, including one for the null visitor key.

    ``days_since_first_visit`` is measured to the visitor's last date, and ``days_since_last_visit``
    from that date to the latest date across all events. Events without a session id form a group
    that can count as a bounce but not as a session, so ``bounce_rate`` can exceed 1 and ratios can
    be null.
    """
    derived_columns = {
        **day_spans(scalar_aggregate(events, F.max("event_date"))),
        **segment_labels(),
        **_rounded_totals(),
        **_per_session_ratios(),
    }
    agg_specs = (
        _aggregate_sessions(events),
        _aggregate_days(events),
        _aggregate_modal_attributes(events),
        _aggregate_content(events),
    )
    return (
        aggregate_and_join([VISITOR_KEY], *agg_specs)
        .fillna(0, ["unique_pages_visited", "total_transactions"])
        .withColumns(derived_columns)
        .select(*_cast_to_schema())
    )


def _cast_to_schema() -> list[Column | str]:
    """Return the profile columns with their schema types. Numeric overflow fails the job."""
    return [
        (
            checked_cast(field.name, field.dataType.simpleString())
            if isinstance(field.dataType, NumericType)
            else field.name
        )
        for field in StructType.fromDDL(DIM_VISITOR_PROFILE.schema)
    ]


def _aggregate_sessions(events: DataFrame) -> AggregationSpec:
    session_totals = aggregate_sessions(
        events,
        count_if(is_sale()).alias("sales"),
        F.sum("ga_session_number").alias("session_number_sum"),
        count("ga_session_number").alias("numbered_events"),
    )
    sum_columns = (
        "sales",
        "revenue",
        "engagement_msec",
        "session_number_sum",
        "numbered_events",
    )
    return session_totals, [
        count("session_id").alias("total_sessions"),
        F.sum("events").alias("total_events"),
        F.sum("pageviews").alias("total_pageviews"),
        count_if("bounced").alias("bounce_sessions"),
        *[F.sum(name).alias(name) for name in sum_columns],
    ]


def _aggregate_days(events: DataFrame) -> AggregationSpec:
    return visitor_days(events), [
        F.min("event_date").alias("first_seen_date"),
        F.max("event_date").alias("last_seen_date"),
        count("event_date").alias("active_days"),
        *measures.acquisition_columns(F.min("touch")),
    ]


def _aggregate_modal_attributes(events: DataFrame) -> AggregationSpec:
    """Compute each attribute's mode independently, so the city may not match the country."""
    value_counts = count_low_cardinality_values(
        events, [VISITOR_KEY], list(MODAL_ATTRIBUTES.values()), many_keys=True
    )
    return value_counts, [
        mode_of(column).alias(name) for name, column in MODAL_ATTRIBUTES.items()
    ]


def _aggregate_content(events: DataFrame) -> AggregationSpec:
    """Compute each visitor's most viewed title and distinct page and transaction counts."""
    attribute_values = [
        when(is_page_view(), attribute_value_pair("page_title")),
        when(is_page_view(), attribute_value_pair("page_location")),
        when(is_sale(), attribute_value_pair("transaction_id")),
    ]
    return count_values(
        events.where(is_page_view() | is_sale()), [VISITOR_KEY], attribute_values
    ), [
        mode_of("page_title").alias("most_visited_page_title"),
        distinct_count_of("page_location").alias("unique_pages_visited"),
        distinct_count_of("transaction_id").alias("total_transactions"),
    ]


def visitor_days(events: DataFrame) -> DataFrame:
    """Return one row per visitor and date, with that date's first ``touch``."""
    # Pre-aggregating by channel needs no sort and leaves few rows to rank.
    return (
        events.groupBy(VISITOR_KEY, "event_date", *CHANNEL_COLUMNS)
        .agg(F.min("event_timestamp").alias("event_timestamp"))
        .groupBy(VISITOR_KEY, "event_date")
        .agg(measures.first_touch().alias("touch"))
    )


def day_spans(latest_date: Column) -> dict[str, Column]:
    return {
        "days_since_first_visit": datediff("last_seen_date", "first_seen_date"),
        "days_since_last_visit": datediff(latest_date, "last_seen_date"),
    }


def segment_labels() -> dict[str, Column]:
    """Return the segment columns. A refund can leave a visitor converted but not high-value."""
    return {
        "visitor_type": measures.visitor_type(col("total_sessions")),
        "has_converted": (col("sales") > 0).cast("smallint"),
        "is_high_value": (col("revenue") > 0).cast("smallint"),
    }


def _rounded_totals() -> dict[str, Column]:
    """Return rounded totals and the session number averaged over events, not sessions."""
    return {
        "total_revenue_usd": F.round("revenue", 2),
        "total_engagement_sec": F.round(_exact_seconds(), 2),
        "avg_session_number": rounded_ratio(
            col("session_number_sum"), col("numbered_events"), 2
        ),
    }


def _per_session_ratios() -> dict[str, Column]:
    """Divide unrounded totals by the session count, then round the results."""
    session_count = col("total_sessions")
    return {
        "avg_revenue_per_session": rounded_ratio(col("revenue"), session_count, 2),
        "avg_pages_per_session": rounded_ratio(
            col("total_pageviews"), session_count, 2
        ),
        "bounce_rate": rounded_ratio(col("bounce_sessions"), session_count, 4),
        "avg_engagement_sec_per_session": rounded_ratio(
            _exact_seconds(), session_count, 2
        ),
    }


def _exact_seconds() -> Column:
    return measures.seconds(col("engagement_msec").cast("decimal(19,0)"))


def query_dim_visitor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all visitor profiles, before validation against the table's constraints."""
    return dim_visitor_profile(dataset.events(spark, data_dir))

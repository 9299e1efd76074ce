"""The users mart: one lifetime summary per visitor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff

from footfall.functions import measures
from footfall.functions.events import VISITOR_KEY, is_sale
from footfall.marts.store import Mart, MartStore
from footfall.operators.relational import union_by_name
from footfall.schemas import column_names
from footfall.sources import dataset

DIM_USERS = Mart(
    "dim_users",
    """
    user_pseudo_id string, user_id string,
    first_seen_date date, last_seen_date date, days_active int,
    country string, region string, city string,
    preferred_device string, operating_system string, browser string,
    acquisition_source string, acquisition_medium string, acquisition_campaign string,
    platform string, total_revenue_usd double, total_transactions bigint
    """,
    revenue_column="total_revenue_usd",
    date_column="first_seen_date",
)

# Maps each mart column to the event column whose maximum value it holds.
USER_ATTRIBUTES = {
    "user_id": "user_id",
    "country": "geo_country",
    "region": "geo_region",
    "city": "geo_city",
    "preferred_device": "device_category",
    "operating_system": "device_os",
    "browser": "device_browser",
    **measures.ACQUISITION_COLUMNS,
    "platform": "platform",
}


def dim_users(events: DataFrame) -> DataFrame:
    """Aggregate dates, attributes, revenue and transactions per visitor.

    Each attribute is computed independently as the visitor's maximum value; see the visitor
    profile for first and most frequent values. ``days_active`` is the span from the first date to
    the last, not a count of active days.
    """
    # Taking the maximum of a string requires a sort-based aggregation. Pre-aggregating by the
    # attributes needs no sort and leaves only a few rows per visitor for the step that does.
    partial_aggs = events.groupBy(VISITOR_KEY, *USER_ATTRIBUTES.values()).agg(
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        measures.revenue().alias("revenue"),
    )
    orders = events.where(is_sale()).select(VISITOR_KEY, "transaction_id").distinct()
    return (
        union_by_name(partial_aggs, orders)
        .groupBy(VISITOR_KEY)
        .agg(
            F.min("first_date").alias("first_seen_date"),
            F.max("last_date").alias("last_seen_date"),
            *measures.max_attributes(USER_ATTRIBUTES),
            F.sum("revenue").cast("double").alias("total_revenue_usd"),
            count("transaction_id").alias("total_transactions"),
        )
        .withColumn("days_active", datediff("last_seen_date", "first_seen_date"))
        .select(*column_names(DIM_USERS.schema))
    )


def query_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the users mart as a table and return it."""
    df = dim_users(dataset.events(spark, data_dir))
    return MartStore.in_scratch(spark).replace(DIM_USERS, df)

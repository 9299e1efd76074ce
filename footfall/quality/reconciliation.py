"""Reconcile the stored marts with the curated table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull

from footfall.functions import measures
from footfall.functions.events import VISITOR_KEY
from footfall.functions.numbers import to_money, total
from footfall.marts.daily import FACT_DAILY_EVENTS, FACT_PAGE_PERFORMANCE
from footfall.marts.sessions import DIM_SESSIONS
from footfall.marts.store import MartStore
from footfall.operators.relational import union_by_name
from footfall.plans.incremental import store_daily_marts
from footfall.schemas import EXPORT
from footfall.sources import dataset
from footfall.sources.curated import DATE, CuratedTable


def reconcile_marts(events: DataFrame, store: MartStore) -> DataFrame:
    """Compare curated event, page view and revenue totals with the daily marts, per date.

    ``is_stale`` flags the dates that need a refresh: a count differs, or revenue differs by at
    least half a cent. This happens, for example, when a load is not followed by a refresh.
    """
    curated_totals = events.groupBy("event_date").agg(
        count("*").alias("events"),
        measures.pageviews().alias("pageviews"),
        measures.revenue().alias("revenue"),
    )
    daily_mart = store.read(FACT_DAILY_EVENTS).select(
        "event_date",
        col("total_events").alias("mart_events"),
        to_money("revenue_usd").alias("mart_revenue"),
    )
    page_mart = store.read(FACT_PAGE_PERFORMANCE).select(
        "event_date", col("pageviews").alias("mart_pageviews")
    )
    is_stale = (
        (total("events") != total("mart_events"))
        | (total("pageviews") != total("mart_pageviews"))
        | (F.round(total("revenue") - total("mart_revenue"), 2) != 0)
    )
    count_columns = ("events", "mart_events", "pageviews", "mart_pageviews")
    return (
        union_by_name(curated_totals, daily_mart, page_mart)
        .groupBy("event_date")
        .agg(
            *[total(name).alias(name) for name in count_columns],
            total("revenue").cast("double").alias("revenue_usd"),
            total("mart_revenue").cast("double").alias("mart_revenue_usd"),
            is_stale.alias("is_stale"),
        )
    )


def loads_by_date(curated: CuratedTable, store: MartStore) -> DataFrame:
    """Return analytics view totals, loaded event and file counts, and session counts per date."""
    view_by_date = curated.spark.table(curated.view).groupBy(DATE)
    loaded_by_date = curated.read_with_exports().where(isnotnull(EXPORT)).groupBy(DATE)
    sessions_by_date = store.read(DIM_SESSIONS).groupBy(col("session_date").alias(DATE))
    metrics = union_by_name(
        view_by_date.agg(
            count("*").alias("events"),
            count_distinct(VISITOR_KEY).alias("visitors"),
            measures.revenue().cast("double").alias("revenue_usd"),
        ),
        loaded_by_date.agg(
            count("*").alias("added_events"), count_distinct(EXPORT).alias("files")
        ),
        sessions_by_date.agg(count("*").alias("sessions")),
    )
    return metrics.groupBy(DATE).agg(
        *[total(name).alias(name) for name in metrics.columns[1:]]
    )


def query_reconcile_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily marts and report which dates become stale once new events arrive."""
    history = dataset.events(spark, data_dir)
    store = MartStore.in_scratch(spark)
    store_daily_marts(history, store)
    return reconcile_marts(
        history.unionByName(dataset.new_events(spark, data_dir)), store
    )

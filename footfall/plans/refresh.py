"""Create, refresh and drop the five marts as a unit."""

from collections.abc import Iterable
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from footfall.functions import measures
from footfall.functions.numbers import to_money, total
from footfall.marts.admission import REJECTED_PROFILES, stage_profiles
from footfall.marts.daily import (
    FACT_DAILY_EVENTS,
    FACT_PAGE_PERFORMANCE,
    STABLE_COLUMNS,
    fact_daily_events,
    fact_page_performance,
)
from footfall.marts.profile import DIM_VISITOR_PROFILE, dim_visitor_profile
from footfall.marts.sessions import DIM_SESSIONS, dim_sessions
from footfall.marts.store import Mart, MartStore, MartVersion
from footfall.marts.users import DIM_USERS, dim_users
from footfall.operators.gathering import aggregate_colocated
from footfall.operators.relational import scalar_aggregate, union_by_name, summary_rows
from footfall.plans.stages import Reporter, log_report, run_parallel_stages, stage
from footfall.schemas import no_rows
from footfall.sources import catalog, dataset
from footfall.sources.curated import DATE, CuratedTable

# Marts that are written without validation. The fifth, the visitor profile, is validated first.
BUILDERS = {
    DIM_USERS: dim_users,
    DIM_SESSIONS: dim_sessions,
    FACT_DAILY_EVENTS: fact_daily_events,
    FACT_PAGE_PERFORMANCE: fact_page_performance,
}
MARTS = (*BUILDERS, DIM_VISITOR_PROFILE)
STORED_TABLES = (*MARTS, REJECTED_PROFILES)

# Target number of events per task when aggregating a daily mart.
EVENTS_PER_TASK = 500_000


def build_mart(mart: Mart, events: DataFrame) -> DataFrame:
    """Build one of the marts in ``BUILDERS``. Daily marts shuffle their events only once."""
    if mart in STABLE_COLUMNS:
        return aggregate_colocated(
            events, STABLE_COLUMNS[mart], BUILDERS[mart], EVENTS_PER_TASK
        )
    return BUILDERS[mart](events)


def create_marts(events: DataFrame, store: MartStore) -> None:
    """Initialize a new store with four marts built from ``events`` and an empty profile table."""
    if any(store.current(mart) for mart in MARTS):
        raise ValueError(f"{store.location} already holds marts; refresh them instead")
    mart_dfs = {mart: build_mart(mart, events) for mart in BUILDERS}
    mart_dfs[DIM_VISITOR_PROFILE] = no_rows(store.spark, DIM_VISITOR_PROFILE.schema)
    store.publish(store.stage_all(mart_dfs))


def refresh_marts(
    events: DataFrame,
    store: MartStore,
    strict: bool = False,
    report: Reporter = log_report,
) -> None:
    """Fully refresh all five marts from ``events``, which must be the entire curated table.

    The marts are built concurrently. Nothing is published until the profile is validated and
    every mart is written, so the first error aborts the run and leaves the existing marts
    unchanged.
    """

    def build_and_stage(mart: Mart) -> list[MartVersion]:
        if mart == DIM_VISITOR_PROFILE:
            return stage_profiles(store, dim_visitor_profile(events), strict)
        return [store.stage(mart, build_mart(mart, events))]

    build_tasks = {
        f"build {mart.name}": partial(build_and_stage, mart) for mart in MARTS
    }
    staged_versions = run_parallel_stages(store.spark, build_tasks, report)
    with stage("publish marts", report):
        store.publish(chain(*staged_versions))


def refresh_from_curated(
    curated: CuratedTable,
    store: MartStore,
    strict: bool = False,
    report: Reporter = log_report,
) -> None:
    """Run :func:`refresh_marts` and record the curated table's state for incremental updates."""
    state = curated.journal.state()
    refresh_marts(curated.read(), store, strict, report)
    # Marts built while a change is pending are not a valid baseline for incremental updates.
    if not curated.journal.pending():
        store.note_state(state)


def drop_marts(
    curated: CuratedTable, store: MartStore, tables: Iterable[Mart] = STORED_TABLES
) -> None:
    """Drop the tables, the view and their namespaces if they exist. Data files are not deleted."""
    for mart in tables:
        catalog.drop_table(store.spark, store.table(mart))
    curated.unregister()
    for namespace in (store.namespace, curated.namespace):
        catalog.drop_namespace(store.spark, namespace)


def control_totals(store: MartStore) -> DataFrame:
    """Return each mart's row, rejected row, event and revenue totals for source reconciliation."""
    rejected_count = scalar_aggregate(store.read(REJECTED_PROFILES), count("*"))
    return union_by_name(
        *[
            table_control_totals(
                store.read(mart), mart.name, *_control_aggregates(mart)
            ).withColumn(
                "refused_rows",
                rejected_count if mart == DIM_VISITOR_PROFILE else lit(0),
            )
            for mart in MARTS
        ]
    )


def totals_by_date(curated: CuratedTable, store: MartStore) -> DataFrame:
    """Total the rows, events and revenue of the curated table and each mart by its date column."""

    def aggregate_by_date(
        df: DataFrame, name: str, date_column: str, events: Column, revenue: Column
    ) -> DataFrame:
        return df.groupBy(
            lit(name).alias("table_name"), col(date_column).alias("row_date")
        ).agg(
            count("*").alias("row_count"),
            events.cast("long").alias("events"),
            revenue.cast("double").alias("revenue_usd"),
        )

    events = curated.spark.table(curated.table)
    return union_by_name(
        aggregate_by_date(events, "curated", DATE, count("*"), measures.revenue()),
        *[
            aggregate_by_date(
                store.read(mart),
                mart.name,
                mart.date_column,
                *_control_aggregates(mart),
            )
            for mart in MARTS
        ],
    )


def _control_aggregates(mart: Mart) -> tuple[Column, Column]:
    """Return a mart's event and revenue aggregates, using null where it has no such column."""
    return (
        total(mart.events_column) if mart.events_column else lit(None),
        total(to_money(mart.revenue_column)) if mart.revenue_column else lit(None),
    )


def table_control_totals(
    df: DataFrame, name: str, events: Column, revenue: Column
) -> DataFrame:
    """Compute one table's control totals from the given event and revenue aggregates."""
    return df.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        lit(0).cast("long").alias("refused_rows"),
        events.cast("long").alias("events"),
        revenue.cast("double").alias("revenue_usd"),
    )


def describe_marts(store: MartStore) -> DataFrame:
    """Return one row per mart column with its position, data type and non-null count."""
    return union_by_name(
        *[_describe_table(store.read(mart), mart.name) for mart in MARTS]
    )


def _describe_table(table: DataFrame, name: str) -> DataFrame:
    column_stats = [
        {
            "table_name": name,
            "column_name": column,
            "column_no": position,
            "data_type": data_type,
            "row_count": count("*"),
            "filled": count(column),
        }
        for position, (column, data_type) in enumerate(table.dtypes, start=1)
    ]
    return summary_rows(table, column_stats)


def query_create_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the marts in a new namespace and describe every stored column."""
    store = MartStore.in_scratch(spark)
    create_marts(dataset.events(spark, data_dir), store)
    return describe_marts(store)


def query_refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all five marts from the curated events and return their control totals."""
    store = MartStore.in_scratch(spark)
    refresh_marts(dataset.events(spark, data_dir), store)
    return control_totals(store)

"""Incremental mart updates that avoid a full rebuild.

Jobs recompute affected rows from the events instead of adding deltas to stored aggregates, so
distinct counts stay exact and replaying a change, even after an interruption, never double-counts.
Reads are pruned to the date partitions that can hold events for the affected rows, and only mart
partitions with changed rows are rewritten.

The affected keys are materialized and sized first. Small key sets are broadcast to avoid
shuffling the events.
"""

from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, least, lit, struct, when

from footfall.concurrency import run_concurrently
from footfall.functions.events import SESSION_KEY, VISITOR_KEY
from footfall.marts.admission import REJECTED_PROFILES, validate_profiles
from footfall.marts.daily import FACT_DAILY_EVENTS
from footfall.marts.profile import DIM_VISITOR_PROFILE, day_spans, dim_visitor_profile
from footfall.marts.sessions import DIM_SESSIONS, dim_sessions
from footfall.marts.store import Mart, MartStore, MartVersion
from footfall.marts.users import DIM_USERS, USER_ATTRIBUTES
from footfall.operators.lookups import Lookup
from footfall.operators.relational import null_safe_join, union_by_name
from footfall.plans.refresh import (
    BUILDERS,
    MARTS,
    STORED_TABLES,
    build_mart,
    control_totals,
    refresh_from_curated,
)
from footfall.plans.stages import Reporter, log_report, run_parallel_stages, stage
from footfall.sources import dataset, partitions
from footfall.sources.curated import DATE, CuratedTable
from footfall.sources.journal import get_changed_dates
from footfall.sources.scratch import cleaned_up, materialize

# Curated columns read by at least one mart.
MART_INPUT_COLUMNS = (
    *SESSION_KEY,
    *USER_ATTRIBUTES.values(),
    "event_date",
    "event_timestamp",
    "event_name",
    "page_title",
    "page_location",
    "engagement_time_msec",
    "ga_session_number",
    "purchase_revenue_usd",
    "transaction_id",
)
DAILY_BUILDERS = {mart: builder for mart, builder in BUILDERS.items() if mart.is_daily}


def upsert_sessions(
    store: MartStore, events: DataFrame, new_events: DataFrame
) -> DataFrame:
    """Recompute the sessions affected by ``new_events`` from ``events`` and upsert them.

    ``events`` must already include ``new_events``. Returns the stored mart with ``change_type``:
    inserted, updated or kept.
    """
    store.attach([DIM_SESSIONS])
    batch_aggs = (count("*").alias("new_events"), F.min(DATE).alias("new_date"))
    affected_sessions = Lookup(
        new_events.groupBy(*SESSION_KEY).agg(*batch_aggs), SESSION_KEY
    )
    existing_sessions = affected_sessions.join(store.read(DIM_SESSIONS), "left_semi")
    min_date = F.min(least("session_date", "new_date"))
    (start_date,) = (
        union_by_name(existing_sessions, affected_sessions.rows).agg(min_date).first()
    )
    with cleaned_up():
        recent_events = events.where(isnull(DATE) | (col(DATE) >= lit(start_date)))
        recomputed = materialize(
            dim_sessions(
                affected_sessions.matching(recent_events.select(*MART_INPUT_COLUMNS))
            )
        )
        store.publish(
            [_stage_upsert(store, DIM_SESSIONS, affected_sessions, recomputed)]
        )
    change_type = (
        when(col("new_events").isNull(), "kept")
        .when(col("new_events") == col("total_events"), "inserted")
        .otherwise("updated")
    )
    joined = null_safe_join(
        store.read(DIM_SESSIONS), affected_sessions.rows, SESSION_KEY, "left"
    )
    return joined.withColumn("change_type", change_type).drop("new_events", "new_date")


def store_daily_marts(events: DataFrame, store: MartStore) -> None:
    """Fully overwrite both daily marts."""
    store.publish(
        store.stage_all({mart: build_mart(mart, events) for mart in DAILY_BUILDERS})
    )


def refresh_touched_dates(
    store: MartStore, events: DataFrame, new_events: DataFrame
) -> list:
    """Rebuild both daily marts for the dates in ``new_events`` and return those dates."""
    dates = partitions.touched(new_events, DATE)
    partition_events = events.where(partitions.partition_filter(DATE, dates))
    staging_tasks = [
        partial(store.stage_dates, mart, dates, build_mart(mart, partition_events))
        for mart in DAILY_BUILDERS
    ]
    store.publish(run_concurrently(store.spark, staging_tasks))
    return dates


@cleaned_up()
def update_marts(
    curated: CuratedTable,
    store: MartStore,
    strict: bool = False,
    report: Reporter = log_report,
) -> None:
    """Incrementally update all five marts to match the result of a full refresh.

    The table's journal lists the visitors and dates of every pending change, whichever job made
    it. Falls back to a full refresh if the marts were never populated from this table, or not
    since it was rebuilt. All five are staged before any is published.
    """
    curated.prepare()
    store.attach(STORED_TABLES)
    state, changes = curated.journal.state(), curated.journal.since(store.state())
    if changes is None:
        refresh_from_curated(curated, replace(store, by_date=True), strict, report)
        return
    if changes := [change for change in changes if change.kind != "rearrange"]:
        visitors = Lookup(curated.journal.visitors(changes), [VISITOR_KEY])
        staged_versions = _stage_update(
            curated, store, visitors, get_changed_dates(changes), strict, report
        )
        with stage("publish marts", report):
            store.publish(staged_versions)
    store.note_state(state)


def _stage_update(
    curated: CuratedTable,
    store: MartStore,
    visitors: Lookup,
    dates: Collection[date | None],
    strict: bool,
    report: Reporter,
) -> list[MartVersion]:
    events = curated.read().select(*MART_INPUT_COLUMNS)
    latest_date = lit(max(filter(None, curated.dates()), default=None)).cast("date")
    with stage("select touched visitors", report):
        date_filter = partitions.partition_filter(
            DATE, [*dates, None]
        ) | _in_visitor_date_range(store, visitors)
        visitor_events = materialize(
            visitors.join(events.where(date_filter), "left_semi")
        )

    def stage_mart_update(mart: Mart) -> list[MartVersion]:
        if mart.is_daily:
            rebuilt = build_mart(
                mart, events.where(partitions.partition_filter(DATE, dates))
            )
            return [store.stage_dates(mart, dates, rebuilt)]
        if mart != DIM_VISITOR_PROFILE:
            rebuilt = build_mart(mart, visitor_events)
            recomputed = materialize(rebuilt) if store.is_by_date(mart) else rebuilt
            return [_stage_upsert(store, mart, visitors, recomputed)]
        recency_cols = day_spans(latest_date)
        previously_rejected = visitors.join(store.read(REJECTED_PROFILES), "left_anti")
        profiles = union_by_name(
            dim_visitor_profile(visitor_events), previously_rejected
        ).withColumns(recency_cols)
        valid_profiles, rejected_profiles = validate_profiles(profiles, strict)
        return [
            _stage_profile_upsert(store, visitors, valid_profiles, recency_cols),
            store.stage(REJECTED_PROFILES, rejected_profiles),
        ]

    update_tasks = {
        f"update {mart.name}": partial(stage_mart_update, mart) for mart in MARTS
    }
    return list(chain(*run_parallel_stages(store.spark, update_tasks, report)))


def _in_visitor_date_range(store: MartStore, visitors: Lookup) -> Column:
    """Build a predicate for event dates within the visitors' overall first-to-last-seen range."""
    existing_users = visitors.join(store.read(DIM_USERS), "left_semi")
    first_date, last_date = existing_users.agg(
        F.min("first_seen_date"), F.max("last_seen_date")
    ).first()
    return col(DATE).between(first_date, last_date) if first_date else lit(False)


def _stage_upsert(
    store: MartStore, mart: Mart, keys: Lookup, recomputed: DataFrame
) -> MartVersion:
    """Stage the date partitions where the existing rows for ``keys`` differ from ``recomputed``.

    Most sessions of a returning visitor are unchanged, so their partitions are not rewritten.
    A mart that is not yet partitioned by date is rewritten in full, without comparing rows.
    """
    existing = store.read(mart)
    if not store.is_by_date(mart):
        unaffected_rows = keys.join(existing, "left_anti")
        return replace(store, by_date=True).stage(
            mart, union_by_name(unaffected_rows, recomputed)
        )
    # Neither side has duplicates, so a count of 1 means the row was deleted, inserted or updated.
    row_counts = (
        union_by_name(keys.join(existing, "left_semi"), recomputed)
        .groupBy(*existing.columns)
        .count()
    )
    dates = partitions.touched(row_counts.where(col("count") == 1), mart.date_column)
    date_filter = partitions.partition_filter(mart.date_column, dates)
    unaffected_rows = keys.join(existing.where(date_filter), "left_anti")
    return store.stage_dates(
        mart, dates, union_by_name(unaffected_rows, recomputed.where(date_filter))
    )


def _stage_profile_upsert(
    store: MartStore,
    visitors: Lookup,
    recomputed: DataFrame,
    recency_cols: Mapping[str, Column],
) -> MartVersion:
    """Apply :func:`_stage_upsert`, or stage a full version if a new latest date alters all rows."""
    existing = store.read(DIM_VISITOR_PROFILE)
    is_outdated = ~struct(*recency_cols).eqNullSafe(struct(*recency_cols.values()))
    if existing.where(is_outdated).isEmpty():
        return _stage_upsert(store, DIM_VISITOR_PROFILE, visitors, recomputed)
    other_profiles = visitors.join(existing, "left_anti").withColumns(recency_cols)
    return replace(store, by_date=True).stage(
        DIM_VISITOR_PROFILE, union_by_name(other_profiles, recomputed)
    )


def query_upsert_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sessions mart, upsert from the new events, and return it with change types."""
    history = dataset.events(spark, data_dir)
    new_events = dataset.new_events(spark, data_dir)
    store = MartStore.in_scratch(spark)
    store.replace(DIM_SESSIONS, dim_sessions(history))
    return upsert_sessions(store, history.unionByName(new_events), new_events)


def query_refresh_touched_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily marts, refresh the dates with new events, and return the daily events mart."""
    history = dataset.events(spark, data_dir)
    new_events = dataset.new_events(spark, data_dir)
    store = MartStore.in_scratch(spark, by_date=True)
    store_daily_marts(history, store)
    dates = refresh_touched_dates(store, history.unionByName(new_events), new_events)
    return store.read(FACT_DAILY_EVENTS).withColumn(
        "refreshed", partitions.partition_filter(DATE, dates)
    )


def query_update_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate all five marts, update them with the new events, and return their control totals."""
    curated = CuratedTable.in_scratch(spark)
    store = MartStore.in_scratch(spark)
    curated.replace(dataset.events(spark, data_dir))
    refresh_from_curated(curated, store)
    curated.append(dataset.new_events(spark, data_dir))
    update_marts(curated, store)
    return control_totals(store)

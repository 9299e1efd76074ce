"""Data erasure for visitors who withdraw their consent."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from footfall.concurrency import run_concurrently
from footfall.functions.events import VISITOR_KEY, all_not_null
from footfall.functions.numbers import total
from footfall.marts.store import MartStore
from footfall.operators.lookups import Lookup
from footfall.operators.relational import union_by_name
from footfall.plans.incremental import update_marts
from footfall.plans.refresh import STORED_TABLES, refresh_from_curated, totals_by_date
from footfall.plans.stages import Reporter, log_report, stage
from footfall.sources import dataset, partitions
from footfall.sources.curated import DATE, CuratedTable
from footfall.sources.scratch import cleaned_up, materialize


def find_withdrawals(answers: DataFrame) -> DataFrame:
    """Return visitors whose latest consent status is No, with the time of that change.

    Only the exact values Yes and No are considered. No takes precedence on a timestamp tie.
    """
    consent_status = col("analytics_storage")
    latest_consent = F.max(
        struct("changed_at", (consent_status == "No").alias("is_no"))
    )
    return (
        answers.where(all_not_null(VISITOR_KEY) & consent_status.isin("Yes", "No"))
        .groupBy(VISITOR_KEY)
        .agg(latest_consent.alias("latest"))
        .where("latest.is_no")
        .select(VISITOR_KEY, "latest.changed_at")
    )


@cleaned_up()
def forget_visitors(
    answers: DataFrame,
    curated: CuratedTable,
    store: MartStore,
    report: Reporter = log_report,
) -> None:
    """Delete all events of visitors who withdrew consent from the curated table and the marts.

    Their IDs are first saved to the table's suppression list, so every later load and rebuild
    excludes them until they consent again. Only date partitions containing their events are
    rewritten, and superseded mart versions are refreshed too. Each step reads the stored state, so
    rerunning after an interruption completes the deletion. The raw exports are not modified.
    """
    with stage("store forgotten visitors", report):
        curated.prepare()
        prior_withdrawals = curated.forgotten().withColumn(
            "analytics_storage", lit("No")
        )
        withdrawals = Lookup(
            find_withdrawals(union_by_name(answers, prior_withdrawals)), [VISITOR_KEY]
        )
        curated.set_forgotten(withdrawals.rows)
    with stage("remove their events", report):
        events = curated.read_with_exports()
        affected_visitor_dates = materialize(
            withdrawals.join(events.select(VISITOR_KEY, DATE), "left_semi").distinct()
        )
        dates = partitions.touched(affected_visitor_dates, DATE)
        curated.replace_dates(
            events.where(partitions.partition_filter(DATE, dates)),
            dates,
            affected_visitor_dates,
        )
        curated.register()
    update_marts(curated, store, report=report)
    with stage("renew superseded marts", report):
        run_concurrently(
            store.spark,
            [partial(store.renew_superseded, mart) for mart in STORED_TABLES],
        )


def query_forget_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate all tables, erase opted-out visitors, and return totals per table and date."""
    curated = CuratedTable.in_scratch(spark)
    store = MartStore.in_scratch(spark)
    curated.replace(dataset.events(spark, data_dir))
    curated.register()
    refresh_from_curated(curated, store)
    totals_before = materialize(totals_by_date(curated, store))
    forget_visitors(dataset.read(spark, data_dir, "consent_changes"), curated, store)

    measure_cols = ("events", "revenue_usd")
    zeroed_measures = {name: when(isnotnull(name), 0) for name in measure_cols}
    return (
        union_by_name(
            totals_before.withColumnRenamed("row_count", "rows_before").withColumns(
                zeroed_measures
            ),
            totals_by_date(curated, store).withColumnRenamed("row_count", "rows_after"),
        )
        .groupBy("table_name", "row_date")
        .agg(
            *[total(name).alias(name) for name in ("rows_before", "rows_after")],
            *[F.sum(name).alias(name) for name in measure_cols],
        )
    )

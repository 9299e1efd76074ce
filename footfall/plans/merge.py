"""Merge exports into the curated table, deduplicating redelivered events."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, xxhash64

from footfall.functions import measures
from footfall.functions.numbers import total
from footfall.operators.lookups import Lookup
from footfall.operators.relational import union_by_name
from footfall.sources import dataset, partitions
from footfall.sources.curated import DATE, CuratedTable
from footfall.sources.scratch import materialize


class MergeResult(NamedTuple):
    """Inserted events and per-date reconciliation counts (before, offered, inserted and after)."""

    inserted: DataFrame
    balance: DataFrame


def find_new_events(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct ``incoming`` rows that are not in ``existing``, comparing all columns.

    A row hash narrows the existing rows to a few candidates, which are then compared in full, so
    a hash collision cannot drop an event.
    """
    columns = incoming.columns
    fingerprint = xxhash64(*columns).alias("fingerprint")
    incoming_fingerprints = Lookup(
        incoming.select(fingerprint).distinct(), ["fingerprint"]
    )
    candidate_matches = incoming_fingerprints.join(
        existing.select("*", fingerprint), "left_semi"
    )
    return (
        union_by_name(incoming, candidate_matches)
        .groupBy(*columns)
        .agg(count("fingerprint").alias("stored_copies"))
        .where(col("stored_copies") == 0)
        .select(*columns)
    )


def merge_arrivals(curated: CuratedTable, incoming: DataFrame) -> MergeResult:
    """Insert incoming events missing from the table, keeping existing rows and their duplicates.

    Only the incoming dates are compared, and only partitions with new rows get a file. Inserts are
    derived from the table itself, so the merge is idempotent, even after an interruption.
    """
    curated.prepare()
    existing = curated.read()
    partition_events = existing.where(
        partitions.partition_filter(DATE, partitions.touched(incoming, DATE))
    )
    inserts = materialize(find_new_events(incoming, partition_events))
    dfs_to_count = {"rows_before": existing, "offered": incoming, "inserted": inserts}
    counts = [
        df.groupBy(DATE).agg(count("*").alias(name))
        for name, df in dfs_to_count.items()
    ]
    counts_before = materialize(union_by_name(*counts))

    curated.append(inserts)
    totals_after = (
        curated.read()
        .groupBy(DATE)
        .agg(count("*").alias("rows_after"), measures.revenue().alias("revenue"))
    )
    reconciliation = (
        union_by_name(counts_before, totals_after)
        .groupBy(DATE)
        .agg(
            *[total(name).alias(name) for name in (*dfs_to_count, "rows_after")],
            total("revenue").cast("double").alias("revenue_after_usd"),
        )
    )
    return MergeResult(inserts, reconciliation)


def query_merge_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated events, merge in the new events, and return the per-date reconciliation."""
    curated = CuratedTable.in_scratch(spark)
    curated.replace(dataset.events(spark, data_dir))
    return merge_arrivals(curated, dataset.new_events(spark, data_dir)).balance

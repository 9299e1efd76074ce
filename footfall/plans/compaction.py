"""Compaction of the small files that frequent loads leave in the curated table."""

from collections.abc import Collection
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_distinct,
    create_map,
    lit,
)

from footfall.functions import measures
from footfall.functions.events import VISITOR_KEY
from footfall.operators.lookups import Lookup
from footfall.sources import partitions
from footfall.sources.curated import DATE, FILE_NUMBER, CuratedTable
from footfall.sources.scratch import cleaned_up, materialize

ROWS_PER_FILE = 500_000


def compact_curated(
    curated: CuratedTable, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact each date partition into the fewest files of at most ``rows_per_file`` rows.

    Row data is unchanged, and already compact partitions are skipped. Returns each date's event
    count, visitor count and revenue after compaction, with ``files_before`` and ``files_after``.
    """
    curated.prepare()
    files_before = _count_files(curated)
    with cleaned_up():
        metadata_cols = ("_metadata.file_path", "_metadata.row_index")
        events = curated.read_with_exports().select("*", *metadata_cols)
        file_stats = materialize(
            events.groupBy(DATE, "file_path").agg(F.count("*").alias("rows"))
        )
        partition_stats = (
            file_stats.groupBy(DATE).agg(F.sum("rows"), F.max("rows")).collect()
        )
        dates = [
            day
            for day, row_count, max_file_rows in partition_stats
            if files_before[day] > ceil(row_count / rows_per_file)
            or max_file_rows > rows_per_file
        ]
        if dates:
            numbered_events = _with_file_numbers(
                events, file_stats, dates, rows_per_file
            )
            curated.replace_dates(
                numbered_events, dates, changed=None, rows_per_file=rows_per_file
            )
    curated.register()

    file_counts = {"files_before": files_before, "files_after": _count_files(curated)}
    return (
        curated.spark.table(curated.table)
        .groupBy(DATE)
        .agg(
            F.count("*").alias("events"),
            count_distinct(VISITOR_KEY).alias("visitors"),
            measures.revenue().cast("double").alias("revenue_usd"),
        )
        .withColumns(
            {
                name: _lookup_by_date(counts_by_date)
                for name, counts_by_date in file_counts.items()
            }
        )
    )


def _with_file_numbers(
    events: DataFrame,
    file_stats: DataFrame,
    dates: Collection[date | None],
    rows_per_file: int,
) -> DataFrame:
    """Assign output file numbers from source file offsets and row indexes, avoiding a row sort.

    All but a partition's last file are exactly full, however many tasks write a large partition.
    """
    date_filter = partitions.partition_filter(DATE, dates)
    cumulative_rows = F.sum("rows").over(Window.partitionBy(DATE).orderBy("file_path"))
    file_offsets = file_stats.where(date_filter).select(
        "file_path", (cumulative_rows - col("rows")).alias("first_row")
    )
    file_number = call_function(
        "div", col("first_row") + col("row_index"), lit(rows_per_file)
    )
    events_with_offsets = Lookup(file_offsets, ["file_path"]).join(
        events.where(date_filter)
    )
    return events_with_offsets.withColumn(FILE_NUMBER, file_number).drop(
        "file_path", "row_index", "first_row"
    )


def _count_files(curated: CuratedTable) -> dict[date | None, int]:
    return {day: len(folder.names()) for day, folder in curated.dates().items()}


def _lookup_by_date(counts_by_date: dict[date | None, int]) -> Column:
    map_args = [
        lit(item)
        for day, count in counts_by_date.items()
        if day
        for item in (day, count)
    ]
    count_map = create_map(*map_args).cast("map<date, long>")
    return coalesce(count_map[col(DATE)], lit(counts_by_date.get(None, 0)))

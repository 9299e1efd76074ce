"""Helpers for reading, writing and filtering partitioned Parquet tables."""

from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    row_number,
    spark_partition_id,
    struct,
)

from footfall.schemas import column_names, no_rows
from footfall.sources.files import Location

# Approximate number of events in a file of the target size.
ROWS_PER_FILE = 1_000_000
# Accept up to this multiple of the post-shuffle file count to avoid shuffling an entire load.
TOLERATED_FILES = 4

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the table in ``schema`` column order, or return an empty DataFrame if it is missing."""
    if not Location(spark, folder).exists():
        return no_rows(spark, schema)
    return spark.read.schema(schema).parquet(folder).select(*column_names(schema))


def list_date_partitions(
    table: Location, partition: str
) -> dict[date | None, Location]:
    """Map each partition date to its directory. Raise ValueError on any other visible entry."""
    partition_dirs = {}
    for name in table.names():
        column, _, value = name.partition("=")
        if column != partition:
            raise ValueError(
                f"{table.path} is not a table stored by {partition}: it holds {name}"
            )
        partition_dirs[
            None if value == _NULL_PARTITION else date.fromisoformat(value)
        ] = (table / name)
    return partition_dirs


def get_partition_folder(table: Location, partition: str, day: date | None) -> Location:
    return table / f"{partition}={day or _NULL_PARTITION}"


def overwrite_folder(
    rows: DataFrame, folder: str, partition: str | None, within: Sequence[str] = ()
) -> None:
    """Overwrite the entire directory with ``rows``. It must have no concurrent readers.

    The output is partitioned by the ``within`` columns first, then by ``partition`` if given.
    """
    layout = [*within, partition] if partition else list(within)
    writer = _build_writer(rows, layout, gather=partition is not None)
    writer.option("partitionOverwriteMode", "static").parquet(folder, "overwrite")


def replace_some(
    rows: DataFrame,
    folder: str,
    partition: str,
    gather: bool = True,
    rows_per_file: int = 0,
) -> None:
    """Dynamically overwrite only the partitions in ``rows``, committing once all are written.

    If ``gather`` is false, there is no shuffle and each task writes a file per partition value.
    """
    options = {"partitionOverwriteMode": "dynamic", "maxRecordsPerFile": rows_per_file}
    _build_writer(rows, [partition], gather).options(**options).parquet(
        folder, "overwrite"
    )


def clear_date_partitions(
    table: Location, partition: str, dates: Collection[date | None]
) -> None:
    """Truncate these date partitions and move them to ``_emptied`` to hide them from listings."""
    for day, folder in list_date_partitions(table, partition).items():
        if day in dates:
            table.spark.range(0).limit(0).write.parquet(folder.path, "overwrite")
            (table / "_emptied").make_folder()
            folder.move_to(table / "_emptied" / uuid4().hex)


def move_new_partitions(staged: Location, table: Location) -> list[str]:
    """Move new partitions from staging into the table and return the names of those remaining."""
    for name in set(staged.names()) - set(table.names()):
        (staged / name).move_to(table / name)
    return staged.names()


def move_staged_files(staged: Location, table: Location) -> None:
    """Move staged files into their table partitions. Safe to retry after an interruption."""
    for name in move_new_partitions(staged, table):
        for file in (staged / name).names():
            (staged / name / file).move_to(table / name / file)


class PartitionDistribution(NamedTuple):
    """The partition values found in each source, and whether to shuffle before writing."""

    by_origin: dict[str | None, list]
    is_worth_gathering: bool

    def values(self) -> set:
        return {value for values in self.by_origin.values() for value in values}


def spread_of(rows: DataFrame, partition: str, origin: str) -> PartitionDistribution:
    """Compute the partition distribution of ``rows``, which should come directly from a file scan.

    Exports are usually clustered by date, in which case a full shuffle saves few files. Shuffling
    is worthwhile when each task has a few rows for many dates, and is cheap for small loads.
    """
    # Each task writes one file per partition value, regardless of how many sources it reads.
    output_file_window = Window.partitionBy("task", partition).orderBy(origin)
    origin_stats = (
        rows.groupBy(spark_partition_id().alias("task"), origin, partition)
        .agg(count("*").alias("rows"))
        .withColumn("opens_file", row_number().over(output_file_window) == 1)
        .groupBy(origin)
        .agg(
            collect_set(struct(partition))[partition].alias("partitions"),
            count_if("opens_file").alias("files"),
            F.sum("rows").alias("rows"),
        )
        .collect()
    )
    distribution = PartitionDistribution(
        {row[origin]: row.partitions for row in origin_stats}, True
    )
    full_file_count = sum(row.rows for row in origin_stats) / ROWS_PER_FILE
    max_files = TOLERATED_FILES * (len(distribution.values()) + full_file_count)
    has_too_many_files = sum(row.files for row in origin_stats) > max_files
    return distribution._replace(
        is_worth_gathering=full_file_count < 1 or has_too_many_files
    )


def touched(rows: DataFrame, partition: Column | str) -> list:
    """Collect the distinct partition values in ``rows``, one per partition directory."""
    return [row[0] for row in rows.select(partition).distinct().collect()]


def partition_filter(partition: str, values: Collection) -> Column:
    """Build a null-safe predicate matching ``values`` that Spark can use for partition pruning."""
    column = col(partition)
    matches = column.isNotNull() & column.isin(
        [value for value in values if value is not None]
    )
    return matches | column.isNull() if None in values else matches


def _build_writer(
    rows: DataFrame, layout: Sequence[str], gather: bool
) -> DataFrameWriter:
    if gather:
        # Rebalancing writes each small partition as one file and splits large ones across tasks.
        rows = rows.hint("rebalance", *layout)
    return rows.write.partitionBy(*layout).option("compression", "snappy")

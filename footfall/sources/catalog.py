"""Register Parquet folders as external catalog tables. Dropping a table keeps its files."""

import json
from collections.abc import Callable, Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from footfall.sources import partitions
from footfall.sources.files import Location

Dates = Collection[date | None]

# Table property that stores the name of the last registered revision.
_REVISION = "footfall.revision"


class Revision(NamedTuple):
    """A folder's current revision, identified by ``name`` (empty if there is none).

    ``dates_since`` returns the dates changed since an earlier revision, or None if unknown.
    """

    name: str
    dates_since: Callable[[str], Dates | None]


def create_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)", {"name": namespace})


def drop_namespace(spark: SparkSession, namespace: str) -> None:
    """Drop the namespace if it exists and has no permanent tables or views."""
    if spark.catalog.databaseExists(namespace):
        if all(table.isTemporary for table in spark.catalog.listTables(namespace)):
            spark.sql("DROP NAMESPACE IDENTIFIER(:name)", {"name": namespace})


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop an external table from the catalog, if it exists."""
    if _exists_as_external(spark, table):
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": table})


def register_folder(
    spark: SparkSession, table: str, folder: str, schema: StructType, **options: str
) -> None:
    """Register an unpartitioned folder as ``table``.

    If the table already has this schema, only its location is updated. That is a single catalog
    operation, so readers never find the table missing.
    """
    folder = Location(spark, folder).uri()
    if (
        _exists_as_external(spark, table)
        and spark.table(table).schema == schema.toNullable()
    ):
        sql_args = {"name": table, "folder": folder}
        spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder", sql_args)
        spark.catalog.refreshTable(table)
    else:
        drop_table(spark, table)
        spark.catalog.createTable(
            table, folder, "parquet", schema.toNullable(), **options
        )


def register_partitioned(
    spark: SparkSession,
    table: str,
    folder: str,
    schema: StructType,
    partition_column: str,
    revision: Revision,
) -> None:
    """Register a date-partitioned folder as ``table`` and sync its partitions to the catalog.

    If the location and schema already match, only partition metadata changes and readers are not
    interrupted. The full folder is scanned only if ``revision`` cannot determine which dates
    changed since the last registered revision.
    """
    location = Location(spark, folder)
    metadata = _get_matching_table_metadata(spark, table, location, schema)
    if metadata is None:
        drop_table(spark, table)
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({partition_column}) LOCATION :folder",
            {"name": table, "folder": location.uri()},
        )
    registered_revision = metadata and metadata.get("table_properties", {}).get(
        _REVISION
    )
    changed_dates = (
        revision.dates_since(registered_revision) if registered_revision else None
    )
    if changed_dates is None:
        spark.sql(
            "MSCK REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", {"name": table}
        )
    else:
        _sync_date_partitions(spark, table, location, partition_column, changed_dates)
    if revision.name != registered_revision:
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) SET TBLPROPERTIES ('{_REVISION}' = :revision)",
            {"name": table, "revision": revision.name},
        )


def _sync_date_partitions(
    spark: SparkSession,
    table: str,
    location: Location,
    partition_column: str,
    dates: Dates,
) -> None:
    """Add a catalog partition for each of ``dates`` whose folder exists, and drop the others."""
    to_add, to_drop = [], []
    for day in set(dates):
        literal = f"'{day}'" if day else "null"
        specs = (
            to_add
            if partitions.get_partition_folder(location, partition_column, day).exists()
            else to_drop
        )
        specs.append(f"PARTITION ({partition_column} = {literal})")
    changes = {
        "ADD IF NOT EXISTS": " ".join(to_add),
        "DROP IF EXISTS": ", ".join(to_drop),
    }
    for action, specs_sql in changes.items():
        if specs_sql:
            spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) {action} {specs_sql}", {"name": table}
            )
    spark.catalog.refreshTable(table)


def _get_matching_table_metadata(
    spark: SparkSession, table: str, location: Location, schema: StructType
) -> dict | None:
    """Return an external table's metadata if it exists with this location and schema, else None."""
    if not _exists_as_external(spark, table):
        return None
    description = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": table}
    )
    metadata = json.loads(description.first()[0])
    schema_matches = _column_types(spark.table(table).schema) == _column_types(schema)
    return (
        metadata if schema_matches and metadata["location"] == location.uri() else None
    )


def _column_types(schema: StructType) -> dict:
    return {field.name: field.dataType for field in schema}


def _exists_as_external(spark: SparkSession, table: str) -> bool:
    if not spark.catalog.tableExists(table):
        return False
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(
            f"{table} is not an external table; replacing it could lose its data"
        )
    return True

"""Build the curated table from raw exports, register it and create its analytics view."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from footfall.functions.params import INT_VALUE_FIELD, STRING_VALUE_FIELD
from footfall.operators.flatten import flatten, extract_params
from footfall.schemas import CURATED_SCHEMA
from footfall.sources import catalog, dataset, scratch
from footfall.sources.curated import CuratedTable, create_analytics_view
from footfall.sources.raw import list_exports, read_exports, require_disjoint_paths

# Event parameters that analysts often need but the curated table omits, mapped to value fields.
EXTRA_PARAMS = {
    "ga_session_id": INT_VALUE_FIELD,
    "percent_scrolled": INT_VALUE_FIELD,
    "entrances": INT_VALUE_FIELD,
    "search_term": STRING_VALUE_FIELD,
    "session_engaged": STRING_VALUE_FIELD,
}


def flatten_exports(
    spark: SparkSession,
    raw_root: str | Sequence[str],
    target_path: str,
    session_param: str = "session_id",
) -> DataFrame:
    """Rebuild and return the curated table at ``target_path`` from all exports in ``raw_root``."""
    require_disjoint_paths(spark, raw_root, target_path)
    table = CuratedTable(spark, target_path)
    exports = list_exports(spark, raw_root)
    with scratch.cleaned_up():
        table.replace(flatten(read_exports(spark, exports), session_param), exports)
    return table.read()


def query_flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw events into a date-partitioned table and read it back."""
    raw_root = dataset.path(data_dir, "raw_events")
    return flatten_exports(spark, raw_root, scratch.new_scratch_path(spark, "curated"))


def query_register_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the curated events, then summarise the catalog table by date."""
    curated = CuratedTable.in_scratch(spark)
    curated.replace(dataset.events(spark, data_dir))
    curated.register()
    return (
        spark.table(curated.table)
        .groupBy("event_date")
        .agg(
            count("*").alias("events"),
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
        )
    )


def query_analytics_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the curated files in place through the 24-column analytics view."""
    namespace = scratch.create_scratch_namespace(spark)
    table = f"{namespace}.events"
    view = f"{namespace}.analytics"
    curated_path = dataset.path(data_dir, "curated_events")
    catalog.register_folder(
        spark, table, curated_path, StructType.fromDDL(CURATED_SCHEMA)
    )
    create_analytics_view(spark, view, table)
    return spark.table(view)


def query_extract_event_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract five event parameters omitted from the curated table into typed columns."""
    return extract_params(dataset.raw_events(spark, data_dir), EXTRA_PARAMS)

"""Profile raw exports and detect data issues that would distort the curated table and marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    posexplode,
    xxhash64,
)

from footfall.functions.events import RAW_REVENUE_COLUMN, VISITOR_KEY
from footfall.functions.numbers import to_money, ratio, total
from footfall.functions.params import (
    INT_VALUE_FIELD,
    event_param,
    has_repeated_key,
    param_keys,
)
from footfall.functions.times import parse_compact_date
from footfall.operators.gathering import aggregate_colocated
from footfall.operators.relational import null_safe_join
from footfall.sources import dataset, scratch
from footfall.sources.raw import discover_raw, require_disjoint_paths

# Target number of nested rows each task holds in memory during deduplication.
RAW_ROWS_PER_TASK = 100_000


def event_param_catalog(raw: DataFrame) -> DataFrame:
    """List the parameter keys of each event type, with their value types and coverage."""
    entries = raw.select(
        "event_name",
        param_keys().alias("keys"),
        posexplode("event_params").alias("index", "entry"),
    ).where(col("entry.key").isNotNull())
    # Events have no ID, so count each event once, at the key's first occurrence.
    is_first_occurrence = array_position("keys", col("entry.key")) == col("index") + 1
    key_stats = entries.groupBy("event_name", col("entry.key").alias("param_key")).agg(
        count("*").alias("entries"),
        count_if(is_first_occurrence).alias("events"),
        count("entry.value.string_value").alias("string_values"),
        count("entry.value.int_value").alias("int_values"),
        count_distinct("entry.value.string_value").alias("distinct_strings"),
        F.min("entry.value.int_value").alias("min_int"),
        F.max("entry.value.int_value").alias("max_int"),
    )
    return null_safe_join(
        key_stats, raw.groupBy("event_name").count(), ["event_name"]
    ).select(
        "event_name",
        "param_key",
        "entries",
        "events",
        ratio("events", "count").alias("coverage"),
        "string_values",
        "int_values",
        "distinct_strings",
        "min_int",
        "max_int",
    )


def raw_quality_report(raw: DataFrame) -> DataFrame:
    """Count rows per date for each data issue that flattening hides or that distorts the marts."""
    revenue = col(RAW_REVENUE_COLUMN)
    is_session_missing = event_param("session_id", INT_VALUE_FIELD).isNull()
    issue_conditions = {
        "no_visitor": coalesce(VISITOR_KEY, lit("")) == "",
        "no_timestamp": col("event_timestamp").isNull(),
        "no_params": coalesce(array_size("event_params"), lit(0)) == 0,
        "repeated_key": has_repeated_key(),
        "no_session": is_session_missing,
        "session_under_other_key": is_session_missing
        & event_param("ga_session_id", INT_VALUE_FIELD).isNotNull(),
        "negative_revenue": revenue < 0,
        "revenue_without_transaction": (revenue > 0)
        & isnull("ecommerce.transaction_id"),
    }
    return raw.groupBy(parse_compact_date(col("event_date")).alias("event_date")).agg(
        count("*").alias("events"),
        *[
            count_if(condition).alias(name)
            for name, condition in issue_conditions.items()
        ],
    )


def _deduplicate_events(raw: DataFrame) -> DataFrame:
    """Drop exact duplicates. The hash is only a partition key, so collisions lose no events."""
    hashed = raw.withColumn("_fingerprint", xxhash64("*"))
    deduplicated = aggregate_colocated(
        hashed, ["_fingerprint"], lambda df: df.distinct(), RAW_ROWS_PER_TASK
    )
    return deduplicated.drop("_fingerprint")


def drop_repeated_events(
    spark: SparkSession, raw_root: str | Sequence[str], target: str
) -> DataFrame:
    """Deduplicate the exports and write them to the new directory ``target``.

    Rows are duplicates only if all fields match, including nested ones. Returns the row count and
    revenue of the dropped duplicates per raw date and event name.
    """
    require_disjoint_paths(spark, raw_root, target)
    raw = discover_raw(spark, raw_root)
    _deduplicate_events(raw).write.parquet(target)
    deduplicated = spark.read.schema(raw.schema).parquet(target)

    keys = ["event_date", "event_name"]
    revenue = total(to_money(RAW_REVENUE_COLUMN))
    totals_before, totals_after = (
        df.groupBy(*keys).agg(count("*").alias(name), revenue.alias(f"{name}_usd"))
        for name, df in (("events", raw), ("kept", deduplicated))
    )
    return null_safe_join(totals_before, totals_after, keys).select(
        *keys,
        "events",
        "kept",
        (col("events") - col("kept")).alias("dropped"),
        (col("events_usd") - col("kept_usd"))
        .cast("double")
        .alias("dropped_revenue_usd"),
    )


def query_event_param_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parameters of each event type, to help decide which to flatten."""
    return event_param_catalog(dataset.raw_events(spark, data_dir))


def query_raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of data quality issues in the raw events."""
    return raw_quality_report(dataset.raw_events(spark, data_dir))


def query_drop_repeated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the raw events and report how much duplicates inflate totals."""
    raw_root = dataset.path(data_dir, "raw_events")
    return drop_repeated_events(
        spark, raw_root, scratch.new_scratch_path(spark, "distinct-exports")
    )

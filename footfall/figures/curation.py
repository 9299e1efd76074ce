"""Queries for the individual steps of the raw-to-curated transformation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count

from footfall.functions.numbers import total
from footfall.functions.times import parse_compact_date, whole_second_timestamp
from footfall.operators.flatten import (
    CURATED_PARAMS,
    NESTED_FIELDS,
    TIMESTAMP_COLUMNS,
    flatten,
)
from footfall.sources import dataset, scratch
from footfall.sources.curated import CuratedTable
from footfall.sources.raw import discover_raw


def query_read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raw exports by platform and stream, inferring the schema from the files."""
    return (
        discover_raw(spark, dataset.path(data_dir, "raw_events"))
        .groupBy("platform", "stream_id")
        .agg(
            count("*").alias("events"),
            total(array_size("event_params")).alias("params"),
            F.min("event_timestamp").alias("first_micros"),
            F.max("event_timestamp").alias("last_micros"),
        )
    )


def query_parse_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date string with its parsed date and event count."""
    return (
        dataset.raw_events(spark, data_dir)
        .groupBy(col("event_date").alias("date_text"))
        .agg(count("*").alias("events"))
        .withColumn("event_date", parse_compact_date(col("date_text")))
    )


def query_micros_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both timestamps of each event, as raw microseconds and as curated values."""
    return dataset.raw_events(spark, data_dir).select(
        *[col(name).alias(f"{name}_micros") for name in TIMESTAMP_COLUMNS],
        *[whole_second_timestamp(col(name)).alias(name) for name in TIMESTAMP_COLUMNS],
    )


def query_struct_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 17 curated columns extracted from nested structs."""
    return flatten(dataset.raw_events(spark, data_dir)).select(*NESTED_FIELDS)


def query_event_param(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six curated columns extracted from ``event_params``."""
    return flatten(dataset.raw_events(spark, data_dir)).select(*CURATED_PARAMS)


def query_write_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated events partitioned by date and read them back."""
    curated = CuratedTable(spark, scratch.new_scratch_path(spark, "curated"))
    curated.replace(dataset.events(spark, data_dir))
    return curated.read()

"""Readers for a dataset: a folder with one ``<table>.parquet`` file or folder per input table.

Every ``query_*(spark, data_dir)`` function in the library reads its input from such a folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.flatten import flatten
from footfall.operators.lookups import Lookup
from footfall.schemas import (
    CONSENT_SCHEMA,
    CURATED_SCHEMA,
    DELIVERY_SCHEMA,
    NOTICE_SCHEMA,
    RAW_SCHEMA,
)
from footfall.sources.raw import is_export, read_raw

SCHEMAS = {
    "raw_events": RAW_SCHEMA,
    "curated_events": CURATED_SCHEMA,
    "raw_arrivals": DELIVERY_SCHEMA,
    "file_notices": NOTICE_SCHEMA,
    "raw_corrections": DELIVERY_SCHEMA,
    "consent_changes": CONSENT_SCHEMA,
}


def path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path(data_dir, table))


def stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the table as a stream. The braces make the path a glob so it can match a single file."""
    return spark.readStream.schema(SCHEMAS[table]).parquet(
        path(data_dir, f"{{{table}}}")
    )


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nested raw exports, the input to the flatten job."""
    return read_raw(spark, path(data_dir, "raw_events"))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the curated events, the input to the marts and reports."""
    return read(spark, data_dir, "curated_events")


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read nested rows from incremental exports, each with its file path and arrival time."""
    return read(spark, data_dir, "raw_arrivals").where(is_export("file_path"))


def new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten :func:`deliveries` into curated events."""
    return flatten(deliveries(spark, data_dir))


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read nested rows from the latest version of each rewritten export file."""
    corrections = read(spark, data_dir, "raw_corrections").where(is_export("file_path"))
    latest_versions = corrections.groupBy("file_path").agg(
        F.max("arrived_at").alias("arrived_at")
    )
    return Lookup(latest_versions, ["file_path", "arrived_at"]).join(
        corrections, "left_semi"
    )


def notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read object store notifications, with one row per message delivery."""
    return read(spark, data_dir, "file_notices")

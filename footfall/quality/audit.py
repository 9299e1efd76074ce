"""Row-level comparison of the curated table with the exports, to find dates that need a reload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, struct, when

from footfall.functions.numbers import to_money, total
from footfall.operators.flatten import flatten
from footfall.operators.relational import union_by_name
from footfall.schemas import CURATED_SCHEMA, column_names
from footfall.sources import dataset, partitions
from footfall.sources.curated import DATE


def audit_curated(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """Count the missing and surplus rows in ``stored`` relative to ``exported``, per date.

    Rows are matched on all columns, and duplicates are counted. Only dates present on both sides
    get a full-row comparison. Other dates are just counted, which keeps the shuffle small when
    auditing a few exports against a long history.
    """
    common_dates = set(partitions.touched(stored, DATE)) & set(
        partitions.touched(exported, DATE)
    )
    comparison_key = when(
        partitions.partition_filter(DATE, common_dates),
        struct(*column_names(CURATED_SCHEMA)),
    )
    sign = col("sign")
    row_counts = (
        union_by_name(
            stored.withColumn("sign", lit(-1)), exported.withColumn("sign", lit(1))
        )
        .groupBy(DATE, comparison_key)
        .agg(
            count_if(sign < 0).alias("stored"),
            count_if(sign > 0).alias("exported"),
            F.sum(sign * to_money("purchase_revenue_usd")).alias("gap"),
        )
    )
    count_diff = col("exported") - col("stored")
    status = (
        when(col("exported_rows") == 0, "not_exported")
        .when(col("stored_rows") == 0, "not_loaded")
        .when(col("missing_rows") + col("surplus_rows") == 0, "equal")
        .otherwise("differs")
    )
    return (
        row_counts.groupBy(DATE)
        .agg(
            F.sum("stored").alias("stored_rows"),
            F.sum("exported").alias("exported_rows"),
            F.sum(greatest(count_diff, lit(0))).alias("missing_rows"),
            F.sum(greatest(-count_diff, lit(0))).alias("surplus_rows"),
            total("gap").cast("double").alias("revenue_gap_usd"),
        )
        .withColumn("status", status)
    )


def query_audit_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which the curated events differ from the corrected exports."""
    exported = flatten(dataset.read_corrections(spark, data_dir))
    return audit_curated(dataset.events(spark, data_dir), exported)

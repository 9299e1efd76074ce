"""Build date spines so that days without events appear as zeros."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_add, datediff, explode, lit, sequence, when


def explode_date_range(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Repeat each row for every ``event_date`` from ``start`` to ``end``, inclusive."""
    span_days = datediff("_last", "_first")
    return (
        df.withColumns({"_first": start, "_last": end})
        .withColumn(
            "_offset", explode(when(span_days >= 0, sequence(lit(0), span_days)))
        )
        .withColumn("event_date", date_add("_first", "_offset"))
        .drop("_first", "_last", "_offset")
    )

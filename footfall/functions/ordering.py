"""Sort keys for selecting the first row per group with an aggregate, avoiding hot-key skew."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, struct


def nulls_last_sort_key(*columns: str) -> Column:
    """Build a struct that sorts by the given columns in order, ascending with nulls last.

    Applying ``F.min`` returns the first row in that order. Fields keep their column names.
    """
    fields = []
    for column in columns:
        fields += [isnull(column).alias(f"{column}_is_null"), col(column)]
    return struct(*fields)


def frequency_sort_key(
    value_col: str = "value", count_col: str = "occurrences"
) -> Column:
    """Build a struct whose ``F.min`` holds the mode. Ties go to the smallest value, nulls last."""
    return struct(
        (-col(count_col)).alias("rarity"), isnull(value_col).alias("is_null"), value_col
    )

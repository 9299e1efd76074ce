"""Per-key value counts for multiple attributes in a single shuffle.

The counts have one row per key, attribute and value. Modes and distinct counts are then regular
aggregates over those rows, so a key with millions of values never has to hold them in memory, as
it would with ``mode`` or ``collect_set``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from footfall.functions.ordering import frequency_sort_key


def attribute_value_pair(attribute: str) -> Column:
    """Build an ``(attribute, value)`` struct for a string column."""
    return struct(lit(attribute).alias("attribute"), col(attribute).alias("value"))


def count_values(
    df: DataFrame,
    keys: Sequence[str],
    pairs: Sequence[Column],
    weight: Column | None = None,
) -> DataFrame:
    """Count ``occurrences`` per key, attribute and value.

    Null values are counted like any other. Null structs in ``pairs`` are skipped, so wrap a pair
    in ``F.when`` to count it conditionally.
    """
    weight = lit(1) if weight is None else weight
    return (
        df.select(*keys, weight.alias("weight"), inline(array(*pairs)))
        .where(col("attribute").isNotNull())
        .groupBy(*keys, "attribute", "value")
        .agg(F.sum("weight").alias("occurrences"))
    )


def count_low_cardinality_values(
    df: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    many_keys: bool = False,
) -> DataFrame:
    """Apply :func:`count_values` to attributes with few combinations, such as device and location.

    Pre-aggregates by combination, leaving few rows to explode into one row per attribute.
    With ``many_keys``, repartitions by key before exploding to avoid shuffling the exploded rows.
    """
    combinations = df.groupBy(*keys, *attributes).count()
    if many_keys:
        combinations = combinations.repartition(*keys)
    return count_values(
        combinations,
        keys,
        [attribute_value_pair(name) for name in attributes],
        col("count"),
    )


def mode_of(attribute: str) -> Column:
    """Aggregate value counts to the attribute's mode. Null is eligible but ranks last in ties."""
    return F.min(when(col("attribute") == attribute, frequency_sort_key()))["value"]


def distinct_count_of(attribute: str) -> Column:
    """Aggregate value counts to the attribute's number of distinct non-null values."""
    return count(when(col("attribute") == attribute, col("value")))

"""Expressions for reading the ``event_params`` key-value array of raw events."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_position,
    array_size,
    col,
    get,
    least,
    lit,
    sort_array,
)

STRING_VALUE_FIELD = "string_value"
INT_VALUE_FIELD = "int_value"


def param_keys() -> Column:
    """Return the event's parameter keys in order, with null for entries that have no key."""
    return col("event_params.key")


def has_repeated_key() -> Column:
    """Check whether any non-null key occurs more than once."""
    keys = param_keys()
    key_count = array_size(keys)
    distinct_count = array_size(array_distinct(keys))
    # Nulls sort first. Counting them by position supports codegen, unlike a higher-order filter.
    null_count = array_position(sort_array(keys), array_min(keys)) - 1
    return (key_count > distinct_count) & (
        key_count - null_count > distinct_count - least(null_count, lit(1))
    )


def event_param(key: str, value_field: str = STRING_VALUE_FIELD) -> Column:
    """Return ``value_field`` of the first parameter that matches ``key`` exactly, or null.

    The first match is used even if its field is null. Looking it up by position keeps the
    projection in whole-stage codegen, which a higher-order ``filter`` would not.
    """
    index = array_position(param_keys(), key).cast("int") - 1
    return get("event_params", index)["value"][value_field]

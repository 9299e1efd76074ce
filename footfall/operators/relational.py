"""Unions, joins and rankings that treat null as a regular key value."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

# A DataFrame and the aggregate expressions to compute over it.
AggregationSpec = tuple[DataFrame, Sequence[Column]]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Unioning partial results and grouping them once replaces a chain of outer joins: it needs
    one shuffle, pre-aggregates hot keys map-side, and groups null keys together.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_and_join(keys: Sequence[str], *specs: AggregationSpec) -> DataFrame:
    """Aggregate each spec by string or numeric ``keys`` and join the results into one row per key.

    The first spec determines the output keys. Prefer this to :func:`union_by_name` for string
    aggregates: Spark uses sort-based aggregation for those, and would carry every spec's columns
    through the sort of all the others. The results are unique by key and co-partitioned, so the
    join has no shuffle or skew, and Spark prunes any spec whose columns are unused.
    """
    base_df = specs[0][0]
    # A null-safe join would shuffle again, so encode each key as two non-null columns.
    encoded_keys = {}
    for key in keys:
        encoded_keys[f"_{key}"] = coalesce(
            key, lit(0).cast(base_df.schema[key].dataType)
        )
        encoded_keys[f"_has_{key}"] = isnotnull(key)
    grouping_columns = [column.alias(name) for name, column in encoded_keys.items()]
    aggregated_dfs = [
        df.groupBy(*grouping_columns).agg(*aggregates) for df, aggregates in specs
    ]
    joined = reduce(
        lambda left, right: left.join(right, list(encoded_keys), "left"), aggregated_dfs
    )
    decoded_keys = [when(col(f"_has_{key}"), col(f"_{key}")).alias(key) for key in keys]
    return joined.select(*decoded_keys, "*").drop(*encoded_keys)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join on ``keys`` using null-safe equality."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_no``.

    Spark also applies the limit before the shuffle, so a task receives at most ``limit`` rows per
    group from each input partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(col("rank_no") <= limit)


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate of ``df`` as a scalar subquery, usable in any other plan."""
    return df.agg(aggregate).scalar()


def summary_rows(df: DataFrame, summaries: Sequence[Mapping[str, object]]) -> DataFrame:
    """Compute one row per summary in one pass. Each maps columns to aggregates or constants."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in summary.items()])
        for summary in summaries
    ]
    return df.agg(array(*structs).alias("summaries")).select(inline("summaries"))

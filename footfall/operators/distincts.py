"""Exact distinct counts that shuffle fewer copies of each row than Spark's built-in plans."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, lit, when

from footfall.functions.numbers import total


def count_distincts(
    df: DataFrame,
    keys: Sequence[str],
    distinct_exprs: Mapping[str, Column],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Count the distinct non-null values of ``distinct_exprs`` and sum ``sum_exprs`` per group.

    Each row is copied once per non-null value, and the copies are deduplicated by group and value,
    which spreads a skewed group across the cluster. Multiple ``count_distinct`` calls in one
    aggregation would also copy the row for each null, and once more for the sums; here the sums
    are computed from the first copy.
    """
    copy_index = col("_copy")
    value_columns = {
        f"_{name}": when(copy_index == i, expr)
        for i, (name, expr) in enumerate(distinct_exprs.items())
    }
    is_needed = reduce(or_, map(isnotnull, value_columns), copy_index == 0)
    return (
        df.withColumn("_copy", explode(lit(list(range(len(value_columns))))))
        .withColumns(value_columns)
        .where(is_needed)
        .groupBy(*keys, *value_columns)
        .agg(
            *[
                F.sum(when(copy_index == 0, expr)).alias(name)
                for name, expr in sum_exprs.items()
            ]
        )
        .groupBy(*keys)
        .agg(
            *[count(f"_{name}").alias(name) for name in distinct_exprs],
            *[total(name).alias(name) for name in sum_exprs],
        )
    )


def aggregate_members_by_level(
    df: DataFrame,
    grouping_sets: Sequence[Collection[str]],
    member_keys: Sequence[str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Sum ``sum_columns`` into one row per member and group, for each grouping set.

    ``level`` is the index into ``grouping_sets``; grouping columns outside that set are null.
    ``df`` must be unique on the member keys plus all grouping columns, so no member has more rows
    than the finest level has groups. Rows are partitioned by member before being replicated for
    each level, whereas a cube with a distinct count would shuffle every copy.
    """
    grouping_columns = list(
        dict.fromkeys(
            column for grouping_set in grouping_sets for column in grouping_set
        )
    )

    def mask_by_level(column: str) -> Column:
        levels = [
            level
            for level, grouping_set in enumerate(grouping_sets)
            if column in grouping_set
        ]
        return when(col("level").isin(levels), col(column)).alias(column)

    return (
        df.repartition(*member_keys)
        .withColumn("level", explode(lit(list(range(len(grouping_sets))))))
        .groupBy("level", *map(mask_by_level, grouping_columns), *member_keys)
        .agg(*[total(name).alias(name) for name in sum_columns])
    )

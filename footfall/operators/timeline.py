"""Skew-resistant ordered operations: running sums, lags and as-of joins.

A window partitioned by visitor sends all rows of a hot key to one task. These operators split
each key's timeline into slices, one hour by default, and work in three steps:

1. aggregate each slice to a single row;
2. run a prefix scan over those rows to get the aggregate of everything before each slice;
3. prepend that result to the slice as a seed row, and run the window within each slice.

Each window partition therefore holds at most one slice of a key. Callers collapse duplicate rows
first, so duplicates cannot skew a slice either. Positions must be numeric and non-null.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from footfall.functions.ordering import nulls_last_sort_key
from footfall.functions.times import MICROS_PER_HOUR, period_number
from footfall.operators.relational import union_by_name


def _prefix_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    slice_number: Column,
    agg_func: Callable[[str], Column],
    values: Mapping[str, Column],
    strictly_before: bool = False,
) -> DataFrame:
    """Add a cumulative ``agg_func`` aggregate per key for each entry in ``values``.

    ``agg_func`` must be able to merge its own partial results, as sum, min and max can.
    ``slice_number`` must be non-decreasing when rows are sorted by ``order_cols``.
    """
    sliced = rows.withColumns({"_slice": slice_number, **values})
    preceding_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        sliced.groupBy(*keys, "_slice")
        .agg(*[agg_func(name).alias(name) for name in values])
        .withColumns(
            {name: agg_func(name).over(preceding_slices_window) for name in values}
        )
        .dropna(how="all", subset=list(values))
    )
    # Seed rows have null ordering columns, so they sort first within their slice.
    running_window = Window.partitionBy(*keys, "_slice").orderBy(*order_cols)
    if strictly_before:
        running_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        union_by_name(sliced, seed_rows)
        .withColumns({name: agg_func(name).over(running_window) for name in values})
        .where(col(order_cols[0]).isNotNull())
        .drop("_slice")
    )


def running_sum(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    values: Mapping[str, Column],
    slice_number: Column | None = None,
) -> DataFrame:
    """Add a per-key running sum of each of ``values``, up to and including the row's position.

    If positions are not timestamps, pass a ``slice_number`` that is non-decreasing in position.
    """
    if slice_number is None:
        slice_number = period_number(col(position_col), MICROS_PER_HOUR)
    return _prefix_scan(rows, keys, [position_col], slice_number, F.sum, values)


def with_row_number(
    rows: DataFrame, coarse: Sequence[str], fine: Sequence[str]
) -> DataFrame:
    """Add ``number``, a 1-based global row number ordered by ``coarse`` and then ``fine``.

    The combined sort key must be unique. Rows with the same ``coarse`` values form a slice.
    """
    return _prefix_scan(
        rows, [], [*coarse, *fine], struct(*coarse), F.sum, {"number": lit(1)}
    )


def range_sum(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    values: Mapping[str, Column],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add a per-key rolling sum of each of ``values`` over ``[time - before, time + after]``.

    Both bounds are inclusive. The sums are differences of running sums, so the cost is independent
    of the number of rows in a range. Use integers or decimals to avoid floating-point error.
    """
    sum_func = (
        _sum_in_overlapping_slices
        if before + after < MICROS_PER_HOUR
        else _sum_across_slices
    )
    return sum_func(rows, keys, col(time_col), values, before, after)


def _sum_in_overlapping_slices(
    rows: DataFrame,
    keys: Sequence[str],
    at: Column,
    values: Mapping[str, Column],
    before: int,
    after: int,
) -> DataFrame:
    """Sum short ranges without seed rows by copying rows near a boundary to the adjacent slice."""
    target_slices = sequence(
        period_number(at - after, MICROS_PER_HOUR),
        period_number(at + before, MICROS_PER_HOUR),
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(at)

    def sum_up_to(value: Column, offset: int) -> Column:
        running_window = slice_window.rangeBetween(Window.unboundedPreceding, offset)
        return coalesce(F.sum(value).over(running_window), lit(0))

    sums = {
        name: sum_up_to(value, after) - sum_up_to(value, -before - 1)
        for name, value in values.items()
    }
    return (
        rows.withColumn("_slice", explode(target_slices))
        .withColumns(sums)
        .where(col("_slice") == period_number(at, MICROS_PER_HOUR))
        .drop("_slice")
    )


def _sum_across_slices(
    rows: DataFrame,
    keys: Sequence[str],
    at: Column,
    values: Mapping[str, Column],
    before: int,
    after: int,
) -> DataFrame:
    """Sum long ranges with deltas: add each value on entering the range and subtract it on exit."""

    def build_delta(position: Column, sign: int) -> Column:
        signed_values = [
            (value if sign > 0 else -value).alias(name)
            for name, value in values.items()
        ]
        return struct(position.alias("_position"), *signed_values)

    boundary_deltas = inline(
        array(build_delta(at - after, 1), build_delta(at + before + 1, -1))
    )
    nonzero_rows = rows.where(reduce(or_, [value != 0 for value in values.values()]))
    timeline = union_by_name(
        rows.withColumn("_position", at), nonzero_rows.select(*keys, boundary_deltas)
    )
    deltas = {name: coalesce(name, lit(0)) for name in values}
    return (
        running_sum(timeline, keys, "_position", deltas)
        .where(at.isNotNull())
        .drop("_position")
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous``, a struct of ``order_cols`` and ``carry`` from the key's preceding row.

    ``order_cols`` must start with a timestamp and be unique per key. A key's first row gets null.
    """
    hour = period_number(col(order_cols[0]), MICROS_PER_HOUR)
    lag_values = {"previous": struct(*order_cols, *carry)}
    return _prefix_scan(
        rows, keys, order_cols, hour, F.max, lag_values, strictly_before=True
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    With ``forward``, use the earliest row at or after it. The added ``match`` column is a struct
    of the right row's non-key columns, or null if unmatched. Timestamp ties are broken by the
    remaining columns in ascending order, nulls last.
    """
    position = -col(time_col) if forward else col(time_col)
    payload_cols = [name for name in right.columns if name not in keys]
    candidates = right.withColumn("_remoteness", -position).select(
        *keys,
        position.alias("_position"),
        nulls_last_sort_key("_remoteness", *payload_cols).alias("match")
    )
    timeline = union_by_name(left.withColumn("_position", position), candidates)
    hour = period_number(col("_position"), MICROS_PER_HOUR)
    matched = _prefix_scan(
        timeline, keys, ["_position"], hour, F.min, {"match": col("match")}
    )
    best_match = col("match")
    match = when(
        best_match.isNotNull(),
        struct(*[best_match[name].alias(name) for name in payload_cols]),
    )
    return matched.where(col(time_col).isNotNull()).select(
        *left.columns, match.alias("match")
    )

"""Compute each key's progress through an ordered funnel, for keys of any size.

Greedily matching each step never prevents a later match, so a step is completed at its earliest
time at or after the previous step. To spread a hot key across tasks, this is computed for each
hour independently, from every step at which the key could enter that hour. Each key then only
folds over one small transition array per hour, regardless of its row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_set,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from footfall.functions.times import MICROS_PER_HOUR, period_number


def count_steps_reached(
    df: DataFrame,
    keys: Sequence[str],
    event_time: Column,
    steps: Sequence[Column],
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Count how many conditions in ``steps`` each key satisfies in order, as ``reached``.

    Equal timestamps count as in order, and other rows may occur between steps. Each key also gets
    the maximum of each column in ``attributes`` over all its rows.
    """
    step_times = _candidate_step_times(df, [*keys, *attributes], event_time, steps)
    hourly_transitions = sort_array(collect_set(struct("_hour", "_exits")))
    steps_reached = aggregate(
        hourly_transitions, lit(0), lambda acc, hour: hour["_exits"][acc]
    )
    attribute_aggs = [F.max(attribute).alias(attribute) for attribute in attributes]
    grouped = _with_hourly_transitions(step_times, keys, len(steps)).groupBy(*keys)
    return grouped.agg(*attribute_aggs, steps_reached.alias("reached"))


def _candidate_step_times(
    df: DataFrame,
    grouping_columns: Sequence[str],
    event_time: Column,
    steps: Sequence[Column],
) -> DataFrame:
    """Return each step's distinct times. The first step only needs its earliest time per hour."""
    later_step_times = {
        f"_at_{i}": when(is_step, event_time) for i, is_step in enumerate(steps) if i
    }
    return (
        df.withColumns(
            {"_hour": period_number(event_time, MICROS_PER_HOUR), **later_step_times}
        )
        .groupBy(*grouping_columns, "_hour", *later_step_times)
        .agg(F.min(when(steps[0], event_time)).alias("_at_0"))
    )


def _with_hourly_transitions(
    step_times: DataFrame, keys: Sequence[str], num_steps: int
) -> DataFrame:
    """Add ``_exits``, mapping the steps completed before the hour to those completed by its end."""
    hour_window = Window.partitionBy(*keys, "_hour")

    def completion_column(first: int, last: int) -> str:
        """Name the column holding when these steps were completed within the hour, if at all."""
        return f"_run_{first}_{last}"

    for last in range(num_steps):
        step_time = col(f"_at_{last}")
        end_times = [
            *[
                when(step_time >= col(completion_column(first, last - 1)), step_time)
                for first in range(last)
            ],
            step_time,
        ]
        step_times = step_times.withColumns(
            {
                completion_column(first, last): F.min(end_time).over(hour_window)
                for first, end_time in enumerate(end_times)
            }
        )

    def get_exit_state(first: int) -> Column:
        completed_flags = [
            isnotnull(completion_column(first, last)).cast("int")
            for last in range(first, num_steps)
        ]
        return sum(completed_flags, lit(first))

    return step_times.withColumn(
        "_exits", array(*map(get_exit_state, range(num_steps + 1)))
    )

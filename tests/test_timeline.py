"""Test time-bucketed timeline operators against brute-force results near bucket boundaries."""

from random import Random

import pytest
from pyspark.sql.functions import col

from footfall.functions.times import MICROS_PER_HOUR
from footfall.operators.funnels import count_steps_reached
from footfall.operators.timeline import (
    asof_join,
    with_row_number,
    range_sum,
    running_sum,
    with_previous,
)
from tests.builders import collect_by_key, make_df

SCHEMA = "id int, key string, moment bigint, value int"


def generate_rows(seed, count=150):
    rng = Random(seed)
    return [
        {
            "id": row_id,
            "key": rng.choice(["hot", "hot", "hot", "other", None, f"rare{row_id}"]),
            "moment": rng.choice([-3, -1, 0, 1, 2, 50]) * MICROS_PER_HOUR
            + rng.choice([-1, 0, 1, 999]),
            "value": rng.randint(-5, 5),
        }
        for row_id in range(count)
    ]


ROWS = generate_rows(seed=0)


def get_rows_with_same_key(row, rows=ROWS):
    return [other for other in rows if other["key"] == row["key"]]


def test_running_sum_includes_ties(spark):
    sums_df = running_sum(
        make_df(spark, ROWS, SCHEMA), ["key"], "moment", {"sum": col("value")}
    )
    assert {
        row_id: row["sum"] for row_id, row in collect_by_key(sums_df, "id").items()
    } == {
        row["id"]: sum(
            other["value"]
            for other in get_rows_with_same_key(row)
            if other["moment"] <= row["moment"]
        )
        for row in ROWS
    }


@pytest.mark.parametrize(
    "before, after",
    [
        (0, 0),
        (1, 998),
        (MICROS_PER_HOUR - 1, 0),
        (0, MICROS_PER_HOUR - 1),
        (MICROS_PER_HOUR, 0),
        (0, 2 * MICROS_PER_HOUR),
    ],
)
def test_range_sum_bounds_are_inclusive(spark, before, after):
    df = make_df(spark, ROWS, SCHEMA)
    sums_df = range_sum(df, ["key"], "moment", {"sum": col("value")}, before, after)
    assert {
        row_id: row["sum"] for row_id, row in collect_by_key(sums_df, "id").items()
    } == {
        row["id"]: sum(
            other["value"]
            for other in get_rows_with_same_key(row)
            if -before <= other["moment"] - row["moment"] <= after
        )
        for row in ROWS
    }


def test_with_previous_finds_row_across_empty_buckets(spark):
    actual = collect_by_key(
        with_previous(make_df(spark, ROWS, SCHEMA), ["key"], ["moment", "id"]), "id"
    )
    assert len(actual) == len(ROWS)
    for row in ROWS:
        sort_keys = [
            (other["moment"], other["id"]) for other in get_rows_with_same_key(row)
        ]
        earlier_keys = [
            sort_key for sort_key in sort_keys if sort_key < (row["moment"], row["id"])
        ]
        previous = actual[row["id"]]["previous"]
        assert (previous and tuple(previous.values())) == max(
            earlier_keys, default=None
        )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_nearest_row_and_picks_smallest_on_tie(spark, forward):
    right_rows = generate_rows(seed=1, count=40)
    joined_df = asof_join(
        make_df(spark, ROWS, SCHEMA),
        make_df(spark, right_rows, SCHEMA),
        ["key"],
        "moment",
        forward,
    )
    actual = collect_by_key(joined_df, "id")
    assert len(actual) == len(ROWS)
    direction = 1 if forward else -1
    for row in ROWS:
        gaps = [
            ((other["moment"] - row["moment"]) * direction, other["id"])
            for other in get_rows_with_same_key(row, right_rows)
        ]
        _, nearest_id = min((gap for gap in gaps if gap[0] >= 0), default=(None, None))
        match = actual[row["id"]]["match"]
        assert (match and match["id"]) == nearest_id


def test_row_numbers_are_consecutive(spark):
    actual = collect_by_key(
        with_row_number(make_df(spark, ROWS, SCHEMA), ["value"], ["id"]), "number"
    )
    sorted_rows = sorted(ROWS, key=lambda row: (row["value"], row["id"]))
    assert [actual[n + 1]["id"] for n in range(len(ROWS))] == [
        row["id"] for row in sorted_rows
    ]


@pytest.mark.parametrize("steps", [[0], [0, 1, 2, 3], [1, 0, 1, 1, 2]])
def test_funnel_steps_are_counted_within_and_across_buckets(spark, steps):
    rows = [
        {**row, "key": f"key{row['id'] % 200}", "value": row["value"] % 5}
        for row in generate_rows(seed=2, count=2000)
    ]

    def count_expected_steps(key):
        step_time = -4 * MICROS_PER_HOUR
        for completed_steps, step in enumerate(steps):
            timestamps = [
                row["moment"]
                for row in rows
                if (row["key"], row["value"]) == (key, step)
            ]
            step_time = min((ts for ts in timestamps if ts >= step_time), default=None)
            if step_time is None:
                return completed_steps
        return len(steps)

    conditions = [col("value") == step for step in steps]
    progress_df = count_steps_reached(
        make_df(spark, rows, SCHEMA), ["key"], col("moment"), conditions
    )
    actual = dict(progress_df.collect())
    assert actual == {f"key{n}": count_expected_steps(f"key{n}") for n in range(200)}
    assert {0, len(steps)} <= set(actual.values())

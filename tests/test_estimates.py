"""Compare approximate aggregations with exact results."""

from collections import defaultdict
from dataclasses import replace
from datetime import timedelta
from itertools import combinations
from math import ceil, floor

import pytest
from pyspark.sql.functions import col, date_add, lit, when

from footfall.reports import estimates
from footfall.sources import dataset
from footfall.sqltext import read_sql
from tests.builders import timestamp_at, event, make_df, collect_records
from tests.comparison import run_sql


@pytest.fixture(scope="module", params=["odd", "crowd"])
def events(request, spark, odd_dir):
    if request.param == "odd":
        return dataset.events(spark, odd_dir)
    # Generate more distinct visitors per group than a sketch can count exactly.
    row_id = col("id")
    return spark.range(400_000).select(
        date_add(lit(timestamp_at().date()), (row_id % 5).cast("int") * 6).alias(
            "event_date"
        ),
        (row_id % 250_001).cast("string").alias("user_pseudo_id"),
        row_id.alias("session_id"),
        when(row_id < 300, "rare")
        .otherwise((row_id % 2).cast("string"))
        .alias("traffic_medium"),
        lit("x").alias("geo_country"),
        lit("y").alias("device_category"),
    )


@pytest.fixture(scope="module")
def rows(events):
    return collect_records(events)


def group_rows(rows, get_keys):
    groups = defaultdict(list)
    for row in rows:
        for key in get_keys(row):
            groups[key].append(row)
    return groups


def distinct(rows, column):
    return {row[column] for row in rows} - {None}


def near(expected):
    return pytest.approx(expected, rel=0.03)


def test_daily_reach_approximates_exact_counts(events, rows):
    groups = group_rows(
        rows, lambda r: [(r["event_date"], r["geo_country"], r["device_category"])]
    )
    assert {
        row[:3]: row[3:] for row in estimates.approx_daily_reach(events).collect()
    } == {
        key: (
            len(group),
            near(len(distinct(group, "user_pseudo_id"))),
            near(len(distinct(group, "session_id"))),
        )
        for key, group in groups.items()
    }


def test_reach_counts_distinct_visitors_per_period(events, rows):
    def get_period_keys(row):
        day = row["event_date"]
        starts = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
        }
        return [
            (*period, row["traffic_medium"])
            for period in {**starts, "all": None}.items()
        ]

    groups = group_rows([row for row in rows if row["event_date"]], get_period_keys)
    actual = estimates.reach_by_period(estimates.reach_summaries(events)).collect()
    assert {row[:3]: row[3:] for row in actual} == {
        key: (len(group), near(len(distinct(group, "user_pseudo_id"))))
        for key, group in groups.items()
    }


@pytest.mark.parametrize("by_date", [False, True])
def test_updating_reach_summaries_preserves_other_dates(spark, store, by_date):
    store = replace(store, by_date=by_date)
    estimates.store_reach_summaries(
        store, make_df(spark, [event("a"), event("b", day=1)])
    )
    updates_df = make_df(
        spark, [event("b", day=1), event("a", day=1), event("c", day=2)]
    )
    reach_df = estimates.reach_by_period(
        estimates.store_reach_summaries(store, updates_df)
    )
    assert reach_df.where("grain = 'all'").first()[3:] == (4, 3)


def test_audience_overlap_is_within_tolerance_for_all_medium_pairs(events, rows):
    groups = group_rows(rows, lambda row: {row["traffic_medium"]} - {None})
    audiences = {
        medium: distinct(group, "user_pseudo_id") for medium, group in groups.items()
    }
    actual = estimates.audience_overlap(events).collect()
    assert sorted(row[:2] for row in actual) == list(combinations(sorted(audiences), 2))
    for medium_a, medium_b, size_a, size_b, overlap in actual:
        a, b = audiences[medium_a], audiences[medium_b]
        assert (size_a, size_b) == (near(len(a)), near(len(b)))
        assert abs(overlap - len(a & b)) <= 0.02 * len(a | b)
        assert 0 <= overlap <= min(size_a, size_b)


@pytest.mark.parametrize("data", ["odd_dir", "large_dir"])
def test_percentile_rank_error_is_within_half_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sessions = run_sql(read_sql("operators/sessions"), data_dir).to_pylist()
    groups = group_rows(
        sessions, lambda row: [(row["device_category"], row["traffic_medium"])]
    )
    actual = estimates.query_engagement_percentiles(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for row in actual:
        sorted_secs = sorted(session["engagement_sec"] for session in groups[row[:2]])
        n = len(sorted_secs)
        assert (row.sessions, row.max_sec) == (n, sorted_secs[-1])
        for name, q in estimates.QUANTILES.items():
            min_rank = max(floor((q - 0.005) * n), 1)
            max_rank = min(ceil((q + 0.005) * n), n)
            assert sorted_secs[min_rank - 1] <= row[name] <= sorted_secs[max_rank - 1]

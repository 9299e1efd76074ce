"""Boundary tests for reports, using small inputs and hand-calculated expected results."""

import pytest

from footfall.quality.traffic import traffic_anomalies
from footfall.reports.attribution import (
    first_touch_attribution,
    last_touch_attribution,
    linear_attribution,
)
from footfall.reports.audience import cohort_retention, rolling_active_visitors
from footfall.reports.commerce import abandoned_carts, rfm_scores, transaction_ledger
from footfall.reports.lifecycle import return_curve, visitor_history
from footfall.reports.overview import concurrent_sessions
from footfall.reports.paths import top_page_sequences
from footfall.reports.visits import gap_sessions
from tests.builders import timestamp_at, collect_multiset, event, make_df


@pytest.fixture
def rows_of(spark):
    def run_report(report, *events):
        rows = collect_multiset(report(make_df(spark, events)))
        assert set(rows.values()) == {1}
        return set(rows)

    return run_report


def date_for_day(day):
    return timestamp_at(day=day).date()


def test_first_touch_orders_by_date_then_time_with_nulls_last(rows_of):
    assert rows_of(
        first_touch_attribution,
        event("a", 1, second=90_000, traffic_source="first date"),
        event("a", 2, day=1, usd=10.0, traffic_source="earlier time"),
        event("a", 2, day=2, usd=-4.0),
        event("b", 1, traffic_medium="without a source"),
        event("b", None, traffic_source="first date"),
    ) == {("first date", None, None, 2, 1, 1, 6.0, 3.0)}


def test_last_touch_720_hour_lookback_is_inclusive(rows_of):
    assert rows_of(
        last_touch_attribution,
        *[event(visitor, traffic_source="ad") for visitor in ("in time", "too late")],
        event("in time", day=30, usd=1.0, traffic_source="(direct)"),
        event("in time", day=30, second=1, traffic_source="afterwards"),
        event("too late", day=30, second=1, usd=2.0),
        event("tie", usd=4.0, traffic_source="mail"),
        event("tie", traffic_source="ad"),
    ) == {("ad", None, None, 2, 5.0), (None, None, None, 1, 2.0)}


def test_linear_attribution_looks_back_720_hours_from_session_start(rows_of):
    assert rows_of(
        linear_attribution,
        event(session=1, second=-1, traffic_source="too early"),
        event(session=2, traffic_source="just in time"),
        event(session=3, day=30, traffic_source="itself"),
        event(session=3, day=30, second=600, usd=9.0),
        event(session=4, day=30, second=1, traffic_source="after its start"),
    ) == {("just in time", None, 0.5, 4.5), ("itself", None, 0.5, 4.5)}


def test_tied_buyers_get_equal_rfm_scores(rows_of):
    assert rows_of(
        rfm_scores,
        event("a", day=0, usd=10.0, transaction_id="1"),
        event("b", day=5, usd=10.0, transaction_id="2"),
        event("c", day=5, usd=30.0, transaction_id="3"),
        *[event("d", day=9, usd=25.0, transaction_id=order_id) for order_id in "45"],
        event("d", day=10, usd=-45.0),
    ) == {
        ("a", 10, 1, 10.0, 1, 1, 2),
        ("b", 5, 1, 10.0, 2, 1, 2),
        ("c", 5, 1, 30.0, 2, 1, 4),
        ("d", 1, 2, 5.0, 4, 4, 1),
    }


def test_cart_is_abandoned_only_after_more_than_24_hours(rows_of):
    def cart_event(visitor, second):
        return event(visitor, name="add_to_cart", second=second, event_value_in_usd=2.5)

    assert rows_of(
        abandoned_carts,
        *[cart_event("in time", 0), event("in time", None, day=1, usd=1.0)],
        *[
            cart_event("late", -5),
            cart_event("late", 0),
            event("late", 2, day=1, second=1, usd=1.0),
        ],
        *[cart_event("a day ago", 1), cart_event("recent", 2)],
    ) == {
        ("late", 1, timestamp_at(0), timestamp_at(1, day=1), 2, 5.0, False),
        ("a day ago", 1, timestamp_at(1), None, 1, 2.5, False),
        ("recent", 1, timestamp_at(2), None, 1, 2.5, True),
    }


def test_gap_of_exactly_1800_seconds_continues_session(rows_of):
    assert rows_of(
        gap_sessions,
        event(session=1, second=-900),
        event(session=2, second=900, usd=3.0),
        event(session=None, name="scroll", second=2701),
    ) == {
        ("v", timestamp_at(-900), timestamp_at(900), 2, 2, 2, 0, 3.0),
        ("v", timestamp_at(2701), timestamp_at(2701), 1, 0, 0, 1, 0.0),
    }


def test_cohort_retention_includes_inactive_weeks(rows_of):
    assert rows_of(
        cohort_retention,
        *[
            event("monday", usd=2.0),
            event("sunday", day=6),
            event("sunday", day=14, usd=6.0),
        ],
        event("next monday", day=7),
    ) == {
        (date_for_day(0), 0, 2, 2, 1.0, 2.0, 1.0),
        (date_for_day(0), 1, 2, 0, 0.0, 0.0, 1.0),
        (date_for_day(0), 2, 2, 1, 0.5, 6.0, 4.0),
        (date_for_day(7), 0, 1, 1, 1.0, 0.0, 0.0),
        (date_for_day(7), 1, 1, 0, 0.0, 0.0, 0.0),
    }


def test_visitor_leaves_rolling_windows_after_7_and_28_days(rows_of):
    rows = rows_of(
        rolling_active_visitors, event(is_active_user=True), event("unknown", day=28)
    )
    assert len(rows) == 29
    assert rows > {
        (date_for_day(0), 1, 1, 1, 1.0),
        (date_for_day(6), 0, 1, 1, 0.0),
        (date_for_day(7), 0, 0, 1, 0.0),
        (date_for_day(27), 0, 0, 1, 0.0),
        (date_for_day(28), 0, 0, 0, None),
    }


def test_sessions_sharing_an_endpoint_are_concurrent(rows_of):
    spans = {
        1: (0, 3600),
        2: (3600, 3700),
        3: (3701, 3800),
        4: (3800, 3800),
        5: (7200, 7200),
    }
    events = [
        event(session=n, second=second) for n, span in spans.items() for second in span
    ]
    assert rows_of(concurrent_sessions, *events) == {
        (timestamp_at(0), 1, 1, timestamp_at(0)),
        (timestamp_at(3600), 3, 2, timestamp_at(3600)),
        (timestamp_at(7200), 1, 1, timestamp_at(7200)),
    }


def test_exactly_double_or_half_baseline_traffic_is_not_anomalous(rows_of):
    latest_counts = {"high": 9, "twice": 8, "half": 2, "low": 1}
    events = [
        event(day=7 * week, traffic_medium=medium)
        for medium, latest_count in latest_counts.items()
        for week, count in enumerate([3, 0, 5, 20, latest_count])
        for _ in range(count)
    ]
    assert rows_of(traffic_anomalies, *events) == {
        ("high", date_for_day(28), 9, 4.0, "high"),
        ("twice", date_for_day(28), 8, 4.0, "usual"),
        ("half", date_for_day(28), 2, 4.0, "usual"),
        ("low", date_for_day(28), 1, 4.0, "low"),
    }


def test_ledger_totals_are_exact_with_duplicates_and_refunds(rows_of):
    amounts = [
        ("a", 5, 0.1),
        ("a", 5, 0.1),
        ("b", 9, 0.2),
        ("c", 1, -0.05),
        ("c", 1, -0.05),
    ]
    assert rows_of(
        transaction_ledger,
        *[
            event(visitor, second=second, usd=usd, transaction_id="")
            for visitor, second, usd in amounts
        ],
        event(usd=-1.0, transaction_id="only refunded"),
        event(usd=1.0),
    ) == {("", 3, 2, timestamp_at(5), 0.2, 0.4, 0.2, 0.1)}


def test_page_sequences_skip_reloads_and_count_once_per_session(rows_of):
    def page_views(session, pages):
        return [
            event(session=session, second=n, page_location=url)
            for n, url in enumerate(pages)
        ]

    assert rows_of(
        top_page_sequences,
        *page_views(1, ["b", "b?reload", "a", "b", "a", "b#top"]),
        *page_views(2, ["b", "a", "b"]),
        event(session=2, name="purchase", usd=1.0, event_timestamp=None),
    ) == {(1, "b", "a", "b", 2, 1), (2, "a", "b", "a", 1, 0)}


def test_refund_clears_high_value_flag_but_not_conversion_flag(rows_of):
    assert rows_of(
        visitor_history,
        *[event(day=0), event(day=1), event(day=2, usd=5.0)],
        event(session=2, day=4, usd=-5.0),
    ) == {
        ("v", date_for_day(0), date_for_day(2), "New", 0, 0),
        ("v", date_for_day(2), date_for_day(4), "New", 1, 1),
        ("v", date_for_day(4), None, "Returning", 1, 0),
    }


def test_return_curve_right_censors_recent_visitors(rows_of):
    days_by_visitor = {"soon": [0, 1, 2], "later": [0, 3], "never": [0], "recent": [2]}
    visits = [
        event(visitor, day=day)
        for visitor, days in days_by_visitor.items()
        for day in days
    ]
    # One of four returns after one day, and one of the two still at risk after three: 1 - 3/4 * 1/2.
    assert rows_of(return_curve, *visits) == {
        (None, 1, 4, 1, 0.25),
        (None, 3, 2, 1, 0.625),
    }

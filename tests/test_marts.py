"""Hand-written edge cases for error-prone mart definitions. Each visitor is one test case."""

from decimal import Decimal

import pytest

from footfall.marts.daily import fact_daily_events, fact_page_performance
from footfall.marts.profile import dim_visitor_profile
from footfall.marts.sessions import dim_sessions
from footfall.marts.users import dim_users
from footfall.sources import dataset
from tests.builders import (
    timestamp_at,
    collect_multiset,
    collect_by_key,
    event,
    make_df,
)

EVENTS = [
    event("single", day=3, engagement_time_msec=500),
    event("buyer", page_title="Shop"),
    event(
        "buyer", name="purchase", usd=50.0, transaction_id="t", page_title="Checkout"
    ),
    event("regular", ga_session_number=1, page_title="Blog", traffic_source="social"),
    event(
        "regular",
        name="scroll",
        second=5,
        ga_session_number=1,
        engagement_time_msec=6500,
    ),
    event(
        "regular",
        2,
        day=7,
        ga_session_number=2,
        page_title="About",
        traffic_source="mail",
    ),
    *[
        event("varied", device_category=device)
        for device in ("desktop", "desktop", "tablet")
    ],
    *[event("mostly null", device_browser=browser) for browser in (None, None, "A")],
    *[event("tied", device_browser=browser) for browser in ("B", "A", None)],
    event("two sources", second=1, traffic_source="z"),
    event("two sources", second=2, traffic_source="a", traffic_campaign="spring"),
    event("two sources", event_timestamp=None, traffic_source="untimed"),
    event("two sources", event_date=None, second=-9, traffic_source="undated"),
    event("stray view"),
    event("stray view", None),
    event("no session", None),
    event("refunded"),
    *[event("refunded", name="order", usd=usd) for usd in (10.0, -10.0)],
    *[event("sent twice", name="purchase", usd=10.0, transaction_id="t")] * 2,
    *[event("cancels out", name="order", usd=usd) for usd in (0.1, 0.2, -0.3)],
    event("eight sessions", 0),
    *[event("eight sessions", session_id, "scroll") for session_id in range(1, 8)],
    event("reload", page_location="/a", page_title="About"),
    event("reload", day=1, page_location="/a", page_title="Shop"),
    event(None, device_os="A"),
]

EXPECTED_PROFILES = {
    "single": {
        "visitor_type": "New",
        "days_since_first_visit": 0,
        "days_since_last_visit": 4,
        "has_converted": 0,
        "is_high_value": 0,
        "total_revenue_usd": 0,
        "bounce_sessions": 1,
        "bounce_rate": 1,
    },
    "buyer": {
        "has_converted": 1,
        "is_high_value": 1,
        "bounce_sessions": 0,
        "total_engagement_sec": 0,
        "most_visited_page_title": "Shop",
    },
    "regular": {
        "visitor_type": "Returning",
        "days_since_first_visit": 7,
        "active_days": 2,
        "acquisition_source": "social",
        "most_visited_page_title": "About",
        "avg_session_number": Decimal("1.33"),
        "avg_engagement_sec_per_session": Decimal("3.25"),
    },
    "varied": {"preferred_device": "desktop"},
    "mostly null": {"browser": None},
    "tied": {"browser": "A"},
    "two sources": {"acquisition_source": "z", "acquisition_campaign": None},
    "stray view": {"total_sessions": 1, "bounce_rate": 2},
    "no session": {
        "visitor_type": "Returning",
        "bounce_sessions": 1,
        "bounce_rate": None,
    },
    "refunded": {"has_converted": 1, "is_high_value": 0, "bounce_sessions": 1},
    "sent twice": {"total_revenue_usd": 20, "total_transactions": 1},
    "cancels out": {"is_high_value": 0, "most_visited_page_title": None},
    "eight sessions": {"avg_pages_per_session": Decimal("0.13")},
    "reload": {"unique_pages_visited": 1, "bounce_sessions": 0},
    None: {"bounce_sessions": 1, "operating_system": "A"},
}


@pytest.fixture(scope="module")
def profiles(spark):
    return collect_by_key(dim_visitor_profile(make_df(spark, EVENTS)), "user_pseudo_id")


@pytest.mark.parametrize("visitor", EXPECTED_PROFILES)
def test_profile_matches_expected_values(profiles, visitor):
    assert {
        column: profiles[visitor][column] for column in EXPECTED_PROFILES[visitor]
    } == EXPECTED_PROFILES[visitor]


def test_dim_users_uses_max_values_and_date_span(spark):
    users = collect_by_key(dim_users(make_df(spark, EVENTS)), "user_pseudo_id")
    assert users.keys() == EXPECTED_PROFILES.keys()
    assert users["varied"]["preferred_device"] == "tablet"
    assert users["two sources"]["acquisition_campaign"] == "spring"
    assert users["regular"]["days_active"] == 7


def test_sessions_span_midnight_and_sum_revenue_exactly(spark):
    sessions = collect_by_key(
        dim_sessions(make_df(spark, EVENTS)).where("session_id = 1"), "user_pseudo_id"
    )
    reload_session = sessions["reload"]
    assert (reload_session["session_date"], reload_session["total_events"]) == (
        timestamp_at().date(),
        2,
    )
    assert (reload_session["pages_viewed"], reload_session["landing_page"]) == (
        1,
        "Shop",
    )
    assert sessions["cancels out"]["session_revenue_usd"] == 0
    assert [sessions[v]["converted"] for v in ("buyer", "refunded", "cancels out")] == [
        1,
        0,
        0,
    ]


def test_daily_events_count_shared_session_id_once(spark):
    (row,) = fact_daily_events(
        make_df(spark, [event("a"), event("b"), event(None, None)])
    ).collect()
    assert (row.total_events, row.unique_users, row.unique_sessions) == (3, 2, 1)


def test_page_engagement_counts_only_page_views_and_treats_null_as_zero(spark):
    page_views = [event(engagement_time_msec=msec) for msec in (1, 4, None)]
    other_events = [
        event(name=name, engagement_time_msec=99) for name in ("scroll", "Page_View")
    ]
    (row,) = fact_page_performance(make_df(spark, page_views + other_events)).collect()
    assert (row.pageviews, row.avg_engagement_sec) == (3, pytest.approx(0.005 / 3))


@pytest.mark.parametrize("build", [dim_users, dim_sessions, dim_visitor_profile])
def test_output_is_independent_of_row_order_and_partitioning(spark, odd_dir, build):
    events_df = dataset.events(spark, odd_dir)
    shuffled_df = events_df.repartition(7).sortWithinPartitions(
        "page_title", ascending=False
    )
    assert collect_multiset(build(shuffled_df)) == collect_multiset(build(events_df))

"""Property-based tests for the visitor profile. All generated events have a date and a session."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from footfall.functions.measures import ACQUISITION_COLUMNS
from footfall.marts.profile import dim_visitor_profile
from footfall.quality.profiles import profile_invariants
from tests.builders import timestamp_at, collect_by_key, event, make_df

EVENT_STRATEGY = st.builds(
    event,
    visitor=st.sampled_from("abcdefghijkl"),
    session=st.integers(1, 4),
    name=st.sampled_from(["page_view", "scroll", "purchase"]),
    day=st.integers(0, 700),
    usd=st.none() | st.integers(1, 1_000_000).map(lambda cents: cents / 100),
    engagement_time_msec=st.none() | st.integers(0, 300_000),
    **dict.fromkeys(
        ACQUISITION_COLUMNS.values(), st.sampled_from([None, "x", "y", "z"])
    ),
)


def round_ratio(numerator, denominator, precision):
    return (Decimal(numerator) / denominator).quantize(
        Decimal(precision), ROUND_HALF_UP
    )


# Each example runs a Spark job, so use a few examples with many visitors each.
@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(EVENT_STRATEGY, min_size=30, max_size=60))
def test_profile_properties(spark, generated_events):
    events = [
        {**row, "event_timestamp": timestamp_at(second)}
        for second, row in enumerate(generated_events)
    ]
    profiles = collect_by_key(
        dim_visitor_profile(make_df(spark, events)), "user_pseudo_id"
    )

    assert profiles.keys() == {row["user_pseudo_id"] for row in events}
    for visitor, profile in profiles.items():
        visitor_events = [row for row in events if row["user_pseudo_id"] == visitor]
        sessions = profile["total_sessions"]
        bounces = profile["bounce_sessions"]
        assert sessions == len({row["session_id"] for row in visitor_events})
        assert profile["visitor_type"] == ("New" if sessions == 1 else "Returning")

        has_revenue = profile["total_revenue_usd"] > 0
        assert profile["is_high_value"] == profile["has_converted"] == has_revenue

        assert profile["first_seen_date"] <= profile["last_seen_date"]
        assert 1 <= profile["active_days"] <= profile["days_since_first_visit"] + 1
        assert profile["days_since_last_visit"] >= 0

        assert bounces <= sessions
        assert profile["bounce_rate"] == round_ratio(bounces, sessions, "0.0001")
        page_views = profile["total_pageviews"]
        assert profile["avg_pages_per_session"] == round_ratio(
            page_views, sessions, "0.01"
        )

        first_event = min(
            visitor_events, key=lambda row: (row["event_date"], row["event_timestamp"])
        )
        assert all(
            profile[profile_col] == first_event[event_col]
            for profile_col, event_col in ACQUISITION_COLUMNS.items()
        )


def test_profile_invariants_report_violations(spark):
    events_df = make_df(spark, [event("a", traffic_source="x"), event("b")])
    valid_df = dim_visitor_profile(events_df)
    invalid_values = {"acquisition_source": lit("other"), "is_high_value": lit(1)}
    corrupted_df = valid_df.unionByName(
        valid_df.where("user_pseudo_id = 'a'").withColumns(invalid_values)
    )
    assert set(profile_invariants(corrupted_df, events_df).collect()) == {
        ("one_row_per_visitor", 3, 2),
        ("visitor_type", 3, 0),
        ("value_flags", 3, 1),
        ("journey_dates", 3, 0),
        ("session_ratios", 3, 0),
        ("first_touch", 3, 1),
    }

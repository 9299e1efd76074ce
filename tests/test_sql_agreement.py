"""Test that every query expressible in SQL returns the same result as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from footfall.registry import all_queries
from footfall.sqltext import read_sql
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
PACKAGES = {name: query.__module__.split(".")[1] for name, query in QUERIES.items()}
QUERIES_WITH_SQL = [
    name
    for name, package in PACKAGES.items()
    if (resources.files(f"footfall.{package}") / "sql" / f"{name}.sql").is_file()
]

# Jobs that write, stream or branch on their data are the most likely to fail on empty input.
EMPTY_INPUT_SENSITIVE_QUERIES = [
    "flatten_events",
    "register_curated",
    "merge_arrivals",
    "refresh_touched_dates",
    "update_marts",
    "arrival_triggers",
    "stream_active_visitors",
    "stream_checkout_completion",
    "profile_invariants",
    "rfm_scores",
    "rolling_active_visitors",
]

# Jobs whose query plans change when their lookup tables are too large to broadcast.
SIZE_DEPENDENT_QUERIES = [
    "merge_arrivals",
    "upsert_sessions",
    "profile_changes_on_arrival",
    "robot_visitors",
    "last_touch_attribution",
    "linear_attribution",
    "time_to_first_purchase",
    "purchase_funnel",
    "top_page_sequences",
    "pages_viewed_together",
    "stream_active_visitors",
    "stream_checkout_completion",
    "stream_unique_purchases",
    "update_marts",
]

# Jobs that return one row per column, even on empty input.
SCHEMA_QUERIES = {"create_marts", "catalog_raw_exports"}

CASES = [
    *[("odd_dir", name) for name in QUERIES_WITH_SQL],
    *[
        ("sample_dir", name)
        for name in QUERIES_WITH_SQL
        if PACKAGES[name] in ("marts", "quality", "reports")
    ],
    *[("empty_dir", name) for name in EMPTY_INPUT_SENSITIVE_QUERIES],
]


def check(spark, name, data_dir):
    reference_sql = read_sql(f"{PACKAGES[name]}/{name}")
    assert_matches_sql(QUERIES[name](spark, data_dir), reference_sql, data_dir)


@pytest.fixture(scope="module")
def checks(spark, request):
    """Run the selected cases concurrently, since a serial run would leave most cores idle."""
    tests = [test for test in request.session.items if "checks" in test.fixturenames]
    cases = [
        (test.callspec.params["data"], test.callspec.params["name"]) for test in tests
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (data, name): pool.submit(check, spark, name, request.getfixturevalue(data))
            for data, name in cases
        }


@pytest.mark.parametrize("data, name", CASES)
def test_query_matches_sql(checks, data, name):
    checks[data, name].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_sql_without_broadcasts(spark, odd_dir, no_broadcasts, name):
    check(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL) - SCHEMA_QUERIES)
)
def test_queries_without_sql_return_no_rows_on_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []

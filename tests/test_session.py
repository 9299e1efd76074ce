from footfall.registry import all_queries, all_reports
from footfall.session import QUERY_SETTINGS


def test_explicit_settings_override_recommended_defaults(spark):
    active_settings = {name: spark.conf.get(name) for name in QUERY_SETTINGS}
    assert active_settings == {
        **QUERY_SETTINGS,
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }


def test_reports_are_jobs_that_need_only_curated_events():
    reports = all_reports().keys()
    assert (
        {"dim_users", "click_depth", "visitor_clusters"}
        <= reports
        < all_queries().keys()
    )
    assert not reports & {"refresh_marts", "upsert_sessions", "site_search_terms"}

"""Tests for creating, refreshing, updating and dropping marts, including failure recovery."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from footfall.marts.admission import (
    REJECTED_PROFILES,
    RejectedProfilesError,
    load_profiles,
)
from footfall.marts.profile import DIM_VISITOR_PROFILE, dim_visitor_profile
from footfall.marts.sessions import DIM_SESSIONS, dim_sessions
from footfall.marts.users import DIM_USERS, dim_users
from footfall.plans.changes import profile_changes
from footfall.plans.incremental import (
    DAILY_BUILDERS,
    refresh_touched_dates,
    update_marts,
    upsert_sessions,
)
from footfall.plans.rebuild import rebuild_all
from footfall.plans.refresh import (
    BUILDERS,
    MARTS,
    create_marts,
    describe_marts,
    drop_marts,
    query_create_marts,
    refresh_from_curated,
    refresh_marts,
)
from footfall.sources import scratch
from tests.builders import (
    timestamp_at,
    collect_multiset,
    collect_by_key,
    read_data_files,
    event,
    make_df,
    raw_event,
    write_parquet_file,
)
from tests.runs import Stopped, assert_marts_match_rebuild, make_failing_reporter

HISTORICAL_EVENTS = [
    event("a", page_location="/x"),
    event("b", day=1),
    event(None, None, day=2),
]
INCOMING_EVENTS = [
    event("a", page_location="/x"),
    event("c", day=5, usd=3.0),
    event(None, None, event_date=None),
]


def test_create_describe_and_drop_marts(spark, curated, store):
    curated.replace(make_df(spark, HISTORICAL_EVENTS))
    curated.register()
    files_before = read_data_files(curated.folder)

    create_marts(spark.table(curated.view), store)
    column_stats = describe_marts(store).collect()
    assert len(column_stats) == 93
    assert set(column_stats) >= {
        ("dim_users", "user_pseudo_id", 1, "string", 3, 2),
        ("fact_page_performance", "page_location", 3, "string", 3, 1),
        ("dim_visitor_profile", "total_revenue_usd", 12, "decimal(12,2)", 0, 0),
    }
    for mart in MARTS:
        assert spark.table(store.table(mart)).schema == StructType.fromDDL(mart.schema)
    with pytest.raises(ValueError, match="already holds marts"):
        create_marts(curated.read(), store)

    drop_marts(curated, store)
    drop_marts(curated, store)
    assert not spark.catalog.databaseExists(store.namespace)
    assert not spark.catalog.databaseExists(curated.namespace)
    assert read_data_files(curated.folder) == files_before


def test_marts_keep_schema_on_empty_input(spark, empty_dir):
    column_stats_df = query_create_marts(spark, empty_dir)
    assert collect_multiset(column_stats_df.select("row_count", "filled")) == {
        (0, 0): 93
    }


def test_rejects_entire_profile_only_if_its_own_values_are_invalid(spark, store):
    events = [
        event("\U0001f600" * 64, page_title="t" * 512),
        *[
            event("rarely long", page_title=title)
            for title in ("short", "short", "t" * 513)
        ],
        event("too long", page_title="t" * 512 + " ", device_browser="b" * 129),
        event(None),
    ]
    load_profiles(store, dim_visitor_profile(make_df(spark, events)))

    accepted = collect_by_key(store.read(DIM_VISITOR_PROFILE), "user_pseudo_id")
    rejected = collect_by_key(store.read(REJECTED_PROFILES), "user_pseudo_id")
    assert accepted.keys() == {"\U0001f600" * 64, "rarely long"}
    assert rejected[None]["broken_columns"] == "user_pseudo_id"
    assert rejected["too long"]["broken_columns"] == "browser,most_visited_page_title"
    assert rejected["too long"]["browser"] == "b" * 129


@pytest.mark.parametrize("by_date", [False, True])
@pytest.mark.parametrize("visitors", [["a", None], ["a"], [None], []])
def test_profiles_are_written_without_scratch_directory(
    spark, store, monkeypatch, visitors, by_date
):
    store = replace(store, by_date=by_date)
    monkeypatch.delattr(scratch, "working_folder")
    load_profiles(
        store,
        dim_visitor_profile(make_df(spark, [event(visitor) for visitor in visitors])),
    )

    assert store.read(DIM_VISITOR_PROFILE).count() == visitors.count("a")
    assert store.read(REJECTED_PROFILES).count() == visitors.count(None)
    expected_prefix = f"{DIM_VISITOR_PROFILE.date_column}=" if by_date else "part-"
    assert all(
        name.startswith(expected_prefix)
        for name in store.current(DIM_VISITOR_PROFILE).folder.names()
    )


def test_failed_refresh_leaves_marts_unchanged_and_can_be_retried(spark, store):
    old_events_df = make_df(spark, [event("gone")])
    new_events_df = make_df(spark, HISTORICAL_EVENTS)
    refresh_marts(old_events_df, store, strict=True)

    reports = []
    with pytest.raises(RejectedProfilesError, match="user_pseudo_id"):
        refresh_marts(new_events_df, store, strict=True, report=reports.append)
    status_by_stage = {report.stage: report.status for report in reports}
    assert status_by_stage.pop("build dim_visitor_profile") == "failed"
    assert status_by_stage.keys() == {f"build {mart.name}" for mart in BUILDERS}
    assert set(status_by_stage.values()) <= {"succeeded", "cancelled"}
    with pytest.raises(PySparkException, match="too large for its declared type"):
        refresh_marts(make_df(spark, [event(usd=1e10)]), store)
    with pytest.raises(Stopped):
        refresh_marts(
            new_events_df,
            store,
            report=make_failing_reporter("build fact_daily_events"),
        )
    assert_marts_match_rebuild(store, old_events_df)

    refresh_marts(new_events_df, store)
    assert_marts_match_rebuild(store, new_events_df)


def test_second_catalog_reads_only_published_version(spark, store):
    first_df, second_df, unpublished_df = (
        dim_users(make_df(spark, [event(v)])) for v in "123"
    )
    store.replace(DIM_USERS, first_df)
    superseded_path = store.current(DIM_USERS).folder.path
    store.replace(DIM_USERS, second_df)
    store.stage(DIM_USERS, unpublished_df)

    other_store = replace(store, namespace=scratch.create_scratch_namespace(spark))
    other_store.attach(MARTS)
    assert collect_multiset(other_store.read(DIM_USERS)) == collect_multiset(second_df)
    assert other_store.superseded(DIM_USERS) == [superseded_path]


def test_second_catalog_sees_overwritten_partitions_after_reattach(spark, store):
    store = replace(store, by_date=True)
    other_store = replace(store, namespace=scratch.create_scratch_namespace(spark))
    store.replace(DIM_SESSIONS, dim_sessions(make_df(spark, [event(day=0)])))
    other_store.attach([DIM_SESSIONS])

    updated_df = dim_sessions(
        make_df(spark, [event(day=1), event("undated", event_date=None)])
    )
    store.replace_dates(
        DIM_SESSIONS,
        [timestamp_at().date(), timestamp_at(day=1).date(), None],
        updated_df,
    )
    other_store.attach([DIM_SESSIONS])
    assert (
        collect_multiset(store.read(DIM_SESSIONS))
        == collect_multiset(other_store.read(DIM_SESSIONS))
        == collect_multiset(updated_df)
    )


def test_interrupted_rebuild_skips_later_stages_and_can_restart(
    spark, curated, store, tmp_path
):
    write_parquet_file(
        tmp_path / "a.parquet", [raw_event("a", usd=2.0), raw_event(None)]
    )
    write_parquet_file(tmp_path / "deep/b.parquet", [raw_event("a", usd=2.0)])

    with pytest.raises(Stopped):
        rebuild_all(
            str(tmp_path),
            curated,
            store,
            report=make_failing_reporter("register curated table"),
        )
    assert not any(store.current(mart) for mart in MARTS)

    reports = []
    totals = rebuild_all(str(tmp_path), curated, store, report=reports.append).collect()
    statuses = [report.status for report in reports]
    assert statuses[:4] + statuses[-2:] == ["started", "succeeded"] * 3
    assert sorted(statuses[4:-2]) == ["started"] * 5 + ["succeeded"] * 5
    assert set(totals) == {
        ("curated", 3, 0, 3, 4.0),
        ("dim_users", 2, 0, None, 4.0),
        ("dim_sessions", 2, 0, 3, 4.0),
        ("fact_daily_events", 1, 0, 3, 4.0),
        ("fact_page_performance", 1, 0, 3, None),
        ("dim_visitor_profile", 1, 1, 2, 4.0),
    }
    assert spark.table(curated.view).count() == 3


def test_upsert_sessions_is_idempotent(spark, store):
    events_df = make_df(spark, HISTORICAL_EVENTS + INCOMING_EVENTS)
    incoming_df = make_df(spark, INCOMING_EVENTS)
    store.replace(DIM_SESSIONS, dim_sessions(make_df(spark, HISTORICAL_EVENTS)))
    for _ in range(2):
        changes_df = upsert_sessions(store, events_df, incoming_df).select(
            "user_pseudo_id", "change_type"
        )
        expected = {"a": "updated", "b": "kept", "c": "inserted", None: "updated"}
        assert dict(changes_df.collect()) == expected
        assert collect_multiset(store.read(DIM_SESSIONS)) == collect_multiset(
            dim_sessions(events_df)
        )


def test_refresh_does_not_rewrite_unaffected_partitions(spark, store):
    store = replace(store, by_date=True)
    events_df = make_df(spark, HISTORICAL_EVENTS + INCOMING_EVENTS)
    for mart, build in DAILY_BUILDERS.items():
        store.replace(mart, build(make_df(spark, HISTORICAL_EVENTS)))
    unaffected_files = {
        path: data
        for path, data in read_data_files(store.location).items()
        if "2025-01-06" not in path
    }

    for _ in range(2):
        refresh_touched_dates(store, events_df, make_df(spark, INCOMING_EVENTS))
        for mart, build in DAILY_BUILDERS.items():
            assert collect_multiset(store.read(mart)) == collect_multiset(
                build(events_df)
            )
    assert len(unaffected_files) == 4
    assert unaffected_files.items() <= read_data_files(store.location).items()


def test_update_moves_profiles_between_accepted_and_rejected(spark, curated, store):
    long_title = "t" * 513
    history = [
        event("mends", page_title=long_title),
        event("breaks"),
        event("stays", page_title=long_title),
    ]
    incoming = [
        *[event("mends", day=4)] * 2,
        *[event("breaks", page_title=long_title)] * 2,
    ]
    curated.replace(make_df(spark, history))
    refresh_from_curated(curated, store)

    reports = []
    events_df = make_df(spark, history + incoming)
    curated.append(make_df(spark, incoming))
    update_marts(curated, store, report=reports.append)
    assert not any(report.stage.startswith("build") for report in reports)
    assert_marts_match_rebuild(store, events_df)


def test_update_applies_all_pending_changes(spark, curated, store):
    curated.replace(make_df(spark, HISTORICAL_EVENTS))
    update_marts(curated, store)
    missed_event = event("missed", day=9)
    corrected_event = event("b", day=1, usd=99.0)
    curated.append(make_df(spark, [missed_event]))
    curated.replace_dates(
        make_df(spark, [corrected_event]),
        [timestamp_at(day=1).date()],
        make_df(spark, [corrected_event]),
    )
    curated.append(make_df(spark, INCOMING_EVENTS))
    update_marts(curated, store)
    assert_marts_match_rebuild(
        store,
        make_df(
            spark,
            [
                HISTORICAL_EVENTS[0],
                corrected_event,
                HISTORICAL_EVENTS[2],
                missed_event,
                *INCOMING_EVENTS,
            ],
        ),
    )


def test_update_does_not_read_or_write_partitions_of_unaffected_visitors(
    spark, curated, store
):
    history = [event("long ago"), event("back", day=5), event("today", day=9)]
    curated.replace(make_df(spark, history))
    update_marts(curated, store)
    unaffected_files = {
        path: data
        for path, data in read_data_files(store.location).items()
        if "2025-01-06" in path
    }
    corrupt_first_partition(curated)

    curated.append(make_df(spark, [event("back", 2, day=9)]))
    update_marts(curated, store)
    assert len(unaffected_files) == len(MARTS)
    assert unaffected_files.items() <= read_data_files(store.location).items()
    assert_marts_match_rebuild(
        store, make_df(spark, [*history, event("back", 2, day=9)])
    )


def test_update_does_not_rewrite_earlier_sessions_of_daily_visitor(
    spark, curated, store
):
    history = [
        event(visitor, day, day=day) for visitor in ("daily", None) for day in range(3)
    ]
    incoming = [event("daily", 7, day=2), event(None, 7, day=2)]
    curated.replace(make_df(spark, history))
    update_marts(curated, store)
    sessions_path = store.current(DIM_SESSIONS).folder.path
    files_before = read_data_files(sessions_path)

    curated.append(make_df(spark, incoming))
    update_marts(curated, store)
    assert (
        len(files_before),
        len(files_before.items() & read_data_files(sessions_path).items()),
    ) == (3, 2)
    assert_marts_match_rebuild(store, make_df(spark, history + incoming))


def test_upsert_moves_session_without_touching_earlier_partitions(
    spark, curated, store
):
    history = [event("long ago"), event("moves", day=5)]
    late_events = [event("moves", day=4)]
    store = replace(store, by_date=True)
    store.replace(DIM_SESSIONS, dim_sessions(make_df(spark, history)))
    files_before = read_data_files(store.location)
    curated.replace(make_df(spark, history + late_events))
    corrupt_first_partition(curated)

    upsert_sessions(store, curated.read(), make_df(spark, late_events))
    assert collect_multiset(store.read(DIM_SESSIONS)) == collect_multiset(
        dim_sessions(make_df(spark, history + late_events))
    )
    files_after = read_data_files(store.location)
    assert (len(files_after), len(files_before.items() & files_after.items())) == (2, 1)


def corrupt_first_partition(curated):
    """Deliberately corrupt the first date partition's file so that any job reading it fails."""
    (parquet_file,) = Path(curated.folder.removeprefix("file:")).glob(
        "event_date=2025-01-06/*.parquet"
    )
    parquet_file.write_bytes(b"not Parquet")


def test_mart_retains_at_most_two_versions(spark, store):
    for visitor in "1234":
        stored_df = store.replace(
            DIM_USERS, dim_users(make_df(spark, [event(visitor)]))
        )
    assert stored_df.first().user_pseudo_id == "4"
    assert len(store.superseded(DIM_USERS)) == 1


def test_profile_changes_avoid_visitor_id_collisions(spark):
    existing_ids = [None, "old", "a:b:"]
    new_ids = ["", ":", "old:a:b:", "new"]
    history_df = make_df(
        spark, [event(visitor) for visitor in [*existing_ids, "untouched"]]
    )
    incoming_df = make_df(spark, [event(visitor) for visitor in existing_ids + new_ids])
    changes_df = profile_changes(history_df, incoming_df).select(
        "user_pseudo_id", "change_type"
    )
    expected = {
        **dict.fromkeys(existing_ids, "changed"),
        **dict.fromkeys(new_ids, "added"),
    }
    assert collect_multiset(changes_df) == dict.fromkeys(expected.items(), 1)

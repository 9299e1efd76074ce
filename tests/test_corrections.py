"""Loads, corrections, deletions and compaction share one journal and recover from crashes."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from footfall.marts.users import DIM_USERS
from footfall.plans.compaction import compact_curated
from footfall.plans.consent import forget_visitors, find_withdrawals
from footfall.plans.curate import flatten_exports
from footfall.plans.incremental import update_marts
from footfall.plans.loads import reload_dates
from footfall.plans.rebuild import rebuild_all
from footfall.quality.audit import audit_curated
from footfall.schemas import CONSENT_SCHEMA, NOTICE_SCHEMA
from footfall.sources import journal, partitions
from footfall.sources.raw import discover_raw, read_raw, stream_files
from footfall.streaming.ingest import (
    ingest_new_files,
    load_on_notice,
    refresh_on_arrival,
    sync_replaced_exports,
)
from tests.builders import (
    timestamp_at,
    collect_multiset,
    read_data_files,
    event,
    make_df,
    raw_event,
    write_parquet_file,
)
from tests.runs import (
    Stopped,
    assert_marts_match_rebuild,
    crash_after,
    make_failing_reporter,
)


def visitors(df):
    return sorted(row.user_pseudo_id for row in df.select("user_pseudo_id").collect())


def local(uri):
    return Path(uri.removeprefix("file:"))


def list_date_partitions(curated):
    """Return the partition dates on disk, asserting that they match the catalog."""
    partition_dirs = sorted(
        path.name for path in local(curated.folder).glob("event_date=*")
    )
    catalog_partitions = curated.spark.sql(f"SHOW PARTITIONS {curated.table}").collect()
    assert partition_dirs == [row.partition for row in catalog_partitions]
    return [name.removeprefix("event_date=") for name in partition_dirs]


def test_loads_exports_with_hidden_or_special_character_paths(
    spark, curated, inbox, run
):
    first = ["a", "_backfill/b", ".late/c", "_backfill/_more/d", "_x=1/e"]
    second = [
        "_backfill/f",
        "new/.g/h",
        "_i",
        "x/.j",
        "50% [a,b] {é}+*/k",
        "_y {1,2}/l%20",
    ]
    write_parquet_file(
        inbox / "job/_temporary/0/unfinished.parquet", [raw_event("unfinished")]
    )
    for batch in (first, second):
        for name in batch:
            write_parquet_file(inbox / f"{name}.parquet", [raw_event(name)])
        ingest_new_files(str(inbox), curated, run)

    assert visitors(spark.table(curated.view)) == sorted(first + second)
    for read in (read_raw, discover_raw):
        assert visitors(read(spark, str(inbox))) == sorted(first + second)


def test_streaming_and_rebuild_load_files_exactly_once(
    spark, curated, inbox, run, monkeypatch
):
    monkeypatch.setattr(journal, "FULL_LIST_EVERY", 3)
    write_parquet_file(inbox / "a.parquet", [raw_event("a")])
    ingest_new_files(str(inbox), curated, run)
    write_parquet_file(inbox / "b.parquet", [raw_event("b")])
    flatten_exports(spark, str(inbox), curated.folder)
    write_parquet_file(inbox / "c.parquet", [raw_event("c")])

    for checkpoint_dir in (run.progress, f"{run.progress}-anew"):
        curated_df = ingest_new_files(
            str(inbox), curated, replace(run, progress=checkpoint_dir)
        )
        assert visitors(curated_df) == ["a", "b", "c"]


def test_marts_refresh_after_overwrite_with_same_row_count(
    spark, curated, store, inbox, run
):
    curated.replace(make_df(spark, [event("a", usd=10.0)]))
    update_marts(curated, store)
    curated.replace(make_df(spark, [event("a", usd=99.0)]))
    write_parquet_file(inbox / "b.parquet", [raw_event("b")])
    refresh_on_arrival(str(inbox), curated, store, run)
    revenue_df = store.read(DIM_USERS).select("user_pseudo_id", "total_revenue_usd")
    assert dict(revenue_df.collect()) == {"a": 99.0, "b": 0.0}


def test_unreadable_exports_leave_table_unchanged(spark, curated, inbox):
    curated.replace(make_df(spark, [event("old")]))
    files_before = read_data_files(curated.folder)
    # This export is deliberately corrupt.
    (inbox / "broken.parquet").write_bytes(b"not Parquet")

    for root in (inbox, inbox / "no such folder"):
        with pytest.raises(Py4JJavaError):
            flatten_exports(spark, str(root), curated.folder)
        with pytest.raises(Py4JJavaError):
            reload_dates(str(root), curated, [timestamp_at().date()])
    assert read_data_files(curated.folder) == files_before
    curated.append(make_df(spark, [event("new")]))
    assert visitors(curated.read()) == ["new", "old"]


def test_interrupted_rebuild_must_be_rerun(spark, curated, monkeypatch):
    curated.replace(make_df(spark, [event("old")]))
    new_df = make_df(spark, [event("new", day=1)])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        crash_after(patch, partitions, "replace_some")
        curated.replace(new_df)
    with pytest.raises(RuntimeError, match="run it again"):
        curated.append(new_df)
    curated.replace(new_df)
    assert visitors(curated.read()) == ["new"]


def test_reload_drops_empty_partitions_and_does_not_duplicate_pending_file(
    spark, curated, inbox, run, monkeypatch
):
    curated.replace(make_df(spark, [event("emptied"), event("kept", day=1)]))
    write_parquet_file(
        inbox / "a.parquet", [raw_event("added", day=2), raw_event("waits", day=3)]
    )
    dates_to_reload = [timestamp_at().date(), timestamp_at(day=2).date()]
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        crash_after(patch, partitions, "replace_some")
        reload_dates(str(inbox), curated, dates_to_reload)
    reload_dates(str(inbox), curated, dates_to_reload)

    assert visitors(spark.table(curated.view)) == ["added", "kept"]
    assert list_date_partitions(curated) == ["2025-01-07", "2025-01-08"]
    assert visitors(ingest_new_files(str(inbox), curated, run)) == [
        "added",
        "kept",
        "waits",
    ]


def test_sync_applies_replaced_emptied_and_deleted_exports(
    spark, curated, store, inbox, run
):
    write_parquet_file(inbox / "replaced.parquet", [raw_event("a", usd=10.0)])
    write_parquet_file(
        inbox / "same.parquet", [raw_event("a", usd=10.0), raw_event("quiet", day=1)]
    )
    write_parquet_file(inbox / "emptied.parquet", [raw_event("a", day=2)])
    write_parquet_file(inbox / "_old/removed.parquet", [raw_event("gone", day=3)])
    store = replace(store, by_date=True)
    rebuild_all(str(inbox), curated, store)
    unaffected_files = {
        name: data
        for name, data in read_data_files(curated.folder).items()
        if "01-07" in name
    }

    write_parquet_file(inbox / "replaced.parquet", [raw_event("a", usd=99.0)])
    write_parquet_file(inbox / "emptied.parquet", [])
    (inbox / "_old/removed.parquet").unlink()
    write_parquet_file(inbox / "new.parquet", [raw_event("new", event_date="")])
    sync_replaced_exports(str(inbox), curated, store, run)

    unchanged_events = [event("a", usd=10.0), event("quiet", day=1)]
    expected_df = make_df(
        spark, [*unchanged_events, event("a", usd=99.0), event("new", event_date=None)]
    )
    assert collect_multiset(curated.read()) == collect_multiset(expected_df)
    assert list_date_partitions(curated) == [
        "2025-01-06",
        "2025-01-07",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    assert_marts_match_rebuild(store, expected_df)

    synced_files = read_data_files(curated.folder), read_data_files(store.location)
    assert unaffected_files and unaffected_files.items() <= synced_files[0].items()
    sync_replaced_exports(str(inbox), curated, store, run)
    assert (
        read_data_files(curated.folder),
        read_data_files(store.location),
    ) == synced_files


def test_loads_only_notified_files_and_reports_missing_files(
    spark, curated, store, inbox, run, tmp_path
):
    def notify_and_load(name, keys, reporter):
        envelope = {"notice_source": "object.store", "detail_type": "Object Created"}
        details = [
            {"bucket": {"name": "raw-exports"}, "object": {"key": key}} for key in keys
        ]
        notices = [{**envelope, "detail": detail} for detail in details]
        write_parquet_file(tmp_path / f"notices/{name}.parquet", notices, NOTICE_SCHEMA)
        stream = stream_files(spark, str(tmp_path / "notices"), NOTICE_SCHEMA)
        load_on_notice(stream, str(inbox), curated, store, run, report=reporter)

    for name in ("_late/a b", "unannounced", "../outside"):
        write_parquet_file(inbox / f"{name}.parquet", [raw_event(name)])
    with pytest.raises(Exception, match="Stopped"):
        notify_and_load(
            "first",
            ["_late/a b.parquet"] * 2,
            make_failing_reporter("register curated table"),
        )
    reports = []
    missing_keys = ["missing.parquet", "../outside.parquet", "_late//a b.parquet"]
    notify_and_load("second", ["_late/a b.parquet", *missing_keys], reports.append)

    assert (
        visitors(spark.table(curated.view))
        == visitors(store.read(DIM_USERS))
        == ["_late/a b"]
    )
    reported_stages = {report.stage for report in reports if report.status == "absent"}
    assert reported_stages == {f"load {key}" for key in missing_keys}


def make_consent_df(spark, *rows):
    columns = ("user_pseudo_id", "changed_at", "analytics_storage")
    return make_df(
        spark,
        [
            dict(zip(columns, (visitor, timestamp_at(second), consent)))
            for visitor, second, consent in rows
        ],
        CONSENT_SCHEMA,
    )


def test_withdrawals_use_latest_valid_consent_and_prefer_opt_out_on_ties(spark):
    consent_df = make_consent_df(
        spark,
        *[("back", 1, "No"), ("back", 2, "Yes"), ("tie", 1, "No"), ("tie", 1, "Yes")],
        *[
            ("", 1, "No"),
            ("", 2, "yes"),
            ("", 3, None),
            ("lower", 1, "no"),
            (None, 1, "No"),
        ],
    )
    assert visitors(find_withdrawals(consent_df)) == ["", "tie"]


def test_opted_out_visitor_is_deleted_and_excluded_from_reloads(
    spark, curated, store, inbox
):
    opted_out_events = [raw_event("leaves", day=day) for day in (1, 2)] + [
        raw_event("leaves", event_date="")
    ]
    write_parquet_file(
        inbox / "a.parquet",
        [raw_event("stays"), raw_event("stays", day=1), *opted_out_events],
    )
    rebuild_all(str(inbox), curated, store)
    unaffected_files = {
        name: data
        for name, data in read_data_files(curated.folder).items()
        if "01-06" in name
    }

    withdrawal_df = make_consent_df(spark, ("leaves", 1, "No"))
    with pytest.raises(Stopped):
        forget_visitors(
            withdrawal_df,
            curated,
            store,
            make_failing_reporter("select touched visitors"),
        )
    forget_visitors(withdrawal_df, curated, store)

    assert_marts_match_rebuild(
        store, make_df(spark, [event("stays"), event("stays", day=1)])
    )
    assert list_date_partitions(curated) == ["2025-01-06", "2025-01-07"]
    assert (
        unaffected_files
        and unaffected_files.items() <= read_data_files(curated.folder).items()
    )
    for folder in (curated.folder, store.location):
        for table in (
            pq.ParquetFile(file).read() for file in local(folder).rglob("*.parquet")
        ):
            is_id_table = table.num_columns <= 2
            assert is_id_table or "leaves" not in table.to_pydict().get(
                "user_pseudo_id", []
            )
    assert visitors(flatten_exports(spark, str(inbox), curated.folder)) == ["stays"] * 2


def test_compaction_minimizes_file_count_and_recovers_from_crash(
    curated, inbox, run, monkeypatch
):
    for name, row_count in zip("abc", (3, 3, 1)):
        write_parquet_file(inbox / f"{name}.parquet", [raw_event(name)] * row_count)
        ingest_new_files(str(inbox), curated, run)
    curated.append(
        make_df(curated.spark, [event(day=1)] * 4 + [event(event_date=None)] * 9)
    )
    expected_rows = collect_multiset(curated.read())
    files_before = read_data_files(curated.folder)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        crash_after(patch, journal.Journal, "begin")
        compact_curated(curated, rows_per_file=4)
    file_counts = dict(
        compact_curated(curated, 4).select("event_date", "files_after").collect()
    )
    files_after = read_data_files(curated.folder)
    assert file_counts == {
        timestamp_at().date(): 2,
        timestamp_at(day=1).date(): 1,
        None: 3,
    }
    assert len(files_before.items() & files_after.items()) == 1

    compact_curated(curated, rows_per_file=4)
    curated_df = ingest_new_files(
        str(inbox), curated, replace(run, progress=f"{run.progress}-anew")
    )
    assert (
        read_data_files(curated.folder) == files_after
        and collect_multiset(curated_df) == expected_rows
    )


def test_audit_counts_duplicate_and_changed_rows(spark):
    common = [event(None, event_date=None)] * 2
    stored = [*common, event(usd=1.0), event("changed", usd=5.0), event(day=1, usd=2.0)]
    exported = [*common, *[event(usd=1.0)] * 3, event("changed", usd=5.5), event(day=2)]
    assert set(
        audit_curated(make_df(spark, stored), make_df(spark, exported)).collect()
    ) == {
        (None, 2, 2, 0, 0, 0.0, "equal"),
        (timestamp_at().date(), 2, 4, 3, 1, 2.5, "differs"),
        (timestamp_at(day=1).date(), 1, 0, 0, 1, -2.0, "not_exported"),
        (timestamp_at(day=2).date(), 0, 1, 1, 0, 0.0, "not_loaded"),
    }

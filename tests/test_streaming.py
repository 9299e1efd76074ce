"""Arrival order, batching, restarts and crashes must not change what a stream stores."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from footfall.operators.flatten import flatten
from footfall.plans.refresh import refresh_marts
from footfall.sources import dataset, partitions
from footfall.sources.files import Location
from footfall.sources.raw import is_export, stream_files
from footfall.sqltext import read_sql
from footfall.streaming.active_visitors import keep_active_visitors
from footfall.streaming.checkouts import keep_checkouts
from footfall.streaming.daily_totals import keep_daily_totals
from footfall.streaming.ingest import (
    IngestOptions,
    ingest_new_files,
    refresh_on_arrival,
)
from footfall.streaming.orders import keep_unique_purchases
from footfall.streaming.session_outcomes import keep_session_outcomes
from footfall.streaming.tables import read_live_table
from footfall.streaming.triggers import record_triggers
from tests.builders import (
    timestamp_at,
    collect_multiset,
    read_data_files,
    event,
    make_df,
    raw_event,
    collect_records,
    write_parquet_file,
)
from tests.comparison import assert_matches_sql
from tests.runs import assert_marts_match_rebuild, crash_after, make_failing_reporter

STREAMING_JOBS = {
    "arrival_triggers": (record_triggers, "file_notices"),
    "stream_daily_events": (keep_daily_totals, "raw_events"),
    "stream_unique_purchases": (keep_unique_purchases, "raw_arrivals"),
    "stream_active_visitors": (keep_active_visitors, "curated_events"),
    "stream_session_outcomes": (keep_session_outcomes, "curated_events"),
    "stream_checkout_completion": (keep_checkouts, "curated_events"),
}


def expect_stream_stopped():
    return pytest.raises(StreamingQueryException, match="Stopped")


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_out_of_order_stream_matches_batch_result_after_crash(
    spark, odd_dir, inbox, run, tmp_path, monkeypatch, name
):
    job, table = STREAMING_JOBS[name]
    rows = pq.read_table(dataset.path(odd_dir, table))
    batch_size = rows.num_rows // 3

    def run_stream(compaction_interval=1):
        stream = stream_files(
            spark, str(inbox), dataset.SCHEMAS[table], files_per_batch=1
        )
        if "file_path" in stream.columns:
            stream = stream.where(is_export("file_path"))
        return job(
            stream,
            str(tmp_path / "table"),
            replace(run, fold_every=compaction_interval),
        )

    pq.write_table(rows[:batch_size], inbox / "1.parquet")
    run_stream()
    pq.write_table(rows[batch_size:-batch_size], inbox / "2.parquet")
    if job is not record_triggers:
        with monkeypatch.context() as patch, expect_stream_stopped():
            crash_after(patch, partitions, "replace_some")
            run_stream()
    pq.write_table(rows[-batch_size:], inbox / "3.parquet")

    # Some tables resume the interrupted compaction; the others are read with uncompacted changes.
    compaction_interval = 1 if table.startswith("raw") else 9
    assert_matches_sql(
        run_stream(compaction_interval), read_sql(f"streaming/{name}"), odd_dir
    )


@pytest.mark.parametrize("purchase_first", [False, True])
def test_checkout_completes_across_partitions(
    spark, inbox, run, tmp_path, purchase_first
):
    steps = [
        event(name="begin_checkout", second=-1),
        event(name="purchase", second=1799),
    ]
    for index, step in enumerate(reversed(steps) if purchase_first else steps):
        write_parquet_file(
            inbox / f"{index}.parquet", [step], dataset.SCHEMAS["curated_events"]
        )
        stream = stream_files(spark, str(inbox), dataset.SCHEMAS["curated_events"])
        checkouts = keep_checkouts(
            stream, str(tmp_path / "table"), run, partition_days=1
        )
    assert [row["purchased_at"] for row in collect_records(checkouts)] == [
        timestamp_at(1799)
    ]


def test_redelivered_order_rewrites_only_affected_partitions(
    spark, inbox, run, tmp_path
):
    def process_batch(name, purchases):
        write_parquet_file(inbox / f"{name}.parquet", purchases)
        compacting_run = replace(run, fold_every=1)
        orders = keep_unique_purchases(
            stream_files(spark, str(inbox)), str(table_path), compacting_run
        )
        return collect_multiset(
            orders.select("transaction_id", "purchased_at", "deliveries")
        )

    table_path = tmp_path / "table"
    process_batch(
        "a",
        [raw_event(day=30, usd=1.0, order="moved"), raw_event(usd=1.0, order="quiet")],
    )
    files_before = read_data_files(table_path)
    orders = process_batch("b", [raw_event(day=15, usd=1.0, order="moved")])

    assert orders == {
        ("moved", timestamp_at(day=15), 2): 1,
        ("quiet", timestamp_at(), 1): 1,
    }
    assert len(files_before.keys() & read_data_files(table_path).keys()) == 1


@pytest.mark.parametrize(
    "job, changed_rows",
    [
        (keep_unique_purchases, 1),
        (keep_session_outcomes, 1),
        (keep_checkouts, 1),
        (keep_active_visitors, 6),
    ],
)
def test_new_event_writes_only_changed_rows_without_reading_stored_data(
    spark, inbox, run, tmp_path, job, changed_rows
):
    def process_batch(name, event_ids):
        events = [
            raw_event(
                f"v{n}", n, "begin_checkout", second=600 * n, usd=1.0, order=f"t{n}"
            )
            for n in event_ids
        ]
        write_parquet_file(inbox / f"{name}.parquet", events)
        stream = stream_files(spark, str(inbox))
        return job(
            stream if job is keep_unique_purchases else flatten(stream),
            str(table_path),
            run,
        )

    table_path = tmp_path / "table"
    row_count = process_batch("many", range(2000)).count()
    files_before = set(table_path.rglob("*.parquet"))
    original_contents = read_data_files(table_path)
    # Temporarily corrupt the stored files so that any attempt to read them fails.
    for name in original_contents:
        (table_path / name).write_bytes(b"not Parquet")
    process_batch("one more", [7])
    for name, content in original_contents.items():
        (table_path / name).write_bytes(content)

    new_files = set(table_path.rglob("*.parquet")) - files_before
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == changed_rows
    assert read_live_table(spark, str(table_path)).count() == row_count >= 2000


def test_micro_batches_clean_up_temporary_tables(spark, inbox, run, tmp_path):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    tables_before = set(Path(checkpoint_dir).glob("*/rows-*"))
    write_parquet_file(
        inbox / "a.parquet", [event()], dataset.SCHEMAS["curated_events"]
    )
    stream = stream_files(spark, str(inbox), dataset.SCHEMAS["curated_events"])
    assert keep_active_visitors(stream, str(tmp_path / "table"), run).count() == 6
    assert set(Path(checkpoint_dir).glob("*/rows-*")) == tables_before


def test_files_are_ingested_exactly_once_after_crash(curated, inbox, run, monkeypatch):
    write_parquet_file(
        inbox / "a.parquet", [raw_event("a"), raw_event("a"), raw_event("a", day=1)]
    )
    ingest_new_files(str(inbox), curated, run)

    late_events = [
        raw_event("b"),
        raw_event("b", day=1),
        raw_event("b", event_date="unknown"),
    ]
    write_parquet_file(inbox / "late rows/deep/b.parquet", late_events)
    write_parquet_file(inbox / "stray.PARQUET", late_events)
    write_parquet_file(inbox / "folder.parquet/stray.txt", late_events)
    for _ in range(2):
        with monkeypatch.context() as patch, expect_stream_stopped():
            crash_after(patch, Location, "move_to")
            ingest_new_files(str(inbox), curated, run)
    curated_df = ingest_new_files(str(inbox), curated, run)
    assert collect_multiset(curated_df.select("user_pseudo_id")) == {
        ("a",): 3,
        ("b",): 3,
    }

    files_before = read_data_files(curated.folder)
    ingest_new_files(str(inbox), curated, run)
    assert read_data_files(curated.folder) == files_before


def test_restart_completes_interrupted_refresh(spark, curated, store, inbox, run):
    history = [event("a"), event("idle", day=1)]
    curated.replace(make_df(spark, history))
    refresh_on_arrival(str(inbox), curated, store, run)

    write_parquet_file(
        inbox / "late.parquet",
        [raw_event("a", second=1), raw_event("b", day=9, usd=2.0)],
    )
    with expect_stream_stopped():
        refresh_on_arrival(
            str(inbox),
            curated,
            store,
            run,
            report=make_failing_reporter("update dim_users"),
        )
    assert_marts_match_rebuild(store, make_df(spark, history))
    with expect_stream_stopped():
        refresh_on_arrival(
            str(inbox),
            curated,
            store,
            run,
            report=make_failing_reporter("publish marts"),
        )
    assert_marts_match_rebuild(store, make_df(spark, history))

    refresh_on_arrival(str(inbox), curated, store, run)
    expected_df = make_df(
        spark, [*history, event("a", second=1), event("b", day=9, usd=2.0)]
    )
    assert collect_multiset(curated.read()) == collect_multiset(expected_df)
    assert spark.table(curated.view).count() == 4
    assert_marts_match_rebuild(store, expected_df)


def test_start_over_replaces_data_from_previous_rebuild(
    spark, curated, store, inbox, run
):
    write_parquet_file(inbox / "a.parquet", [raw_event("a"), raw_event("a", day=1)])
    stale_df = make_df(
        spark, [event("a"), event("a", day=1), event("of a withdrawn file", day=2)]
    )
    curated.replace(stale_df)
    refresh_marts(stale_df, store)

    refresh_on_arrival(str(inbox), curated, store, run, IngestOptions(start_over=True))
    assert_marts_match_rebuild(store, make_df(spark, [event("a"), event("a", day=1)]))

    for name in "bc":
        write_parquet_file(inbox / f"{name}.parquet", [raw_event(name)])
    curated_df = ingest_new_files(
        str(inbox), curated, run, IngestOptions(files_per_batch=1, start_over=True)
    )
    assert collect_multiset(curated_df.select("user_pseudo_id")) == {
        ("a",): 2,
        ("b",): 1,
        ("c",): 1,
    }


def test_first_run_without_events_creates_empty_marts(
    spark, curated, store, inbox, run
):
    refresh_on_arrival(str(inbox), curated, store, run)
    assert_marts_match_rebuild(store, make_df(spark, []))

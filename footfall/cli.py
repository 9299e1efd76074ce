"""Command-line interface with one subcommand per job."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.marts.store import MartStore
from footfall.operators.flatten import flatten
from footfall.plans import (
    compaction,
    consent,
    curate,
    incremental,
    loads,
    merge,
    rebuild,
    refresh,
)
from footfall.quality.audit import audit_curated
from footfall.quality.exports import drop_repeated_events
from footfall.quality.fields import catalog_raw_exports
from footfall.quality.reconciliation import reconcile_marts
from footfall.registry import all_queries, all_reports
from footfall.reports import estimates
from footfall.schemas import CONSENT_SCHEMA, NOTICE_SCHEMA
from footfall.session import build_session
from footfall.sources import notices, raw, scratch
from footfall.sources.curated import DATE, CuratedTable
from footfall.sources.files import Location
from footfall.streaming import ingest
from footfall.streaming.active_visitors import keep_active_visitors
from footfall.streaming.checkouts import keep_checkouts
from footfall.streaming.daily_totals import keep_daily_totals
from footfall.streaming.orders import keep_unique_purchases
from footfall.streaming.runner import StreamRun
from footfall.streaming.session_outcomes import keep_session_outcomes
from footfall.streaming.triggers import record_triggers

MAX_DISPLAY_ROWS = 100
ALL_TABLES = (*refresh.STORED_TABLES, estimates.REACH_SUMMARIES)

RAW_STREAMING_JOBS = {
    "daily-totals": keep_daily_totals,
    "orders": keep_unique_purchases,
}
EVENT_STREAMING_JOBS = {
    "active-visitors": keep_active_visitors,
    "session-outcomes": keep_session_outcomes,
    "checkouts": keep_checkouts,
}

OPTIONS = {
    "--raw": {"required": True, "help": "root of the nested Parquet exports"},
    "--curated": {"required": True, "help": "folder of the curated table"},
    "--marts": {"required": True, "help": "folder of the marts"},
    "--progress": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "--target": {"required": True, "help": "folder of the table to write"},
    "--notices": {"required": True, "help": "folder of the object store's messages"},
    "--data": {
        "required": True,
        "help": "folder with a <table>.parquet for each input table",
    },
    "--table": {"required": True, "help": "name to register"},
    "--layout": {
        "action": "append",
        "default": [],
        "metavar": "NAME=FOLDER",
        "help": "a folder under the root whose fields to tell apart; may be repeated",
    },
    "--dates": {
        "required": True,
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "dates to read again, as YYYY-MM-DD",
    },
    "--since": {
        "type": date.fromisoformat,
        "help": "first date to read, as YYYY-MM-DD",
    },
    "--until": {"type": date.fromisoformat, "help": "last date to read, as YYYY-MM-DD"},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter of the report, as JSON or plain text; may be repeated",
    },
    "--out": {
        "help": "new folder for the result as Parquet; without it the first rows are shown"
    },
    "--every": {
        "help": "keep running, and look for files at this interval, such as '5 minutes'"
    },
    "--files-per-batch": {
        "type": int,
        "help": "cut a backlog into batches of this many files",
    },
    "--start-over": {
        "action": "store_true",
        "help": "with a new progress folder, replace the curated table instead of adding to it",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail if any visitor profile is refused",
    },
    "--by-date": {
        "action": "store_true",
        "help": "store the marts by date, as updates need them",
    },
    "--consent": {
        "required": True,
        "help": "Parquet folder of the visitors' consent answers",
    },
    "--rows-per-file": {
        "type": int,
        "default": compaction.ROWS_PER_FILE,
        "help": "the limit",
    },
    "--fold-every": {
        "type": int,
        "default": StreamRun.fold_every,
        "help": "fold the recent changes into the table's partitions after so many batches",
    },
    "--session-param": {
        "default": "session_id",
        "help": "event parameter that holds the session",
    },
    "--sender": {
        "default": notices.SENDER,
        "help": "sender of the messages that count",
    },
    "--bucket": {"default": notices.RAW_BUCKET, "help": "bucket of the raw exports"},
}


def _get_curated_table(spark: SparkSession, args: Namespace) -> CuratedTable:
    return CuratedTable(spark, args.curated, args.curated_namespace)


def _require_curated_table(spark: SparkSession, args: Namespace) -> CuratedTable:
    """Return the curated table, or raise if missing so a mistyped path is not read as empty."""
    if not Location(spark, args.curated).exists():
        raise FileNotFoundError(args.curated)
    return _get_curated_table(spark, args)


def _read_events(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read curated events in the requested date range, pruning all other partitions."""
    events = _get_curated_table(spark, args).read()
    if args.since:
        events = events.where(col(DATE) >= args.since)
    if args.until:
        events = events.where(col(DATE) <= args.until)
    return events


def _get_mart_store(spark: SparkSession, args: Namespace) -> MartStore:
    return MartStore(spark, args.marts, args.marts_namespace, args.by_date)


def _build_ingest_config(args: Namespace) -> ingest.IngestOptions:
    return ingest.IngestOptions(
        args.session_param, args.files_per_batch, args.start_over
    )


def _rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the curated table and all five marts from the full raw history."""
    curated = _get_curated_table(spark, args)
    store = _get_mart_store(spark, args)
    return rebuild.rebuild_all(
        args.raw, curated, store, args.strict, args.session_param
    )


def _flatten(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the curated table with the flattened exports."""
    curate.flatten_exports(spark, args.raw, args.curated, args.session_param)
    _get_curated_table(spark, args).register()


def _reload(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reload the given dates from the exports and update the marts."""
    loads.reload_dates(
        args.raw, _get_curated_table(spark, args), args.dates, args.session_param
    )
    return _update(spark, args)


def _update(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update the marts with all curated table changes since their last update."""
    store = _get_mart_store(spark, args)
    incremental.update_marts(_require_curated_table(spark, args), store, args.strict)
    return refresh.control_totals(store)


def _erase_visitors(spark: SparkSession, args: Namespace) -> None:
    """Delete the events of visitors who withdrew consent from all stored tables."""
    consent_records = spark.read.schema(CONSENT_SCHEMA).parquet(args.consent)
    consent.forget_visitors(
        consent_records,
        _require_curated_table(spark, args),
        _get_mart_store(spark, args),
    )


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact small files in the curated table's date partitions."""
    return compaction.compact_curated(
        _require_curated_table(spark, args), args.rows_per_file
    )


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the curated table with the exports row by row, and list the dates that differ."""
    curated = _get_curated_table(spark, args)
    source_events = curated.without_forgotten(
        flatten(raw.read_raw(spark, args.raw), args.session_param)
    )
    return audit_curated(curated.read(), source_events).where(col("status") != "equal")


def _register(spark: SparkSession, args: Namespace) -> None:
    """Register the stored curated table, its view and the marts in the catalog."""
    _get_curated_table(spark, args).register()
    _get_mart_store(spark, args).attach(refresh.STORED_TABLES)


def _catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Register the exports in the catalog and report the completeness of each field."""
    layout_pairs = (layout.split("=", 1) for layout in args.layout)
    layouts = {name: f"{args.raw}/{folder}" for name, folder in layout_pairs}
    return catalog_raw_exports(spark, args.raw, args.table, layouts)


def _deduplicate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the exports, dropping exact duplicates."""
    return drop_repeated_events(spark, args.raw, args.target)


def _create(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create the marts for the first time."""
    store = _get_mart_store(spark, args)
    refresh.create_marts(_get_curated_table(spark, args).read(), store)
    return refresh.describe_marts(store)


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a full refresh of all five marts from the curated table."""
    store = _get_mart_store(spark, args)
    refresh.refresh_from_curated(_get_curated_table(spark, args), store, args.strict)
    return refresh.control_totals(store)


def _reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the dates on which the daily mart totals do not match the curated table."""
    store = _get_mart_store(spark, args)
    store.attach(refresh.STORED_TABLES)
    return reconcile_marts(_get_curated_table(spark, args).read(), store).where(
        "is_stale"
    )


def _drop(spark: SparkSession, args: Namespace) -> None:
    """Drop the marts, the view and the curated table from the catalog. Data files are kept."""
    refresh.drop_marts(
        _get_curated_table(spark, args), _get_mart_store(spark, args), ALL_TABLES
    )


def _list_superseded_versions(spark: SparkSession, args: Namespace) -> None:
    """List the directories of superseded mart versions."""
    for mart in ALL_TABLES:
        for version_dir in _get_mart_store(spark, args).superseded(mart):
            print(version_dir)


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Insert exported events missing from the curated table and update the marts."""
    curated = _get_curated_table(spark, args)
    store = _get_mart_store(spark, args)
    source_events = flatten(raw.read_raw(spark, args.raw), args.session_param)
    merge_result = merge.merge_arrivals(curated, source_events)
    _register(spark, args)
    incremental.update_marts(curated, store, args.strict)
    return merge_result.balance


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append each new export file to the curated table exactly once."""
    run = StreamRun(args.progress, args.every)
    ingest.ingest_new_files(
        args.raw, _get_curated_table(spark, args), run, _build_ingest_config(args)
    )


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Append new export files and keep all five marts up to date."""
    curated = _get_curated_table(spark, args)
    store = _get_mart_store(spark, args)
    run = StreamRun(args.progress, args.every)
    ingest.refresh_on_arrival(
        args.raw, curated, store, run, _build_ingest_config(args), args.strict
    )


def _sync(spark: SparkSession, args: Namespace) -> None:
    """Sync new, replaced and deleted export files and keep all five marts up to date."""
    curated = _get_curated_table(spark, args)
    store = _get_mart_store(spark, args)
    run = StreamRun(args.progress, args.every)
    ingest.sync_replaced_exports(
        args.raw, curated, store, run, args.session_param, args.strict
    )


def _listen(spark: SparkSession, args: Namespace) -> None:
    """Load export files on object store notifications and keep all five marts up to date."""
    notifications = raw.stream_files(spark, args.notices, NOTICE_SCHEMA)
    tables = (_get_curated_table(spark, args), _get_mart_store(spark, args))
    run = StreamRun(args.progress, args.every)
    options = (args.sender, args.bucket, args.session_param, args.strict)
    ingest.load_on_notice(notifications, args.raw, *tables, run, *options)


def _record_notifications(spark: SparkSession, args: Namespace) -> None:
    """Record object store notifications for new export files."""
    notifications = raw.stream_files(spark, args.notices, NOTICE_SCHEMA)
    run = StreamRun(args.progress, args.every)
    record_triggers(notifications, args.target, run, args.sender, args.bucket)


def _stream_live_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream incoming exports into a live table."""
    exports = raw.stream_files(spark, args.raw)
    run = StreamRun(args.progress, args.every, args.fold_every)
    if args.name in RAW_STREAMING_JOBS:
        return RAW_STREAMING_JOBS[args.name](exports, args.target, run)
    return EVENT_STREAMING_JOBS[args.name](
        flatten(exports, args.session_param), args.target, run
    )


def _summarise(spark: SparkSession, args: Namespace) -> None:
    """Store a visitor sketch per medium for each date in the requested range."""
    store = _get_mart_store(spark, args)
    store.attach([estimates.REACH_SUMMARIES])
    estimates.store_reach_summaries(store, _read_events(spark, args))


def _estimate_reach(spark: SparkSession, args: Namespace) -> DataFrame:
    """Estimate daily, weekly, monthly and all-time reach from the stored sketches."""
    store = _get_mart_store(spark, args)
    store.attach([estimates.REACH_SUMMARIES])
    return estimates.reach_by_period(store.read(estimates.REACH_SUMMARIES))


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report, check or model on the curated table."""
    settings = (setting.split("=", 1) for setting in args.set)
    parameters = {name: _parse_json_or_text(value) for name, value in settings}
    return all_reports()[args.name](_read_events(spark, args), **parameters)


def _parse_json_or_text(value: str) -> object:
    try:
        return json.loads(value)
    except ValueError:
        return value


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the named queries on a dataset."""
    return all_queries()[args.name](spark, args.data)


_EXPORT_OPTIONS = ("--raw", "--session-param")
_TABLE_OPTIONS = ("--curated", "--marts", "--by-date")
_STREAM_OPTIONS = ("--progress", "--every")
_INGEST_OPTIONS = (
    *_EXPORT_OPTIONS,
    *_STREAM_OPTIONS,
    "--files-per-batch",
    "--start-over",
)
_NOTIFICATION_OPTIONS = ("--notices", "--sender", "--bucket")
_EVENT_OPTIONS = ("--curated", "--since", "--until")

COMMANDS = {
    "rebuild": (_rebuild, *_EXPORT_OPTIONS, *_TABLE_OPTIONS, "--strict"),
    "flatten": (_flatten, *_EXPORT_OPTIONS, "--curated"),
    "reload": (_reload, *_EXPORT_OPTIONS, *_TABLE_OPTIONS, "--dates", "--strict"),
    "register": (_register, *_TABLE_OPTIONS),
    "catalog": (_catalog, "--raw", "--table", "--layout"),
    "deduplicate": (_deduplicate, "--raw", "--target"),
    "create": (_create, *_TABLE_OPTIONS),
    "refresh": (_refresh, *_TABLE_OPTIONS, "--strict"),
    "update": (_update, *_TABLE_OPTIONS, "--strict"),
    "forget": (_erase_visitors, "--consent", *_TABLE_OPTIONS),
    "compact": (_compact, "--curated", "--rows-per-file"),
    "audit": (_audit, *_EXPORT_OPTIONS, "--curated", "--out"),
    "reconcile": (_reconcile, *_TABLE_OPTIONS),
    "drop": (_drop, *_TABLE_OPTIONS),
    "superseded": (_list_superseded_versions, "--marts"),
    "merge": (_merge, *_EXPORT_OPTIONS, *_TABLE_OPTIONS, "--strict"),
    "ingest": (_ingest, *_INGEST_OPTIONS, "--curated"),
    "watch": (_watch, *_INGEST_OPTIONS, *_TABLE_OPTIONS, "--strict"),
    "sync": (_sync, *_EXPORT_OPTIONS, *_STREAM_OPTIONS, *_TABLE_OPTIONS, "--strict"),
    "listen": (
        _listen,
        *_NOTIFICATION_OPTIONS,
        *_EXPORT_OPTIONS,
        *_STREAM_OPTIONS,
        *_TABLE_OPTIONS,
        "--strict",
    ),
    "triggers": (
        _record_notifications,
        *_NOTIFICATION_OPTIONS,
        "--target",
        *_STREAM_OPTIONS,
    ),
    "live": (
        _stream_live_table,
        *_EXPORT_OPTIONS,
        "--target",
        *_STREAM_OPTIONS,
        "--fold-every",
        "--out",
    ),
    "summarise": (_summarise, *_EVENT_OPTIONS, "--marts", "--by-date"),
    "reach": (_estimate_reach, "--marts", "--out"),
    "report": (_report, *_EVENT_OPTIONS, "--set", "--out"),
    "query": (_query, "--data", "--out"),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "footfall", description="Web and app event analytics on Spark."
    )
    parser.add_argument("--curated-namespace", default=CuratedTable.namespace)
    parser.add_argument("--marts-namespace", default=MartStore.namespace)
    parser.set_defaults(by_date=False, out=None)
    choices_by_command = {
        "live": [*RAW_STREAMING_JOBS, *EVENT_STREAMING_JOBS],
        "report": sorted(all_reports()),
        "query": sorted(all_queries()),
    }
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, (handler, *options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            command, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        if choices := choices_by_command.get(command):
            subparser.add_argument(
                "name", choices=choices, metavar="name", help=", ".join(choices)
            )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch.cleaned_up():
        result = args.handler(spark, args)
        if args.out:
            result.write.parquet(args.out)
        elif result is not None:
            result.show(MAX_DISPLAY_ROWS, truncate=False)

"""Jobs that ingest exports on arrival, notification or overwrite, and update the marts.

These jobs and the batch loads all share the curated table's journal of loaded exports, so one can
take over from another without loading a file twice. A micro-batch is committed only after the table
is registered and the marts are updated, so a restart completes an interrupted batch.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from posixpath import normpath
from urllib.parse import unquote

from pyspark.sql import DataFrame

from footfall.marts.store import MartStore
from footfall.operators.flatten import flatten
from footfall.plans.incremental import update_marts
from footfall.plans.loads import (
    get_fully_loaded_exports,
    load_exports,
    find_outdated_exports,
    find_unloaded_exports,
)
from footfall.plans.stages import Reporter, StageReport, log_report, stage
from footfall.schemas import EXPORT
from footfall.sources import raw
from footfall.sources.curated import CuratedTable
from footfall.sources.files import Location, format_file_paths, get_file_versions
from footfall.sources.notices import RAW_BUCKET, SENDER, filter_export_notices
from footfall.streaming.runner import BatchId, StreamRun

_DELIVERY_SCHEMA = "address string"


@dataclass(frozen=True)
class IngestOptions:
    """Options for streaming ingestion of exports.

    ``session_param`` is the event parameter that holds the session ID. ``files_per_batch`` splits a
    backlog into multiple micro-batches, so an interruption loses less work.

    With ``start_over``, the first batch of a new checkpoint overwrites the table instead of
    appending. Use it when the table contains these files' rows but has no record of loading them.
    """

    session_param: str = "session_id"
    files_per_batch: int | None = None
    start_over: bool = False


DEFAULT_INGEST_OPTIONS = IngestOptions()


def ingest_new_files(
    raw_root: str,
    curated: CuratedTable,
    run: StreamRun,
    intake: IngestOptions = DEFAULT_INGEST_OPTIONS,
) -> DataFrame:
    """Append each new export to the curated table exactly once, and return the table.

    Late, undated and malformed rows are retained, and the table is registered after every load.
    To handle overwritten or deleted files, use :func:`sync_replaced_exports`.
    """
    post_load = curated.register_changes
    catch_up = partial(
        _load_new_files, raw_root, curated, intake, post_load, log_report
    )
    run.repeat(curated.spark, catch_up)
    return curated.read()


def refresh_on_arrival(
    raw_root: str,
    curated: CuratedTable,
    store: MartStore,
    run: StreamRun,
    intake: IngestOptions = DEFAULT_INGEST_OPTIONS,
    strict: bool = False,
    report: Reporter = log_report,
) -> None:
    """Like :func:`ingest_new_files`, but update the marts after each batch to match a full rebuild.

    There is no lateness cutoff: a late event can reverse a bounce or change first-touch
    attribution, and a newer date changes every visitor's recency.
    """
    post_load = _make_post_load_callback(raw_root, curated, store, strict, report)
    run.repeat(
        curated.spark,
        partial(_load_new_files, raw_root, curated, intake, post_load, report),
    )


def load_on_notice(
    notices: DataFrame,
    raw_root: str,
    curated: CuratedTable,
    store: MartStore,
    run: StreamRun,
    sender: str = SENDER,
    bucket: str = RAW_BUCKET,
    session_param: str = "session_id",
    strict: bool = False,
    report: Reporter = log_report,
) -> None:
    """Load each export referenced in the ``notices`` stream exactly once, and update the marts.

    The raw root is never listed, so this scales to roots with very many files. A missing file is
    reported and skipped until another notification references it.
    """
    spark = curated.spark
    post_load = _make_post_load_callback(raw_root, curated, store, strict, report)
    root = Location(spark, raw_root)

    def load_batch(batch_df: DataFrame, _: BatchId) -> None:
        keys = [key for (key,) in batch_df.select("file_path").distinct().collect()]
        # Reject object keys that are not normalized or that point outside the root.
        paths = {
            k: (root / k).path for k in keys if normpath(f"/{k.lstrip('/')}") == f"/{k}"
        }
        uris_by_key = dict(
            zip(paths, format_file_paths(spark, paths.values(), Location.uri))
        )
        versions = get_file_versions(spark, uris_by_key.values())
        existing = {uri for uri, version in versions.items() if version}
        for key in keys:
            if uris_by_key.get(key) not in existing:
                report(StageReport(f"load {key}", "absent"))
        with stage("load announced files", report):
            new_files = {
                uri: versions[uri]
                for uri in existing - get_fully_loaded_exports(curated)
            }
            load_exports(curated, new_files, session_param)
        post_load()

    run.for_each_batch(filter_export_notices(notices, sender, bucket), load_batch)
    post_load()


def sync_replaced_exports(
    raw_root: str,
    curated: CuratedTable,
    store: MartStore,
    run: StreamRun,
    session_param: str = "session_id",
    strict: bool = False,
    report: Reporter = log_report,
) -> None:
    """Sync the curated table and the marts with new, overwritten, truncated and deleted exports.

    A file stream processes each path only once. File sizes and modification times are therefore
    compared with the loaded versions, and changed paths are queued in the checkpoint directory and
    read as a stream. Only the date partitions in a file's old or new version are rewritten.
    """
    spark = curated.spark
    post_load = _make_post_load_callback(raw_root, curated, store, strict, report)
    queue = Location(spark, run.progress) / "deliveries"
    root = Location(spark, raw_root).uri()

    def load_batch(batch_df: DataFrame, _: BatchId) -> None:
        with stage("load changed files", report):
            uris = [uri for (uri,) in batch_df.distinct().collect()]
            load_exports(
                curated,
                find_outdated_exports(curated, get_file_versions(spark, uris)),
                session_param,
            )
        post_load()

    def catch_up(single_run: StreamRun) -> None:
        curated.prepare()
        loaded_uris = [
            uri for uri in curated.journal.loads() if uri.startswith(f"{root}/")
        ]
        queue.make_folder()
        if changed := find_outdated_exports(
            curated, dict.fromkeys(loaded_uris) | raw.list_exports(spark, raw_root)
        ):
            changed_df = raw.create_file_list_df(spark, changed, "address")
            changed_df.coalesce(1).write.parquet(queue.path, "append")
        single_run.for_each_batch(
            spark.readStream.schema(_DELIVERY_SCHEMA).parquet(queue.path), load_batch
        )
        post_load()

    run.repeat(spark, catch_up)


def _make_post_load_callback(
    raw_root: str,
    curated: CuratedTable,
    store: MartStore,
    strict: bool,
    report: Reporter,
) -> Callable[[], None]:
    """Build a callback that registers the curated table and updates the marts.

    It also runs when nothing was loaded, in case another job has changed the table.
    """
    for output in (curated.folder, store.location):
        raw.require_disjoint_paths(curated.spark, raw_root, output)

    def post_load() -> None:
        with stage("register curated table", report):
            curated.register_changes()
        update_marts(curated, store, strict, report)

    return post_load


def _load_new_files(
    raw_root: str,
    curated: CuratedTable,
    intake: IngestOptions,
    follow: Callable[[], None],
    report: Reporter,
    run: StreamRun,
) -> None:
    spark = curated.spark
    raw.require_disjoint_paths(spark, raw_root, curated.folder)

    def load_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with stage("load new files", report):
            uris = [
                unquote(url) for (url,) in batch_df.select(EXPORT).distinct().collect()
            ]
            if intake.start_over and batch_id.number == 0:
                curated.replace(
                    flatten(batch_df, intake.session_param),
                    get_file_versions(spark, uris),
                )
            else:
                load_exports(
                    curated,
                    find_unloaded_exports(curated, uris),
                    intake.session_param,
                    batch_df,
                )
        follow()

    exports_df = raw.stream_files(
        spark, raw_root, files_per_batch=intake.files_per_batch
    )
    with raw.limit_listing_parallelism(spark):
        run.for_each_batch(raw.with_export_path(exports_df), load_batch)
    # File streams skip files with hidden names, so load those separately.
    hidden_files = filter(raw.has_hidden_name, raw.list_exports(spark, raw_root))
    load_exports(
        curated, find_unloaded_exports(curated, hidden_files), intake.session_param
    )
    follow()

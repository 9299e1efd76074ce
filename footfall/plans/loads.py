"""Load or remove individual exports and backfill dates in the curated table."""

from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from footfall.operators.flatten import flatten
from footfall.operators.lookups import Lookup
from footfall.operators.relational import union_by_name
from footfall.schemas import EXPORT
from footfall.sources import partitions
from footfall.sources.curated import DATE, CuratedTable, Versions
from footfall.sources.files import Location, format_file_paths, get_file_versions
from footfall.sources.raw import (
    create_file_list_df,
    list_exports,
    read_exports,
    require_disjoint_paths,
)
from footfall.sources.scratch import cleaned_up, materialize

# Sentinel version for an export with only some of its dates loaded.
PARTIALLY_LOADED = "partly loaded"

# Memory overhead per lookup table row, excluding its string data.
_ROW_BYTES = 32


def get_fully_loaded_exports(curated: CuratedTable) -> set[str]:
    """Return the exports whose dates have all been loaded into the table."""
    curated.prepare()
    return {
        file
        for file, load in curated.journal.loads().items()
        if load.version != PARTIALLY_LOADED
    }


def find_unloaded_exports(
    curated: CuratedTable, paths: Iterable[str]
) -> dict[str, str]:
    """Return the exports in ``paths`` that are not fully loaded, mapped to their versions."""
    versions = get_file_versions(
        curated.spark, set(paths) - get_fully_loaded_exports(curated)
    )
    return {file: version for file, version in versions.items() if version}


def find_outdated_exports(curated: CuratedTable, versions: Versions) -> Versions:
    """Return the exports in ``versions`` that are not loaded or were loaded at another version."""
    curated.prepare()
    loaded_versions = {
        file: load.version for file, load in curated.journal.loads().items()
    }
    return {
        file: version
        for file, version in versions.items()
        if loaded_versions.get(file) != version
    }


@cleaned_up()
def load_exports(
    curated: CuratedTable,
    exports: Versions,
    session_param: str = "session_id",
    raw: DataFrame | None = None,
) -> None:
    """Load the given export versions, replacing any rows previously loaded from those exports.

    The files are read unless ``raw`` already provides their rows. New exports are appended.
    Reloading an export rewrites the date partitions that contain its old or new rows.
    """
    if not exports:
        return
    curated.prepare()
    urls = format_file_paths(curated.spark, exports, Location.url)
    size_bytes = sum(len(url.encode()) + _ROW_BYTES for url in urls)
    export_lookup = Lookup(
        create_file_list_df(curated.spark, urls, EXPORT), [EXPORT], size_bytes
    )
    if raw is None:
        raw = read_exports(
            curated.spark, [file for file, version in exports.items() if version]
        )
    else:
        raw = export_lookup.join(raw, "left_semi")
    events = flatten(raw, session_param)

    loads = curated.journal.loads()
    dates = {day for file in exports.keys() & loads.keys() for day in loads[file].dates}
    if not dates:
        curated.append(events, exports)
        return
    events = _materialize_exports(curated, events)
    dates.update(partitions.touched(events, DATE))
    existing_events = curated.read_with_exports().where(
        partitions.partition_filter(DATE, dates)
    )
    unaffected_events = export_lookup.join(existing_events, "left_anti")
    changed_events = union_by_name(
        export_lookup.join(existing_events, "left_semi"), events
    )
    curated.replace_dates(
        union_by_name(unaffected_events, events), dates, changed_events, exports
    )


def _materialize_exports(curated: CuratedTable, events: DataFrame) -> DataFrame:
    """Materialize events, excluding opted-out visitors, to avoid rereading many small exports."""
    return materialize(curated.without_forgotten(events))


@cleaned_up()
def reload_dates(
    raw_root: str | Sequence[str],
    curated: CuratedTable,
    dates: Collection[date],
    session_param: str = "session_id",
) -> None:
    """Overwrite the given date partitions of the curated table from the current exports.

    A partition with no exported events is dropped. Parquet statistics let the scan skip exports
    for other dates, and the table is modified only after all new rows have been read. A pending
    export can still be loaded later without duplicating its rows for these dates.
    """
    require_disjoint_paths(curated.spark, raw_root, curated.folder)
    exports = list_exports(curated.spark, raw_root)
    date_filter = col(DATE).isin([day.isoformat().replace("-", "") for day in dates])
    events = flatten(
        read_exports(curated.spark, exports).where(date_filter), session_param
    )

    outdated_exports = find_outdated_exports(curated, exports)
    loads = curated.journal.loads()
    versions = {
        file: loads[file].version if file in loads else PARTIALLY_LOADED
        for file in outdated_exports
    }
    events = _materialize_exports(curated, events)
    existing_events = curated.read().where(partitions.partition_filter(DATE, dates))
    curated.replace_dates(
        events, dates, union_by_name(existing_events, events), versions
    )
    curated.register()

"""Versioned storage for marts.

Each mart alternates between two folders, ``<location>/<table>/<number>``. New data is staged in
the inactive folder and becomes visible to readers only when published. A failed or interrupted
build therefore changes nothing and needs no cleanup, and storage does not grow with the number of
runs. Date partition overwrites are staged inside the current folder in the same way.
"""

import json
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.concurrency import run_concurrently
from footfall.schemas import column_names, no_rows
from footfall.sources import catalog, partitions, scratch
from footfall.sources.curated import DATE
from footfall.sources.files import Location
from footfall.sources.journal import parse_dates

# Marker files in a mart's folder: the publish sequence number, the dates currently being
# overwritten, and a revision id that changes whenever the data does.
_PUBLISHED = "_PUBLISHED"
_REPLACING = "_REPLACING"
_REVISION = "_REVISION"
_STAGING_PATH = "_staged/rows"


@dataclass(frozen=True)
class Mart:
    """A table definition: name, schema, additive event and revenue columns, and date column."""

    name: str
    schema: str
    events_column: str | None = None
    revenue_column: str | None = None
    date_column: str | None = None

    @property
    def is_daily(self) -> bool:
        return self.date_column == DATE


@dataclass(frozen=True)
class MartVersion:
    """A full snapshot of a mart, or replacement data for the partitions in ``dates``."""

    mart: Mart
    folder: Location
    dates: list[date | None] | None = None


@dataclass(frozen=True)
class MartStore:
    """Stores marts under ``location`` and registers them in the catalog's ``namespace``.

    A mart becomes partitioned by date on its first partial overwrite, or from the start if
    ``by_date`` is set, and then stays partitioned. The catalog lists the partition column last.
    """

    spark: SparkSession
    location: str
    namespace: str = "marts"
    by_date: bool = False

    @classmethod
    def in_scratch(cls, spark: SparkSession, by_date: bool = False) -> "MartStore":
        """Create an empty store with its own scratch folder and namespace."""
        location = scratch.new_scratch_path(spark, "marts")
        return cls(spark, location, scratch.create_scratch_namespace(spark), by_date)

    def table(self, mart: Mart) -> str:
        return f"{self.namespace}.{mart.name}"

    def read(self, mart: Mart) -> DataFrame:
        """Read the mart from the catalog, with columns in schema order."""
        return self.spark.table(self.table(mart)).select(*column_names(mart.schema))

    def state(self) -> str:
        """Return the curated table state that the marts reflect, or an empty string if unknown."""
        return self._state_note.read_note()

    def note_state(self, state: str) -> None:
        if state != self.state():
            self._state_note.write_note(state)

    def stage(self, mart: Mart, df: DataFrame) -> MartVersion:
        """Write a new version without publishing it."""
        folder = self._next_folder(mart)
        conformed = df.to(StructType.fromDDL(mart.schema))
        partitions.overwrite_folder(conformed, folder.path, self._partition(mart))
        return MartVersion(mart, folder)

    @contextmanager
    def stage_fitting(
        self, mart: Mart, df: DataFrame, is_valid: Column
    ) -> Iterator[tuple[MartVersion, DataFrame]]:
        """Stage the rows matching ``is_valid``, and yield that version and the invalid rows.

        The invalid rows are readable only until the context exits. A single partitioned write
        separates valid from invalid rows, so neither set is recomputed or rewritten.
        """
        folder = self._next_folder(mart)
        partition_column = self._partition(mart)
        valid_folder = folder / "fits=true"
        invalid_folder = folder / "fits=false"
        conformed = df.to(StructType.fromDDL(mart.schema))
        flagged = conformed.withColumn("fits", is_valid.eqNullSafe(True))
        partitions.overwrite_folder(
            flagged, folder.path, partition_column, within=["fits"]
        )
        if not partition_column and not valid_folder.exists():
            no_rows(self.spark, mart.schema).write.parquet(valid_folder.path)
        partitions.move_new_partitions(valid_folder, folder)
        try:
            yield MartVersion(mart, folder), partitions.read(
                self.spark, invalid_folder.path, mart.schema
            )
        finally:
            valid_folder.remove()
            invalid_folder.remove()

    def stage_all(self, dfs_by_mart: Mapping[Mart, DataFrame]) -> list[MartVersion]:
        """Stage a new version of each mart concurrently."""
        return run_concurrently(
            self.spark, [partial(self.stage, *item) for item in dfs_by_mart.items()]
        )

    def stage_dates(
        self, mart: Mart, dates: Collection[date | None], df: DataFrame
    ) -> MartVersion:
        """Stage ``df`` as the full replacement for ``dates``, without publishing it."""
        current = self.current(mart)
        conformed = df.to(StructType.fromDDL(mart.schema))
        if not _is_partitioned_by_date(current):
            unchanged = self.read(mart).where(
                ~partitions.partition_filter(mart.date_column, dates)
            )
            return replace(self, by_date=True).stage(
                mart, unchanged.unionByName(conformed)
            )
        _overwrite_date_partitions(current)
        conformed.write.parquet((current.folder / _STAGING_PATH).path, "overwrite")
        return replace(current, dates=list(dates))

    def publish(self, versions: Iterable[MartVersion]) -> None:
        """Make staged versions current. :meth:`attach` completes a partially published version."""
        self.note_state("")
        catalog.create_namespace(self.spark, self.namespace)
        run_concurrently(
            self.spark, [partial(self._publish, version) for version in versions]
        )

    def replace(self, mart: Mart, df: DataFrame) -> DataFrame:
        """Overwrite the entire mart with ``df`` and return the stored table."""
        self.publish([self.stage(mart, df)])
        return self.read(mart)

    def replace_dates(
        self, mart: Mart, dates: Collection[date | None], df: DataFrame
    ) -> None:
        self.publish([self.stage_dates(mart, dates, df)])

    def current(self, mart: Mart) -> MartVersion | None:
        """Return the latest version published by this or an earlier application, if any."""
        folders = [
            self._home(mart) / name for name in reversed(self._home(mart).names())
        ]
        published = [folder for folder in folders if (folder / _PUBLISHED).exists()]
        return (
            MartVersion(mart, max(published, key=_read_publish_sequence))
            if published
            else None
        )

    def holds(self, marts: Iterable[Mart]) -> bool:
        """Return whether every given mart has a published version."""
        return all(self.current(mart) for mart in marts)

    def is_by_date(self, mart: Mart) -> bool:
        """Return whether the mart's current version is partitioned by date."""
        current = self.current(mart)
        return current is not None and _is_partitioned_by_date(current)

    def superseded(self, mart: Mart) -> list[str]:
        """Return the paths of the mart's inactive version folders."""
        return [folder.path for folder in self._spare_folders(mart)]

    def renew_superseded(self, mart: Mart) -> None:
        """Overwrite superseded versions with the current rows to purge old data."""
        for path in self.superseded(mart):
            self.read(mart).write.parquet(path, "overwrite")

    def attach(self, marts: Iterable[Mart]) -> None:
        """Register the current versions in the catalog, which may not contain them yet."""
        if versions := [version for mart in marts if (version := self.current(mart))]:
            catalog.create_namespace(self.spark, self.namespace)
            run_concurrently(
                self.spark, [partial(self._register, version) for version in versions]
            )

    @property
    def _state_note(self) -> Location:
        return Location(self.spark, self.location) / "_STATE"

    def _home(self, mart: Mart) -> Location:
        return Location(self.spark, self.location) / mart.name

    def _spare_folders(self, mart: Mart) -> list[Location]:
        current = self.current(mart)
        folders = [self._home(mart) / name for name in self._home(mart).names()]
        return [folder for folder in folders if not current or folder != current.folder]

    def _next_folder(self, mart: Mart) -> Location:
        if inactive_folders := self._spare_folders(mart):
            return inactive_folders[-1]
        folder_numbers = [int(name) for name in self._home(mart).names()]
        return self._home(mart) / f"{max(folder_numbers, default=0) + 1:08d}"

    def _partition(self, mart: Mart) -> str | None:
        """Return the partition column for the mart's next version, if any."""
        return mart.date_column if self.by_date or self.is_by_date(mart) else None

    def _publish(self, version: MartVersion) -> None:
        if version.dates is None:
            current = self.current(version.mart)
            sequence_number = (
                _read_publish_sequence(current.folder) + 1 if current else 1
            )
            (version.folder / _REVISION).write_note(uuid4().hex)
            (version.folder / _PUBLISHED).write_note(str(sequence_number))
            self._register(version)
        else:
            (version.folder / _REPLACING).write_note(
                json.dumps(version.dates, default=str)
            )
            self._register(version)
            (version.folder / _STAGING_PATH).remove()

    def _register(self, version: MartVersion) -> None:
        revision_file = version.folder / _REVISION
        previous_revision = revision_file.read_note()
        replaced_dates = _overwrite_date_partitions(version)
        mart, path = version.mart, version.folder.path
        table = self.table(mart)
        schema = StructType.fromDDL(mart.schema)
        if _is_partitioned_by_date(version):
            revision = catalog.Revision(
                revision_file.read_note(), {previous_revision: replaced_dates}.get
            )
            catalog.register_partitioned(
                self.spark, table, path, schema, mart.date_column, revision
            )
        else:
            catalog.register_folder(self.spark, table, path, schema)


def _read_publish_sequence(folder: Location) -> int:
    return int((folder / _PUBLISHED).read_note() or 0)


def _is_partitioned_by_date(version: MartVersion) -> bool:
    # An unpartitioned version contains a data file even when it has no rows.
    return all(
        name.startswith(f"{version.mart.date_column}=")
        for name in version.folder.names()
    )


def _overwrite_date_partitions(version: MartVersion) -> list[date | None]:
    """Overwrite the partitions listed in ``_REPLACING`` with staged rows and return their dates."""
    folder = version.folder
    date_column = version.mart.date_column
    dates = parse_dates(json.loads((folder / _REPLACING).read_note() or "[]"))
    if dates:
        staged = partitions.read(
            folder.spark, (folder / _STAGING_PATH).path, version.mart.schema
        )
        partitions.replace_some(staged, folder.path, date_column)
        partitions.clear_date_partitions(
            folder,
            date_column,
            set(dates) - set(partitions.touched(staged, date_column)),
        )
        (folder / _REVISION).write_note(uuid4().hex)
        (folder / _REPLACING).write_note()
    return dates

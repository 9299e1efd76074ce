"""The curated table of flattened events, partitioned by date, and its analytics view.

All writes go through ``CuratedTable``. New rows are staged and the change is recorded in a
write-ahead journal before it is applied, so the next job can complete an interrupted write.
"""

import hashlib
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from footfall.functions.events import VISITOR_KEY
from footfall.operators.lookups import Lookup
from footfall.schemas import CURATED_SCHEMA, EXPORT, column_names, no_rows
from footfall.session import unless_set
from footfall.sources import catalog, partitions, scratch
from footfall.sources.files import Location
from footfall.sources.journal import Change, Journal, Load

# Maps each export file to the version a change loads, or to None if the change removes it.
Versions = Mapping[str, str | None]

# Optional column for partition overwrites that co-locates rows with the same date and number.
FILE_NUMBER = "_file_number"

_FORGOTTEN_SCHEMA = f"{VISITOR_KEY} string, changed_at timestamp"

# Each task sorts its input by date. This much Parquet can be sorted without spilling.
_BYTES_PER_TASK = 16 << 20
# Estimated cost of opening a file. At Spark's 4 MB default, small exports would use most tasks.
_FILE_OPEN_COST_BYTES = 64 << 10

DATE = "event_date"

# The columns of the analytics view, in order.
VIEW_COLUMNS = (
    "event_date",
    "event_name",
    "user_pseudo_id",
    "user_id",
    "session_id",
    "page_title",
    "page_location",
    "page_referrer",
    "device_category",
    "device_os",
    "device_browser",
    "geo_country",
    "geo_region",
    "geo_city",
    "traffic_source",
    "traffic_medium",
    "traffic_campaign",
    "platform",
    "engagement_time_msec",
    "ga_session_number",
    "purchase_revenue_usd",
    "transaction_id",
    "total_item_quantity",
    "is_active_user",
)


@dataclass(frozen=True)
class CuratedTable:
    """Curated events stored in ``folder`` and registered in the catalog under ``namespace``."""

    spark: SparkSession
    folder: str
    namespace: str = "curated"

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "CuratedTable":
        """Return an empty table with its own scratch folder and namespace."""
        return cls(
            spark,
            scratch.new_scratch_path(spark, "curated"),
            scratch.create_scratch_namespace(spark),
        )

    @property
    def table(self) -> str:
        return f"{self.namespace}.events"

    @property
    def view(self) -> str:
        return f"{self.namespace}.analytics"

    @property
    def journal(self) -> Journal:
        return Journal(self._location / "_journal")

    def read(self) -> DataFrame:
        """Read events from the folder, bypassing the catalog, in the declared column order."""
        return self.read_with_exports().drop(EXPORT)

    def read_with_exports(self) -> DataFrame:
        schema = f"{CURATED_SCHEMA}, {EXPORT} string"
        return (
            self.spark.read.schema(schema)
            .parquet(self.folder)
            .select(*column_names(schema))
        )

    def dates(self) -> dict[date | None, Location]:
        return partitions.list_date_partitions(self._location, DATE)

    def prepare(self) -> None:
        """Create the table if needed and complete any interrupted change before a job reads it."""
        if self._complete_pending():
            raise RuntimeError(
                f"a rebuild of {self.folder} was stopped midway; run it again"
            )

    def replace(self, events: DataFrame, exports: Versions | None = None) -> None:
        """Overwrite the table with ``events``. Existing data remains until all rows are written."""
        interrupted_rebuild = self._complete_pending()
        events = self._admitted(events)
        with self._small_reads():
            distribution = partitions.spread_of(events, DATE, EXPORT)
        files_before = (
            interrupted_rebuild.files_before
            if interrupted_rebuild
            else self._digest_of_files()
        )
        change = replace(
            self._change("rebuild", distribution, exports), files_before=files_before
        )
        self.journal.begin(change)
        with self._small_reads():
            partitions.replace_some(
                events, self.folder, DATE, distribution.is_worth_gathering
            )
        partitions.clear_date_partitions(
            self._location, DATE, self.dates().keys() - distribution.values()
        )
        self.journal.finish()

    def append(self, events: DataFrame, exports: Versions | None = None) -> None:
        """Append ``events`` to their date partitions as new files."""
        self.prepare()
        events = self._admitted(events)
        partitions.overwrite_folder(events, self._staged.path, DATE)
        staged = self.spark.read.schema(events.schema).parquet(self._staged.path)
        change = self._change(
            "append", partitions.spread_of(staged, DATE, EXPORT), exports
        )
        self._commit(change, staged)

    def replace_dates(
        self,
        events: DataFrame,
        dates: Collection[date | None],
        changed: DataFrame | None,
        exports: Versions | None = None,
        rows_per_file: int = 0,
    ) -> None:
        """Overwrite the partitions for ``dates`` with ``events``, leaving the others untouched.

        ``changed`` holds the visitors whose rows changed. It is None if the rows are only
        repartitioned by ``FILE_NUMBER`` into files of up to ``rows_per_file`` rows.
        """
        self.prepare()
        write_options = {"parquet.block.size": _BYTES_PER_TASK // 2}
        self._admitted(events).write.options(**write_options).parquet(
            self._staged.path, "overwrite"
        )
        with self._small_reads():
            distribution = partitions.spread_of(
                self.spark.read.parquet(self._staged.path), DATE, EXPORT
            )
        change = self._change(
            "rearrange" if changed is None else "replace", distribution, exports
        )
        # An export keeps its rows in partitions that are not being overwritten.
        for file, previous_load in self.journal.loads().items():
            if load := change.loads.get(file):
                load.dates.extend(
                    day for day in previous_load.dates if day not in dates
                )
        emptied_dates = list(set(dates) - distribution.values())
        change = replace(change, emptied=emptied_dates, rows_per_file=rows_per_file)
        self._commit(
            replace(change, is_worth_gathering=distribution.is_worth_gathering), changed
        )

    def forgotten(self) -> DataFrame:
        """Return the suppression list: visitors excluded from loads, with their withdrawal time."""
        snapshots = self._forgotten_lists()
        if not snapshots:
            return no_rows(self.spark, _FORGOTTEN_SCHEMA)
        return self.spark.read.schema(_FORGOTTEN_SCHEMA).parquet(snapshots[-1].path)

    def without_forgotten(self, events: DataFrame) -> DataFrame:
        if not self._forgotten_lists():
            return events
        return Lookup(self.forgotten(), [VISITOR_KEY]).join(events, "left_anti")

    def set_forgotten(self, visitors: DataFrame) -> None:
        folder = self._location / "_forgotten"
        snapshot = folder / f"{len(folder.names()) + 1:08d}"
        visitors.select(*column_names(_FORGOTTEN_SCHEMA)).write.parquet(snapshot.path)
        (snapshot / "_COMPLETE").write_note()

    def register(self) -> None:
        """Register the table and its current partitions in the catalog, and create the view.

        Neither the table nor the view copies the data. Call this after every load.
        """
        self._register(lambda revision_name: None)

    def register_changes(self) -> None:
        """Like :meth:`register`, but sync only the partitions that the journal records as changed.

        This suits frequent loads, since its cost does not grow with the table size.
        """
        self.prepare()
        self._register(self.journal.dates_since)

    def unregister(self) -> None:
        """Drop the view and table from the catalog if they exist, keeping the data files."""
        if self.spark.catalog.databaseExists(self.namespace):
            self.spark.sql("DROP VIEW IF EXISTS IDENTIFIER(:name)", {"name": self.view})
            catalog.drop_table(self.spark, self.table)

    @property
    def _location(self) -> Location:
        return Location(self.spark, self.folder)

    @property
    def _staged(self) -> Location:
        return self._location / "_staged" / "rows"

    @contextmanager
    def _small_reads(self) -> Iterator[None]:
        with (
            unless_set(
                self.spark, "spark.sql.files.maxPartitionBytes", _BYTES_PER_TASK
            ),
            unless_set(
                self.spark, "spark.sql.files.openCostInBytes", _FILE_OPEN_COST_BYTES
            ),
        ):
            yield

    def _register(self, dates_since: Callable[[str], catalog.Dates | None]) -> None:
        schema = StructType.fromDDL(CURATED_SCHEMA)
        revision = catalog.Revision(self.journal.state(), dates_since)
        catalog.create_namespace(self.spark, self.namespace)
        catalog.register_partitioned(
            self.spark, self.table, self.folder, schema, DATE, revision
        )
        create_analytics_view(self.spark, self.view, self.table)

    def _forgotten_lists(self) -> list[Location]:
        folder = self._location / "_forgotten"
        return [
            folder / name
            for name in folder.names()
            if (folder / name / "_COMPLETE").exists()
        ]

    def _admitted(self, events: DataFrame) -> DataFrame:
        if EXPORT not in events.columns:
            events = events.withColumn(EXPORT, lit(None).cast("string"))
        return self.without_forgotten(events)

    def _change(
        self,
        kind: str,
        distribution: partitions.PartitionDistribution,
        exports: Versions | None,
    ) -> Change:
        dates_by_export = {
            unquote(url): dates for url, dates in distribution.by_origin.items() if url
        }
        loads = {
            file: version and Load(version, dates_by_export.get(file, []))
            for file, version in (exports or {}).items()
        }
        return Change(kind, list(distribution.values()), loads)

    def _commit(self, change: Change, changed: DataFrame | None) -> None:
        self.journal.begin(change, changed)
        self._apply(change)
        self._staged.remove()

    def _apply(self, change: Change) -> None:
        """Publish the staged rows. This is idempotent, so it is safe to retry after any failure."""
        if change.kind == "append":
            partitions.move_staged_files(self._staged, self._location)
        else:
            staged = self.spark.read.parquet(self._staged.path)
            if change.rows_per_file:
                staged = staged.repartition(DATE, FILE_NUMBER).drop(FILE_NUMBER)
            should_repartition = change.is_worth_gathering and not change.rows_per_file
            with self._small_reads():
                partitions.replace_some(
                    staged, self.folder, DATE, should_repartition, change.rows_per_file
                )
            partitions.clear_date_partitions(self._location, DATE, change.emptied)
        self.journal.finish()

    def _complete_pending(self) -> Change | None:
        """Replay a pending change. A rebuild can't be replayed, so return it if files changed."""
        self.dates()
        self._location.make_folder()
        change = self.journal.pending()
        if change and change.kind != "rebuild":
            self._apply(change)
        elif change and change.files_before != self._digest_of_files():
            return change
        return None

    def _digest_of_files(self) -> str:
        listing = [(day, folder.names()) for day, folder in self.dates().items()]
        return hashlib.sha256(repr(listing).encode()).hexdigest()


def create_analytics_view(spark: SparkSession, view: str, table: str) -> None:
    """Create or replace ``view``, selecting the 24 analytics columns of ``table``, unfiltered."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(VIEW_COLUMNS)} FROM {table}"
    )

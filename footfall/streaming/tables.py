"""A merge-on-read Parquet table with one row per key, maintained by an update-mode stream.

Each batch writes only its changed rows, as delta files next to the base table. Deltas are
periodically compacted into their partitions. A replayed batch writes the same rows to the same
path, and compaction stages its output and writes a marker first, so a failure at any point
neither loses nor duplicates rows.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from footfall.operators.relational import null_safe_join, top_per_group
from footfall.schemas import column_names
from footfall.sources import partitions
from footfall.sources.files import Location
from footfall.streaming.runner import BatchId, StreamRun

# Days of data per live table partition. Lower it for high daily volumes to make compaction cheaper.
PARTITION_DAYS = 7

_PART, _BATCH = "part", "batch"
# Metadata file with the table's schema and keys, its stream id, and the last compacted batch.
_FOLDED = "_FOLDED"


def read_live_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read a live table as of its latest batch. The base files only reflect the last compaction."""
    table = Location(spark, folder)
    state = _read_compaction_state(table)
    base_df = partitions.read(spark, folder, f"{state['schema']}, {_PART} bigint")
    return _upsert_rows(base_df, _recent(table, **state), state["keys"]).drop(_PART)


@dataclass(frozen=True, eq=False)
class LiveTable:
    """A table maintained by one stream. ``part`` must always map a key to the same partition."""

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    part: Column

    def keep(self, updates_df: DataFrame, run: StreamRun) -> DataFrame:
        """Upsert the updates from a streaming aggregation and return the table."""
        if not self._table.exists():
            self._note_folded(BatchId("none", -1))
        run.for_each_batch(updates_df, partial(self._upsert, run.fold_every), "update")
        return read_live_table(self.spark, self.folder)

    @property
    def _table(self) -> Location:
        return Location(self.spark, self.folder)

    def _upsert(
        self, compaction_interval: int, batch_df: DataFrame, batch: BatchId
    ) -> None:
        state = _read_compaction_state(self._table)
        last_compacted = state["number"] if state.get("stream") == batch.stream else -1
        # Delta directories are reused after compaction, so at most ``compaction_interval`` exist.
        pending_batches = batch.number - last_compacted
        meta_cols = self.part.cast("long").alias(_PART), lit(batch.number).cast(
            "long"
        ).alias(_BATCH)
        delta_dir = self._table / "_recent" / batch.stream / f"place={pending_batches}"
        delta_df = batch_df.select(*column_names(self.schema), *meta_cols)
        delta_df.write.parquet(delta_dir.path, "overwrite")
        if last_compacted < 0 or pending_batches >= compaction_interval:
            self._fold(
                _recent(
                    self._table, self.schema, self.keys, batch.stream, last_compacted
                ),
                batch,
            )

    def _fold(self, updates_df: DataFrame, batch: BatchId) -> None:
        staging_dir = self._table / "_staged" / batch.stream
        marker = staging_dir / f"_BATCH_{batch.number}"
        if not marker.exists():
            base_df = partitions.read(
                self.spark, self.folder, f"{self.schema}, {_PART} bigint"
            )
            base_df = base_df.where(
                partitions.partition_filter(
                    _PART, partitions.touched(updates_df, _PART)
                )
            )
            partitions.overwrite_folder(
                _upsert_rows(base_df, updates_df, self.keys), staging_dir.path, _PART
            )
            marker.write_note()
        if existing_partitions := partitions.move_new_partitions(
            staging_dir, self._table
        ):
            reader = self.spark.read.schema(updates_df.schema).option(
                "basePath", staging_dir.path
            )
            staged_df = reader.parquet(
                *[(staging_dir / name).path for name in existing_partitions]
            )
            partitions.replace_some(staged_df, self.folder, _PART)
        self._note_folded(batch)

    def _note_folded(self, batch: BatchId) -> None:
        state = {"schema": self.schema, "keys": self.keys, **vars(batch)}
        (self._table / _FOLDED).write_note(json.dumps(state))


def _read_compaction_state(table: Location) -> dict:
    return json.loads((table / _FOLDED).read_note() or "{}")


def _recent(
    table: Location, schema: str, keys: Sequence[str], stream: str, number: int
) -> DataFrame:
    """Return the latest row for each key that the stream updated after batch ``number``."""
    delta_dir = table / "_recent" / stream
    delta_schema = f"{schema}, {_PART} bigint, {_BATCH} bigint"
    delta_df = partitions.read(table.spark, delta_dir.path, delta_schema).where(
        col(_BATCH) > number
    )
    return top_per_group(delta_df, keys, [desc(_BATCH)]).drop(_BATCH, "rank_no")


def _upsert_rows(
    base_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return null_safe_join(
        base_df, updates_df.select(*keys), keys, "left_anti"
    ).unionByName(updates_df)

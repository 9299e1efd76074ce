"""Partition documents into blocks of a few megabytes for operators that remove text spans.

A block's texts are concatenated in a deterministic order, so an offset in a block identifies the
same byte of the corpus across stages and task retries.
"""

from collections.abc import Callable
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm.arrays import Ragged, to_byte_arrays, lengths_to_offsets
from footfall.llm.documents import (
    BATCH_BYTES,
    doc_id,
    get_shuffle_partitions,
    stored,
    sanitized_text,
)
from footfall.llm.parcels import build_count_requests, request_schema, sum_over_blocks

# Start (inclusive) and end (exclusive) byte offsets of each span.
Spans = tuple[np.ndarray, np.ndarray]

_BYTES_PER_ROW = 64
_CUT_COLUMNS = "n_bytes long, spans array<struct<start: long, end: long>>, kept binary, mended string"


class Block(NamedTuple):
    """The documents in one block, sorted by ID (ascending, nulls last) and then by text."""

    number: int
    rows: pa.Table
    text: Ragged

    @classmethod
    def of(cls, table: pa.Table) -> "Block":
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(
            table["block"][0].as_py(),
            table.drop_columns("text"),
            to_byte_arrays(table["text"]),
        )


class BlockedCorpus:
    """A corpus hash-partitioned into blocks, which spreads out both sources and duplicates."""

    def __init__(self, docs: DataFrame) -> None:
        metadata = struct("*").dropFields("text").alias("document")
        df = docs.select(doc_id(), sanitized_text(), metadata)
        row_bytes = coalesce(octet_length("text"), lit(0)) + _BYTES_PER_ROW
        self.size = docs.agg(F.sum(row_bytes)).first()[0] or 0
        self.count = max(
            ceil(self.size / BATCH_BYTES), get_shuffle_partitions(docs.sparkSession)
        )
        self.rows = df.withColumn("block", pmod(xxhash64("doc_id", "text"), self.count))

    def count_keys(self, extract_keys: Callable[[Block], np.ndarray]) -> DataFrame:
        """Return messages giving each block the corpus-wide ``counts`` of its keys."""
        num_shards = self.count

        def build_requests(table: pa.Table) -> pa.Table:
            block = Block.of(table)
            keys = extract_keys(block)
            return build_count_requests(
                block.number, keys, num_shards, counts=np.ones(len(keys), np.int8)
            )

        schema = request_schema("counts")
        return stored(
            sum_over_blocks(
                self.rows.groupBy("block").applyInArrow(build_requests, schema)
            )
        )

    def apply(
        self,
        func: Callable[[Block, pa.Table], pa.Table],
        messages: DataFrame,
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``func`` to each block and the ``messages`` whose ``target`` is that block."""
        cogrouped = self.rows.groupBy("block").cogroup(messages.groupBy("target"))
        return cogrouped.applyInArrow(
            lambda table, received: func(Block.of(table), received), schema
        )

    def cut(
        self, find_spans: Callable[[Block, pa.Table], Spans], messages: DataFrame
    ) -> DataFrame:
        """Remove the spans returned by ``find_spans`` from each block. Spans may overlap.

        Returns one row per document with ``doc_id``, the non-text columns as ``document``,
        ``n_bytes``, the merged ``spans`` that were removed and the remaining bytes as ``kept``. If
        a span splits a UTF-8 character, ``mended`` is the remaining text minus the partial bytes.
        """
        passthrough_fields = self.rows.select("doc_id", "document").schema.fields
        schema = StructType(
            passthrough_fields + StructType.fromDDL(_CUT_COLUMNS).fields
        )
        arrow_schema = to_arrow_schema(schema)

        def process_block(block: Block, received: pa.Table) -> pa.Table:
            return _remove_spans(block, find_spans(block, received), arrow_schema)

        return self.apply(process_block, messages, schema)


def retained_text() -> Column:
    """Return the text remaining after :meth:`BlockedCorpus.cut`, as valid UTF-8."""
    return coalesce("mended", col("kept").cast("string"))


def to_documents(cut_df: DataFrame, template_df: DataFrame) -> DataFrame:
    """Restore the columns of ``template_df``, dropping documents left blank by span removal.

    Null text becomes an empty string. ``n_chars`` is recomputed if it is an int or bigint column.
    """
    columns = {name: col("document")[name] for name in template_df.columns} | {
        "text": retained_text()
    }
    if (dtype := dict(template_df.dtypes).get("n_chars")) in ("int", "bigint"):
        columns["n_chars"] = length(retained_text()).cast(dtype)
    retained_df = cut_df.where((size("spans") == 0) | retained_text().rlike(r"\S"))
    return retained_df.select(*[column.alias(name) for name, column in columns.items()])


def _remove_spans(block: Block, spans: Spans, arrow_schema: pa.Schema) -> pa.Table:
    text = block.text
    starts, ends = _merge_spans(text, *spans)
    span_offsets = np.searchsorted(starts, text.offsets)
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), text.offsets[-1:]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    retained_lengths = text.lengths - Ragged(ends - starts, span_offsets).reduce()
    retained_bytes = Ragged(
        text.values[keep_mask], lengths_to_offsets(retained_lengths)
    ).to_binary()

    inner_boundaries = boundaries[boundaries < len(text.values)]
    repaired_texts = [None] * len(retained_bytes)
    for row in np.unique(
        text.row_at(inner_boundaries[text.values[inner_boundaries] >> 6 == 0b10])
    ):
        repaired_texts[row] = retained_bytes[row].as_py().decode(errors="ignore")

    doc_starts = text.offsets[text.row_at(starts)]
    relative_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    columns = {
        "doc_id": block.rows["doc_id"],
        "document": block.rows["document"],
        "n_bytes": text.lengths,
        "spans": pa.ListArray.from_arrays(
            span_offsets.astype(np.int32), relative_spans
        ),
        "kept": retained_bytes,
        "mended": repaired_texts,
    }
    return pa.table(columns, arrow_schema)


def _merge_spans(text: Ragged, starts: np.ndarray, ends: np.ndarray) -> Spans:
    """Merge overlapping or adjacent spans within each document."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (
        np.diff(text.row_at(starts)) > 0
    )
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]

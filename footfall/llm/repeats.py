"""Exact substring deduplication across documents, using run-length BWT indexes.

The corpus is too large to index in a single task, so it is partitioned without losing matches:

1. Each window of ``min_bytes`` bytes gets an anchor (minimizer), the minimum hash of its 24-byte
   substrings. Equal windows have equal anchors. Adjacent windows sharing an anchor form a segment.
2. Anchors are counted over the whole corpus. A segment with a unique anchor cannot match.
3. The remaining segments are sharded by anchor. Each block deduplicates its segments first, and
   segments with a hot anchor are split into single windows that are sharded by their own hash.
4. Each shard builds run-length indexes of its segments, streams their matching statistics, and
   flags the windows that also occur in a document with a smaller id.
5. The matches are sent back to their blocks, which remove the flagged windows.

Hashes are only used for partitioning. Matching compares the actual bytes, so the result is exact.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2, size

from footfall.llm.arrays import (
    Ragged,
    to_byte_arrays,
    sliding_uint64,
    first_occurrence_indices,
    hash_bytes,
    factorize,
    lengths_to_offsets,
    concat_ranges,
    find_roots,
    run_offsets,
    splitmix64,
    slices,
)
from footfall.llm.blocks import Block, BlockedCorpus, Spans, to_documents
from footfall.llm.documents import ddl_to_arrow_schema, read_documents
from footfall.llm.parcels import (
    record_origins,
    pack_messages,
    message_schema,
    read_count_responses,
    assign_shards,
    unpack_field,
)
from footfall.llm.run_length_index import RunLengthIndex

MIN_BYTES = 50

# Segments per index and bytes hashed per chunk, both sized to fit in the CPU cache.
_SEGMENTS_PER_INDEX = 2048
_HASHED_BYTES = 1 << 15

# A match flags ``widths`` windows beginning at ``starts`` as duplicates. If its source is not
# ``_CONFIRMED_MATCH``, they inherit the duplicate flags of the windows at that position instead.
_MATCH_FIELDS = {"starts": "int", "widths": "int", "sources": "int"}
_CONFIRMED_MATCH = -1
_SEGMENT_FIELDS = {"texts": "binary", "owners": "long", "parts": "byte"}


def find_duplicate_substrings(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Find and cut substrings of at least ``min_bytes`` bytes that occur in a lower-id document.

    Returns one row per input row, with the columns of :meth:`BlockedCorpus.cut`. Matches are
    computed on the original text and never span documents. Null, empty and too-short texts are
    unchanged, and long texts are not truncated. Rows with the same id never match each other, so
    duplicate rows produce duplicate results. Null ids sort last.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    corpus = BlockedCorpus(docs)
    # A block has roughly one anchor per 14 bytes. To limit skew, no single anchor may add a
    # sixteenth of that count to a shard.
    search = _SubstringSearch(
        min_bytes, corpus.count, hot_count=max(corpus.size // corpus.count // 256, 8)
    )
    anchor_counts = corpus.count_keys(lambda block: search.segments(block.text).anchors)
    schema = message_schema(**_SEGMENT_FIELDS, **_MATCH_FIELDS)
    empty_messages = ddl_to_arrow_schema(schema).empty_table()

    def build_messages(block: Block, responses: pa.Table) -> pa.Table:
        messages = [empty_messages, *search.send(block, responses)]
        return pa.concat_tables(messages, promote_options="default")

    shards = corpus.apply(build_messages, anchor_counts, schema).groupBy("target")
    matches = shards.applyInArrow(
        lambda messages: search.mark(messages), message_schema(**_MATCH_FIELDS)
    )
    return corpus.cut(search.marked_spans, matches)


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove the spans from :func:`find_duplicate_substrings`; drop documents with no words left."""
    return to_documents(find_duplicate_substrings(docs, min_bytes), docs)


class _Segments(NamedTuple):
    """Runs of ``widths`` consecutive windows that share an anchor, and therefore a shard."""

    starts: np.ndarray
    widths: np.ndarray
    anchors: np.ndarray

    def where(self, selector: np.ndarray) -> "_Segments":
        return _Segments(*(field[selector] for field in self))


@dataclass(frozen=True)
class _SubstringSearch:
    """The executor-side steps of the duplicate substring search."""

    min_bytes: int
    shards: int
    hot_count: int

    @property
    def anchor_words(self) -> int:
        """The length of an anchor's substring, in 8-byte words."""
        return min(max(self.min_bytes // 16, 1), 3)

    @property
    def widest(self) -> int:
        """The maximum segment width: how many windows can contain the same anchor substring."""
        return self.min_bytes - 8 * self.anchor_words + 1

    def segments(self, text: Ragged) -> _Segments:
        """Group all windows of the texts into segments."""
        is_window = text.fits(self.min_bytes)
        chunks = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
        ]
        for start in range(0, len(text.values) - self.min_bytes + 1, _HASHED_BYTES):
            anchors = self._anchors(
                text.values[start : start + _HASHED_BYTES + self.min_bytes - 1]
            )
            anchors = (anchors | 1) * is_window[start : start + len(anchors)]
            runs = run_offsets(anchors)
            chunks.append((start + runs[:-1], np.diff(runs), anchors[runs[:-1]]))
        runs = _Segments(*map(np.concatenate, zip(*chunks)))
        runs = runs.where(runs.anchors != 0)

        # Cap the segment width, since a run of one anchor is unbounded in periodic text.
        n_splits = -(-runs.widths // self.widest)
        offsets = concat_ranges(np.zeros_like(n_splits), n_splits) * self.widest
        starts, widths, anchors = (np.repeat(field, n_splits) for field in runs)
        widths = np.minimum(widths - offsets, self.widest)
        return _Segments(starts + offsets, widths, splitmix64(anchors))

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        word_hashes = splitmix64(sliding_uint64(data))
        n_substrings = len(data) - 8 * self.anchor_words + 1
        hashes = word_hashes[:n_substrings]
        for word in range(1, self.anchor_words):
            hashes = (
                hashes * 0x9E3779B97F4A7C15
                + word_hashes[8 * word : 8 * word + n_substrings]
            )
        covered = 1
        while covered < self.widest:
            step = min(covered, self.widest - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes

    def send(self, block: Block, responses: pa.Table) -> list[pa.Table]:
        """Build messages for a block's distinct candidate segments, and matches for duplicates."""
        segments = self.segments(block.text)
        counts = read_count_responses(segments.anchors, responses, "counts")
        regular = segments.where((counts > 1) & (counts <= self.hot_count))
        regular, regular_texts, regular_matches = self._distinct(block, regular)

        hot, _, hot_matches = self._distinct(
            block, segments.where(counts > self.hot_count)
        )
        starts = concat_ranges(hot.starts, hot.widths)
        windows = _Segments(
            starts, np.ones_like(starts), np.repeat(hot.anchors, hot.widths)
        )
        windows, window_texts, window_matches = self._distinct(block, windows)
        windows = windows._replace(anchors=hash_bytes(window_texts))

        return [
            self._parcels(block, regular, regular_texts),
            self._parcels(block, windows, window_texts),
            regular_matches,
            hot_matches,
            window_matches,
        ]

    def _distinct(
        self, block: Block, segments: _Segments
    ) -> tuple[_Segments, pa.Array, pa.Table]:
        """Deduplicate segments; return first occurrences, their bytes, and matches for the rest."""
        sizes = segments.widths + self.min_bytes - 1
        max_size = sizes.max(initial=1)
        lookahead = sliding_window_view(
            np.pad(block.text.values, (0, max_size)), max_size
        )
        data = lookahead[segments.starts][np.arange(max_size) < sizes[:, None]]
        texts = Ragged(data, lengths_to_offsets(sizes)).to_binary()
        codes = factorize(texts)
        first_indices = first_occurrence_indices(codes)

        original_starts = segments.starts[first_indices][codes]
        is_duplicate = original_starts != segments.starts
        duplicates = segments.where(is_duplicate)
        original_starts = original_starts[is_duplicate]
        is_later = _lookup_doc_ids(block, original_starts) < _lookup_doc_ids(
            block, duplicates.starts
        )
        targets = np.full(len(original_starts), block.number)
        sources = np.where(is_later, _CONFIRMED_MATCH, original_starts)
        matches = _pack_matches(
            block.number, targets, duplicates.starts, duplicates.widths, sources
        )
        return segments.where(first_indices), texts.take(first_indices), matches

    def _parcels(self, block: Block, segments: _Segments, texts: pa.Array) -> pa.Table:
        return pack_messages(
            block.number,
            assign_shards(segments.anchors, self.shards),
            texts=texts,
            owners=_lookup_doc_ids(block, segments.starts),
            parts=segments.anchors.astype(np.int8),
            starts=segments.starts.astype(np.int32),
        )

    def mark(self, messages: pa.Table) -> pa.Table:
        """Return matches for one shard's windows that also occur in a lower-id document."""
        shard = messages["target"][0].as_py()
        passthrough = messages.filter(pc.is_null(messages["texts"])).select(
            ["target", "origin", *_MATCH_FIELDS]
        )
        messages = messages.filter(pc.is_valid(messages["texts"]))
        texts = pc.list_flatten(messages["texts"]).combine_chunks()
        doc_ids = unpack_field(messages, "owners")
        partition_ids = unpack_field(messages, "parts")

        # Sub-partition the shard on additional anchor bits. Equal windows stay together.
        order = np.argsort(partition_ids, kind="stable")
        partition_offsets = run_offsets(partition_ids[order])
        is_duplicate = np.zeros((len(order), self.widest + 2), bool)
        for start, end in slices(partition_offsets, _SEGMENTS_PER_INDEX):
            batch = order[partition_offsets[start] : partition_offsets[end]]
            is_duplicate[batch, 1:-1] = self._repeated_windows(
                texts.take(batch), doc_ids[batch]
            )

        segments, boundaries = np.nonzero(is_duplicate[:, 1:] != is_duplicate[:, :-1])
        segments = segments[::2]
        run_starts = boundaries[::2]
        run_ends = boundaries[1::2]
        starts = unpack_field(messages, "starts")[segments]
        targets = record_origins(messages, "starts")[segments]
        sources = np.full(len(segments), _CONFIRMED_MATCH)
        matches = _pack_matches(
            shard, targets, starts + run_starts, run_ends - run_starts, sources
        )
        return pa.concat_tables([matches, passthrough.cast(matches.schema)])

    def _repeated_windows(self, texts: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
        """Return a segment-by-window mask of the windows that also occur in a lower-id document."""
        codes = factorize(texts)
        strings = to_byte_arrays(texts.take(first_occurrence_indices(codes)))
        index = RunLengthIndex(strings)
        pointers, lengths = index.matching_statistics(self.min_bytes)
        matched = np.flatnonzero(lengths == self.min_bytes)
        roots = np.arange(len(pointers))
        roots[matched] = pointers[matched]
        roots = find_roots(roots)[matched]

        string_min_ids = np.full(len(strings.lengths), np.iinfo(np.int64).max)
        np.minimum.at(string_min_ids, codes, doc_ids)
        min_ids = np.pad(
            np.repeat(string_min_ids, strings.lengths + 1), (0, self.widest)
        )
        np.minimum.at(min_ids, roots, min_ids[matched])
        min_ids[matched] = min_ids[roots]

        window_min_ids = sliding_window_view(min_ids, self.widest)[index.starts[codes]]
        is_window = (
            np.arange(self.widest) <= (strings.lengths - self.min_bytes)[codes, None]
        )
        return is_window & (window_min_ids < doc_ids[:, None])

    def marked_spans(self, block: Block, matches: pa.Table) -> Spans:
        """Return the byte spans of the windows that ``matches`` flags as duplicates."""
        starts, widths, sources = (
            unpack_field(matches, field) for field in _MATCH_FIELDS
        )
        is_confirmed = sources == _CONFIRMED_MATCH
        is_duplicate = np.zeros(len(block.text.values) + 1, bool)
        is_duplicate[concat_ranges(starts[is_confirmed], widths[is_confirmed])] = True
        copies, originals = (
            concat_ranges(pos[~is_confirmed], widths[~is_confirmed])
            for pos in (starts, sources)
        )
        # Propagate twice, since a copied segment may contain windows that are themselves copies.
        for _ in range(2):
            is_duplicate[copies] = is_duplicate[originals]
        boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False))
        return boundaries[::2], boundaries[1::2] + self.min_bytes - 1


def _lookup_doc_ids(block: Block, positions: np.ndarray) -> np.ndarray:
    ids = block.rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    return ids[block.text.row_at(positions)]


def _pack_matches(origin: int, targets: np.ndarray, *fields: np.ndarray) -> pa.Table:
    return pack_messages(
        origin,
        targets,
        **{name: f.astype(np.int32) for name, f in zip(_MATCH_FIELDS, fields)}
    )


def query_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's removed byte and span counts, and a digest of the remaining bytes."""
    return find_duplicate_substrings(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )

"""Remove exact and near-duplicate paragraphs.

A paragraph is a line of at least five words, compared after ASCII lowercasing. Text is often pasted
into the middle of a line, where line-level matching would miss it. So any repeated span of 50 or
more words also counts as a paragraph, regardless of line boundaries, as does its source span
(:mod:`footfall.llm.passages`). All paragraphs are clustered by :mod:`footfall.llm.banding`, and the
first in each cluster by document id is kept as the canonical paragraph.

Overlapping excerpts can transitively link dissimilar parts of their source into one cluster. So a
source span, and any of its lines in the same document as the canonical paragraph, are removed only
if they are directly similar to the canonical paragraph.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    size,
    struct,
    transform,
    when,
)

from footfall.llm.arrays import (
    first_occurrence_indices,
    hash_bytes,
    split_lines,
    lower_ascii,
    factorize,
    splitmix64,
    window_hashes,
    split_words,
)
from footfall.llm.banding import (
    SHINGLE_WORDS,
    JACCARD_THRESHOLD,
    cluster_paragraphs,
    filter_similar_pairs,
)
from footfall.llm.blocks import Block, BlockedCorpus, Spans, to_documents, retained_text
from footfall.llm.documents import read_documents, stored
from footfall.llm.parcels import unpack_field
from footfall.llm.passages import find_passages
from footfall.operators.lookups import Lookup
from footfall.operators.relational import union_by_name

_PARAGRAPH_SCHEMA = (
    "doc_id long, text_hash long, start long, end long, block long, text_start long, "
    "is_line boolean, is_copy boolean, in_source boolean, paragraph long, text string"
)


@dataclass(frozen=True)
class DeduplicationResult:
    """The removed paragraphs and the remaining text.

    ``removals`` has each removed paragraph's ``doc_id``, byte range (``start`` to ``end``),
    ``cluster`` and canonical document (``kept_in``). ``cut`` is the output of :meth:`BlockedCorpus.cut`.
    """

    removals: DataFrame
    cut: DataFrame


def find_duplicate_paragraphs(
    docs: DataFrame, threshold: float = JACCARD_THRESHOLD
) -> DeduplicationResult:
    """Find duplicates by clustering paragraphs whose five-word shingle sets meet the Jaccard ``threshold``.

    Null texts, empty texts and lines under five words are unchanged. Long texts are not truncated.
    Each input row produces one row in ``cut``. Null ids sort last and ties on id are broken by text
    hash; among duplicate rows, one keeps its paragraphs. Empty input returns no rows.
    """
    blocks = BlockedCorpus(docs)
    paragraphs = stored(
        blocks.apply(_extract_paragraphs, find_passages(blocks), _PARAGRAPH_SCHEMA)
    )
    texts = paragraphs.select("paragraph", "text").where(isnotnull("text"))
    clusters = Lookup(cluster_paragraphs(texts, blocks.count, threshold), ["paragraph"])

    row_key = ["block", "text_start"]
    id_is_null = isnull("doc_id").alias("unnamed")
    sort_key = struct(
        id_is_null, "doc_id", "text_hash", *row_key, "start", "end", "paragraph"
    )
    flag_columns = ["is_line", "is_copy", "in_source"]
    members = clusters.join(paragraphs, "left").select(
        coalesce("cluster", "paragraph").alias("cluster"),
        sort_key.alias("own"),
        *flag_columns,
    )
    cluster_stats = members.groupBy("cluster").agg(
        F.min("own").alias("first"), count("*").alias("n")
    )
    canonical_lookup = Lookup(cluster_stats.where(col("n") > 1).drop("n"), ["cluster"])
    # A passage can match the line that contains it; removing it would delete words from that line.
    same_document = "own.block = first.block AND own.text_start = first.text_start"
    overlaps_canonical = (
        f"{same_document} AND own.start < first.end AND first.start < own.end"
    )
    candidates = canonical_lookup.join(members).where(
        f"is_copy OR NOT ({overlaps_canonical})"
    )
    needs_verification = expr(
        f"in_source AND NOT is_copy AND (NOT is_line OR {same_document})"
        " AND own.paragraph != first.paragraph"
    )
    verify_against = when(needs_verification, col("first.paragraph")).alias("other")
    canonical_doc_id = col("first.doc_id").alias("kept_in")
    removals = stored(
        candidates.select("own.*", "cluster", canonical_doc_id, verify_against)
    )
    removals = _verify_removals(removals, texts, threshold)

    def get_removal_spans(_: Block, rows: pa.Table) -> Spans:
        text_starts = rows["text_start"].to_numpy()
        return (
            text_starts + rows["start"].to_numpy(),
            text_starts + rows["end"].to_numpy(),
        )

    block_removals = removals.select(
        col("block").alias("target"), "text_start", "start", "end"
    )
    removal_report = removals.select("doc_id", "start", "end", "cluster", "kept_in")
    return DeduplicationResult(
        removal_report, blocks.cut(get_removal_spans, block_removals)
    )


def remove_duplicate_paragraphs(
    docs: DataFrame, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Remove duplicate paragraphs and drop documents that are left with no words."""
    return to_documents(find_duplicate_paragraphs(docs, threshold).cut, docs)


def _verify_removals(
    removals: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Return the removals whose ``other`` paragraph is null or meets the similarity threshold."""
    join_keys = ["paragraph", "other"]
    unverified = removals.where(isnotnull("other"))
    if unverified.isEmpty():
        return removals
    similar_pairs = Lookup(
        filter_similar_pairs(unverified.select(*join_keys), texts, threshold), join_keys
    )
    verified = similar_pairs.join(unverified, "left_semi").select(removals.columns)
    return union_by_name(removals.where(isnull("other")), verified)


def _extract_paragraphs(block: Block, parcels: pa.Table) -> pa.Table:
    """Extract a block's lines and passages, with ``text`` set only on the first occurrence of each line or copy."""
    text = lower_ascii(block.text)
    words = split_words(text)

    # Each row is (start word, end word, start byte, end byte), with exclusive ends.
    line_offsets = split_lines(text).offsets
    line_word_offsets = np.searchsorted(words.starts, line_offsets)
    lines = np.column_stack(
        [
            line_word_offsets[:-1],
            line_word_offsets[1:],
            line_offsets[:-1],
            line_offsets[1:],
        ]
    )
    start_words = unpack_field(parcels, "firsts")
    end_words = unpack_field(parcels, "ends")
    passages = np.column_stack(
        [start_words, end_words, words.starts[start_words], words.ends[end_words - 1]]
    )
    copied = unpack_field(parcels, "copied").view(bool)
    spans = np.concatenate([lines, passages])
    span_keys = spans[:, 0] << 32 | spans[:, 1]
    selected = first_occurrence_indices(factorize(span_keys))
    selected = selected[spans[selected, 1] - spans[selected, 0] >= SHINGLE_WORDS]
    start_words, end_words, start_bytes, end_bytes = spans[selected].T
    is_line = selected < len(lines)
    is_copy = np.isin(span_keys[selected], span_keys[len(lines) :][copied])
    source_starts, source_ends = np.sort(passages[~copied, :2], axis=0).T
    in_source = np.searchsorted(source_starts, end_words) > np.searchsorted(
        source_ends, start_words, "right"
    )

    # A paragraph's id is the sum of its shingle hashes; prefix sums keep this cheap for overlapping spans.
    hashes = words.hashes()
    prefix_sums = np.zeros(len(hashes.values) + 1, np.uint64)
    prefix_sums[1:][hashes.fits(SHINGLE_WORDS)] = splitmix64(
        window_hashes(hashes, SHINGLE_WORDS).values
    )
    prefix_sums = np.cumsum(prefix_sums)
    paragraph_ids = (
        prefix_sums[end_words - SHINGLE_WORDS + 1] - prefix_sums[start_words]
    ).view(np.int64)
    texts = [None] * len(paragraph_ids)
    data = text.values.tobytes()
    text_indices = np.flatnonzero(is_line | is_copy)
    for index in text_indices[
        first_occurrence_indices(factorize(paragraph_ids[text_indices]))
    ]:
        texts[index] = data[start_bytes[index] : end_bytes[index]]
    rows = text.row_at(start_bytes)
    return pa.table(
        {
            "doc_id": block.rows["doc_id"].take(rows),
            "text_hash": hash_bytes(block.text.to_binary()).view(np.int64)[rows],
            "start": start_bytes - text.offsets[rows],
            "end": end_bytes - text.offsets[rows],
            "block": np.full(len(rows), block.number),
            "text_start": text.offsets[rows],
            "is_line": is_line,
            "is_copy": is_copy,
            "in_source": in_source,
            "paragraph": paragraph_ids,
            "text": pa.array(texts, pa.binary()).cast(pa.string()),
        }
    )


def query_paragraph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after paragraph deduplication, with removal statistics."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    longest_span = array_max(
        transform("spans", lambda span: span["end"] - span["start"])
    )
    return find_duplicate_paragraphs(docs).cut.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        coalesce(longest_span, lit(0)).alias("longest_span"),
        retained_text().alias("text"),
    )

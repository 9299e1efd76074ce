"""Find duplicate passages and their first occurrences.

Sliding windows of 50 words are counted first, so positions are shuffled only for repeated windows.
Each repeated window is then linked to its earliest occurrence. Adjacent windows whose earliest
occurrences are also adjacent are merged into a passage, which has the same words as its source span.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from footfall.llm.arrays import (
    Ragged,
    hash_bytes,
    lower_ascii,
    run_offsets,
    window_hashes,
    split_words,
)
from footfall.llm.blocks import Block, BlockedCorpus
from footfall.llm.documents import ddl_to_arrow_schema, stored
from footfall.llm.parcels import (
    record_origins,
    pack_messages,
    message_schema,
    read_count_responses,
    assign_shards,
    unpack_field,
)

PASSAGE_WORDS = 50

# Document sort key: null ids sort last, and ties on id are broken by text hash.
_OWNER_FIELDS = {"unnamed": "byte", "ids": "long", "text_hashes": "long"}

# ``places`` are word offsets within a block. ``sources`` also hold the block id in the upper 32 bits.
_LINK_FIELDS = {"places": "int", "sources": "long"}
_POSITION_MASK = (1 << 32) - 1


def find_passages(blocks: BlockedCorpus) -> DataFrame:
    """Return messages with each block's passages as word ranges from ``firsts`` to ``ends`` (exclusive).

    Passages flagged ``copied`` cover every duplicate window; the others are their source spans.
    """
    window_schema = message_schema(keys="long", **_OWNER_FIELDS, **_LINK_FIELDS)
    empty_messages = ddl_to_arrow_schema(window_schema).empty_table()
    num_shards = blocks.count

    def build_window_messages(block: Block, responses: pa.Table) -> pa.Table:
        messages = [empty_messages, *_repeated_windows(block, responses, num_shards)]
        return pa.concat_tables(messages, promote_options="default")

    counts = blocks.count_keys(
        lambda block: window_hashes(_words(block), PASSAGE_WORDS).values
    )
    windows = blocks.apply(build_window_messages, counts, window_schema).groupBy(
        "target"
    )
    links = windows.applyInArrow(
        _link_duplicate_windows, message_schema(**_LINK_FIELDS)
    ).groupBy("target")
    passage_schema = message_schema(firsts="long", ends="long", copied="byte")
    return stored(links.applyInArrow(_merge_windows_into_passages, passage_schema))


def _words(block: Block) -> Ragged:
    return split_words(lower_ascii(block.text)).hashes()


def _repeated_windows(
    block: Block, responses: pa.Table, num_shards: int
) -> list[pa.Table]:
    """Build messages with each repeated window's first occurrence in the block, and links to it from later ones."""
    words = _words(block)
    keys = window_hashes(words, PASSAGE_WORDS).values
    is_repeated = read_count_responses(keys, responses, "counts") > 1
    keys = keys[is_repeated]
    positions = np.flatnonzero(words.fits(PASSAGE_WORDS))[is_repeated]
    ids = block.rows["doc_id"]
    rows = words.row_at(positions)
    doc_sort_keys = {
        "unnamed": ids.is_null().to_numpy().astype(np.int8)[rows],
        "ids": ids.fill_null(0).to_numpy()[rows],
        "text_hashes": hash_bytes(block.text.to_binary()).view(np.int64)[rows],
    }
    sources = positions[
        _find_earliest_per_key(keys, *doc_sort_keys.values(), positions)
    ]
    is_first = sources == positions
    positions = positions.astype(np.int32)
    sources = block.number << 32 | sources[~is_first]

    fields = {"keys": keys.view(np.int64), **doc_sort_keys, "places": positions}
    fields = {name: values[is_first] for name, values in fields.items()}
    local_targets = np.full(len(sources), block.number)
    return [
        pack_messages(
            block.number, assign_shards(keys[is_first], num_shards), **fields
        ),
        pack_messages(
            block.number, local_targets, places=positions[~is_first], sources=sources
        ),
    ]


def _find_earliest_per_key(keys: np.ndarray, *sort_keys: np.ndarray) -> np.ndarray:
    """For each record, return the index of the first record with the same key, ordered by ``sort_keys``."""
    order = np.lexsort([*reversed(sort_keys), keys])
    group_offsets = run_offsets(keys[order])
    earliest = np.empty_like(order)
    earliest[order] = np.repeat(order[group_offsets[:-1]], np.diff(group_offsets))
    return earliest


def _link_duplicate_windows(parcels: pa.Table) -> pa.Table:
    """Link a shard's duplicate windows to their earliest occurrences. Intra-block links pass through unchanged."""
    shard = parcels["target"][0].as_py()
    local_links = parcels.filter(pc.is_null(parcels["keys"])).select(
        ["target", "origin", *_LINK_FIELDS]
    )
    parcels = parcels.filter(pc.is_valid(parcels["keys"]))
    block_ids = record_origins(parcels, "places")
    offsets = unpack_field(parcels, "places")
    positions = block_ids << 32 | offsets
    sources = positions[
        _find_earliest_per_key(
            *[unpack_field(parcels, name) for name in ("keys", *_OWNER_FIELDS)],
            positions
        )
    ]
    is_duplicate = sources != positions
    links = pack_messages(
        shard,
        block_ids[is_duplicate],
        places=offsets[is_duplicate],
        sources=sources[is_duplicate],
    )
    return pa.concat_tables([links, local_links.cast(links.schema)])


def _merge_windows_into_passages(links: pa.Table) -> pa.Table:
    """Merge a block's linked windows into passages, and emit each to both this block and its source block."""
    block_id = links["target"][0].as_py()
    positions = block_id << 32 | unpack_field(links, "places").astype(np.int64)
    order = np.argsort(positions)
    positions = positions[order]
    sources = unpack_field(links, "sources")[order]
    # The first occurrence within this block may itself link to a source in another block.
    parent_indices = np.minimum(np.searchsorted(positions, sources), len(positions) - 1)
    sources = np.where(
        positions[parent_indices] == sources, sources[parent_indices], sources
    )
    # In periodic text a window can overlap its source. Skip it to preserve the source's words.
    is_disjoint = np.abs(positions - sources) >= PASSAGE_WORDS
    positions = positions[is_disjoint]
    sources = sources[is_disjoint]

    indices = np.arange(len(positions))
    segment_offsets = run_offsets(positions - indices)
    runs = Ragged(
        positions, np.union1d(segment_offsets, run_offsets(sources - indices))
    )
    # Periodic text starts a new run every period. The runs containing these windows suffice to cover all words.
    relative_indices = indices - np.repeat(
        segment_offsets[:-1], np.diff(segment_offsets)
    )
    covering_windows = np.union1d(
        indices[relative_indices % (PASSAGE_WORDS - 1) == 0], segment_offsets[1:] - 1
    )
    covering_runs = np.unique(runs.row_at(covering_windows))
    run_starts = runs.offsets[covering_runs]
    lengths = runs.lengths[covering_runs] + PASSAGE_WORDS - 1

    spans = np.column_stack(
        [
            np.concatenate([positions[run_starts], sources[run_starts]]),
            np.tile(lengths, 2),
        ]
    )
    spans, first_indices = np.unique(spans, axis=0, return_index=True)
    starts = spans[:, 0] & _POSITION_MASK
    copied = (first_indices < len(run_starts)).view(np.int8)
    return pack_messages(
        block_id,
        spans[:, 0] >> 32,
        firsts=starts,
        ends=starts + spans[:, 1],
        copied=copied,
    )

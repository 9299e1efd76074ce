"""Near-duplicate detection with SimHash and a meet-in-the-middle Hamming search.

Two fingerprints are within a radius of each other only if their Hamming balls of half that radius,
rounded up, intersect. Every distinct fingerprint therefore emits all variants in its ball, equal
variants are grouped, and the colliding fingerprints are verified.

A ball of radius 2 has 2,081 variants, so only their prefixes are expanded before the shuffle.
Variants with the same prefix form a cell. A fingerprint emits one row per cell that its ball
intersects, and the task processing the cell expands the remaining bits. A cell that is oversized,
due to corpus size or skew from near duplicates, is split on a longer prefix until it fits.
"""

from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    struct,
)

from footfall.llm.arrays import find_roots, run_offsets
from footfall.llm.documents import (
    DOCUMENT_KEY,
    Columns,
    document_key_columns,
    map_text_batches,
    read_documents,
    stored,
)
from footfall.operators.components import connected_components
from footfall.operators.lookups import Lookup
from footfall.operators.relational import union_by_name

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
SEED = 42

# The maximum number of variants that a task expands and sorts at once, at about 30 bytes each.
VARIANTS_PER_CELL = 4 << 20

_FIRST_BITS, _FURTHER_BITS = 8, 4


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bits set in over half of the shingles' XXH64 hashes, as a signed integer.

    The text is ASCII-lowercased and repeated shingles count each time. A text with too few words
    forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, 1 << 15), "<u8")):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * bit_counts.astype(np.int64) - len(batch)
    return int(np.packbits(bit_votes > 0).view("<i8")[0])


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return each document's key, ``fingerprint``, ``component_id`` and ``is_first``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits. Each connected
    component is identified by its minimum document id, and ``is_first`` flags the row with that id.

    Null and empty texts have fingerprint 0 and are linked as usual. Long texts are not truncated.
    There is one output row per input row. Null ids sort last, ties are broken by text hash, and
    rows with the same id and text get the same ``is_first``. Empty input returns no rows.
    """

    def compute_fingerprints(texts: pa.Array) -> Columns:
        text_bytes = texts.cast(pa.large_binary()).to_pylist()
        return {"fingerprint": [simhash(text, shingle_words) for text in text_bytes]}

    fingerprints = stored(
        map_text_batches(
            docs.select(*document_key_columns(), "text"),
            compute_fingerprints,
            "fingerprint long",
        )
    )
    components = connected_components(find_hamming_edges(fingerprints, radius))
    component_lookup = Lookup(
        components.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    )
    labelled_docs = component_lookup.join(fingerprints, "left").withColumns(
        {
            "component": coalesce("component", "fingerprint"),
            "rank": struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY),
        }
    )
    component_stats = labelled_docs.groupBy("component").agg(
        F.min("rank").alias("first"), count("*").alias("n")
    )
    representatives = Lookup(
        component_stats.where(col("n") > 1).drop("n"), ["component"]
    )
    min_rank = coalesce("first", "rank")
    return representatives.join(labelled_docs, "left").select(
        *DOCUMENT_KEY,
        "fingerprint",
        min_rank["doc_id"].alias("component_id"),
        (min_rank == col("rank")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep the first row of each component, with all its columns. Duplicate rows are kept once."""
    key_counts = (
        find_near_duplicates(docs, shingle_words, radius)
        .groupBy(*DOCUMENT_KEY, "is_first")
        .count()
    )
    duplicates = Lookup(
        key_counts.where(~col("is_first") | (col("count") > 1)), DOCUMENT_KEY
    )
    flagged = duplicates.join(
        docs.select(*document_key_columns(), struct("*").alias("document")), "left"
    )
    deduplicated = flagged.where(isnull("is_first"))
    if not duplicates.rows.where("is_first").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.where("is_first").dropDuplicates(DOCUMENT_KEY)
        )
    return deduplicated.select("document.*")


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    max_cell_variants: int = VARIANTS_PER_CELL,
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within ``radius``."""
    half_radius = (radius + 1) // 2
    flips_left = half_radius - bit_count(col("variant").bitwiseXOR(col("fingerprint")))
    prefix_variants = fingerprints.select(
        "fingerprint", col("fingerprint").alias("variant")
    ).distinct()
    prefix_bits, step, edges = 0, _FIRST_BITS, []
    while True:
        prefix_bits += step
        masks = (
            (_hamming_ball_masks(step, half_radius) << (64 - prefix_bits))
            .view(np.int64)
            .tolist()
        )
        mask = explode(array(*[lit(mask).cast("long") for mask in masks]))
        prefix_variants = (
            stored(prefix_variants)
            .withColumn("mask", mask)
            .select(
                "fingerprint", col("variant").bitwiseXOR(col("mask")).alias("variant")
            )
            .where(flips_left >= 0)
            .withColumn("cell", shiftrightunsigned("variant", 64 - prefix_bits))
        )
        ball_sizes = [
            sum(comb(64 - prefix_bits, n) for n in range(flips + 1))
            for flips in range(half_radius + 1)
        ]
        cell_sizes = prefix_variants.groupBy("cell").agg(
            F.sum(lit(ball_sizes)[flips_left]).alias("variants")
        )
        should_split = (col("variants") > max_cell_variants) & lit(prefix_bits < 64)
        oversized = Lookup(cell_sizes.where(should_split).select("cell"), ["cell"])
        cells = oversized.join(prefix_variants, "left_anti").groupBy("cell")
        find_edges = partial(
            _find_cell_edges, free_bits=64 - prefix_bits, radius=radius
        )
        edges.append(
            cells.applyInArrow(
                lambda rows: find_edges(rows), "source long, target long"
            )
        )
        if oversized.rows.isEmpty():
            return union_by_name(*edges)
        prefix_variants = oversized.join(prefix_variants, "left_semi")
        step = _FURTHER_BITS


def _hamming_ball_masks(n_bits: int, radius: int) -> np.ndarray:
    """Return every mask that flips at most ``radius`` of the lowest ``n_bits`` bits."""
    bit_masks = [1 << bit for bit in range(n_bits)]
    masks = [
        sum(subset) for n in range(radius + 1) for subset in combinations(bit_masks, n)
    ]
    return np.array(masks, np.uint64)


def _find_cell_edges(rows: pa.Table, free_bits: int, radius: int) -> pa.Table:
    """Expand one cell's variants, verify the collisions and return their spanning forest."""
    fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
    prefix_variants = rows["variant"].to_numpy().view(np.uint64)
    variants, row_indices = _find_variant_collisions(
        fingerprints, prefix_variants, free_bits, (radius + 1) // 2
    )

    # Any pair within the radius shares a variant at most radius // 2 bits from one of the two. All
    # fingerprints that emit that variant are then within the radius of the one nearest to it.
    order = np.lexsort(
        [np.bitwise_count(variants ^ fingerprints[row_indices]), variants]
    )
    row_indices = row_indices[order]
    group_offsets = run_offsets(variants[order])
    nearest = np.repeat(row_indices[group_offsets[:-1]], np.diff(group_offsets))
    pairs = np.unique(nearest.astype(np.int64) * len(fingerprints) + row_indices)
    sources, targets = np.divmod(pairs, len(fingerprints))
    within_radius = (
        np.bitwise_count(fingerprints[sources] ^ fingerprints[targets]) <= radius
    )

    roots = _label_components(
        len(fingerprints), sources[within_radius], targets[within_radius]
    )
    non_roots = np.flatnonzero(fingerprints[roots] != fingerprints)
    signed = fingerprints.view(np.int64)
    return pa.table({"source": signed[non_roots], "target": signed[roots[non_roots]]})


def _find_variant_collisions(
    fingerprints: np.ndarray,
    prefix_variants: np.ndarray,
    free_bits: int,
    half_radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each occurrence of a shared variant and the index of the fingerprint emitting it."""
    flips = np.bitwise_count(fingerprints ^ prefix_variants)
    variants, row_indices = [], []
    for n_flips in np.unique(flips).tolist():
        indices = np.flatnonzero(flips == n_flips)
        masks = _hamming_ball_masks(free_bits, half_radius - n_flips)
        variants.append((prefix_variants[indices, None] ^ masks).ravel())
        row_indices.append(np.repeat(indices.astype(np.int32), len(masks)))
    variants = np.concatenate(variants)
    row_indices = np.concatenate(row_indices)
    order = np.argsort(variants)
    sorted_variants = np.sort(variants)
    ties = np.flatnonzero(sorted_variants[1:] == sorted_variants[:-1])
    collisions = order[np.union1d(ties, ties + 1)]
    return variants[collisions], row_indices[collisions]


def _label_components(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node with the minimum node index in its connected component."""
    labels = np.arange(n_nodes)
    while (labels[sources] != labels[targets]).any():
        endpoint_labels = labels[sources], labels[targets]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        labels = find_roots(labels)
    return labels


def query_simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate component."""
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return find_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", hex_fingerprint, "component_id"
    )

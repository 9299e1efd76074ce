"""Near-duplicate paragraph clustering using MinHash LSH and exact Jaccard verification.

Paragraphs whose signatures match in a band share a bucket. Each bucket is verified in one task,
which emits only the edges that merge distinct clusters. Oversized buckets are first verified in
random slices. Slices from different bands overlap, so a large group of near-duplicates merges
into one cluster at linear cost. Any members still unconnected are then verified across pairs of
slices, so the clusters are the same as if every candidate pair had been compared.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import count
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from footfall.llm.arrays import (
    Ragged,
    to_byte_arrays,
    first_occurrence_indices,
    factorize,
    splitmix64,
    window_hashes,
    split_words,
)
from footfall.llm.blocks import Block, BlockedCorpus
from footfall.llm.documents import (
    BATCH_BYTES,
    ddl_to_arrow_schema,
    split_batches,
    stored,
)
from footfall.llm.parcels import (
    pack_messages,
    message_schema,
    read_count_responses,
    assign_shards,
    unpack_field,
)
from footfall.operators.components import connected_components
from footfall.operators.lookups import Lookup
from footfall.operators.relational import union_by_name

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8
TARGET_RECALL = 0.999
MAX_HASHES = 64

# Target number of members per bucket slice. Slices of long paragraphs hold fewer.
MEMBERS_PER_SLICE = 512
_MEMBER_BYTES = 4096


class BandConfig(NamedTuple):
    """LSH banding parameters: ``count`` bands of ``rows`` hashes each."""

    count: int
    rows: int

    def collision_chance(self, similarity: float | np.ndarray) -> float | np.ndarray:
        return 1 - (1 - similarity**self.rows) ** self.count


def tune_bands(
    threshold: float, recall: float = TARGET_RECALL, max_hashes: int = MAX_HASHES
) -> BandConfig:
    """Choose the banding that reaches ``recall`` at the threshold and minimizes false positives."""
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    configs = []
    for rows in count(1):
        bands = BandConfig(ceil(log(1 - recall) / log(1 - threshold**rows)), rows)
        if configs and bands.count * rows > max_hashes:
            below_threshold = np.linspace(0, threshold)
            return min(
                configs,
                key=lambda config: config.collision_chance(below_threshold).sum(),
            )
        configs.append(bands)


def cluster_paragraphs(
    paragraphs: DataFrame,
    num_shards: int,
    threshold: float = JACCARD_THRESHOLD,
    slice_members: int = MEMBERS_PER_SLICE,
) -> DataFrame:
    """Map each near-duplicate ``paragraph`` to the smallest hash in its cluster, as ``cluster``.

    Input rows need a ``paragraph`` hash and a ``text`` of at least five words, and may contain
    duplicates. The paragraph with the smallest hash in each cluster is omitted from the result.
    """
    members = stored(
        _find_candidate_buckets(paragraphs, tune_bands(threshold), num_shards)
    )
    candidates = Lookup(members.select("paragraph").distinct(), ["paragraph"])
    texts = stored(candidates.narrow(paragraphs).dropDuplicates(["paragraph"]))
    weight = (1 + octet_length("text") / _MEMBER_BYTES) / slice_members
    members = members.join(
        texts.select("paragraph", weight.alias("weight")), "paragraph"
    )
    members = stored(members)

    slices = _split_into_slices(members, ["bucket"])
    edges = _verify_candidates(
        slices, texts.withColumn("cluster", col("paragraph")), threshold
    )
    clusters = _assign_clusters(edges)
    oversized_buckets = Lookup(
        slices.where(col("slices") > 1).select("bucket").distinct(), ["bucket"]
    )
    if oversized_buckets.rows.isEmpty():
        return clusters

    members = oversized_buckets.join(members, "left_semi")
    texts = texts.join(members, "paragraph", "left_semi").join(
        clusters, "paragraph", "left"
    )
    texts = stored(texts.withColumn("cluster", coalesce("cluster", "paragraph")))
    extra_edges = _verify_candidates(
        _build_unresolved_slice_pairs(members, texts, threshold), texts, threshold
    )
    return (
        clusters
        if extra_edges.isEmpty()
        else _assign_clusters(union_by_name(edges, extra_edges))
    )


def filter_similar_pairs(
    pairs: DataFrame, paragraphs: DataFrame, threshold: float
) -> DataFrame:
    """Keep the ``(paragraph, other)`` pairs that meet the threshold directly, not transitively."""
    exact_threshold = Fraction(threshold).limit_denominator(10**6)

    def is_similar(*texts: bytes) -> bool:
        return any(
            _generate_edges(
                [{"cluster": i, "text": text} for i, text in enumerate(texts)],
                exact_threshold,
            )
        )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = map(
                is_similar, batch["own"].to_pylist(), batch["theirs"].to_pylist()
            )
            yield batch.select(["paragraph", "other"]).filter(
                pa.array(mask, pa.bool_())
            )

    paragraph_ids = pairs.select(
        explode(array("paragraph", "other")).alias("paragraph")
    )
    texts = (
        Lookup(paragraph_ids, ["paragraph"])
        .narrow(paragraphs)
        .dropDuplicates(["paragraph"])
    )
    texts = Lookup(texts.select("paragraph", col("text").cast("binary")), ["paragraph"])
    with_left_text = texts.join(pairs).selectExpr(
        "paragraph AS one", "text AS own", "other AS paragraph"
    )
    with_both_texts = texts.join(with_left_text).selectExpr(
        "one AS paragraph", "paragraph AS other", "own", "text AS theirs"
    )
    return with_both_texts.mapInArrow(verify_pairs, "paragraph long, other long")


def _hash_shingles(text: Ragged) -> Ragged:
    return window_hashes(split_words(text).hashes(), SHINGLE_WORDS)


def _find_candidate_buckets(
    paragraphs: DataFrame, bands: BandConfig, num_shards: int
) -> DataFrame:
    """Return ``(bucket, paragraph)`` rows for LSH buckets with multiple distinct paragraphs."""
    multipliers = (
        np.random.default_rng(0).integers(1 << 32, size=bands, dtype=np.uint32) | 1
    )

    def compute_buckets(texts: pa.Array) -> np.ndarray:
        shingles = _hash_shingles(to_byte_arrays(texts))
        hashes = shingles.values.astype(np.uint32)
        buckets = np.zeros((bands.count, len(texts)), np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            min_hashes = np.minimum.reduceat(hashes * multiplier, shingles.offsets[:-1])
            buckets[band] = splitmix64(buckets[band] + min_hashes + multiplier)
        return buckets.ravel()

    def emit_bucket_messages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            buckets = compute_buckets(batch["text"])
            members = np.tile(batch["paragraph"].to_numpy(), bands.count)
            is_first, collides = _flag_collisions(buckets, members)
            # Route only each bucket's first member by bucket key. Salt the rest to avoid skew.
            shard_keys = np.where(
                is_first, buckets, splitmix64(members.view(np.uint64) + buckets)
            )
            fields = {"buckets": buckets.view(np.int64), "members": members}
            messages = pack_messages(
                0,
                assign_shards(shard_keys, num_shards),
                **fields,
                collides=collides.view(np.int8)
            )
            yield from messages.to_batches()

    def find_collisions(messages: pa.Table) -> pa.Table:
        buckets = unpack_field(messages, "buckets")
        members = unpack_field(messages, "members")
        collides = _flag_collisions(buckets, members)[1] | unpack_field(
            messages, "collides"
        ).view(bool)
        return pa.table({"bucket": buckets[collides], "paragraph": members[collides]})

    schema = message_schema(buckets="long", members="long", collides="byte")
    by_shard = paragraphs.mapInArrow(emit_bucket_messages, schema).groupBy("target")
    return by_shard.applyInArrow(
        find_collisions, "bucket long, paragraph long"
    ).distinct()


def _flag_collisions(
    buckets: np.ndarray, members: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for each bucket's first record and for records in multi-paragraph buckets."""
    bucket_codes = factorize(buckets)
    first_indices = first_occurrence_indices(bucket_codes)[bucket_codes]
    has_collision = np.bincount(bucket_codes, members != members[first_indices]) > 0
    return first_indices == np.arange(len(first_indices)), has_collision[bucket_codes]


def _split_into_slices(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition each key's ``paragraphs`` into as many ``slices`` as their weight requires."""
    slice_counts = members.groupBy(*keys).agg(F.ceil(F.sum("weight")).alias("slices"))
    oversized_keys = Lookup(slice_counts.where(col("slices") > 1), keys)
    with_slice_counts = oversized_keys.join(members, "left").fillna(1, ["slices"])
    slice_id = pmod(xxhash64("bucket", "paragraph"), "slices").alias("slice")
    paragraph_list = sort_array(collect_list("paragraph")).alias("paragraphs")
    return stored(
        with_slice_counts.groupBy(*keys, "slices", slice_id).agg(paragraph_list)
    )


def _build_unresolved_slice_pairs(
    members: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Build the slice pairs that cover every edge an oversized bucket may still be missing.

    Each pair is returned as one paragraph list. Members of a bucket's largest cluster are
    ``settled`` and need no edges among themselves. The smaller paragraph of an edge must be
    ``central`` (``reach >= size``), while the larger one need not be.
    """
    with_bounds = texts.drop("text").join(
        _compute_size_bounds(texts, threshold), "paragraph"
    )
    members = members.join(with_bounds, "paragraph")
    members = stored(members.withColumn("central", col("reach") >= col("size")))
    cluster_stats = members.groupBy("bucket", "cluster").agg(
        F.count("*").alias("count"),
        F.min(when(col("central"), col("size"))).alias("size"),
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        F.max(struct("count", "cluster")).alias("largest"),
        F.min("size").alias("least_central"),
    )
    members = (
        Lookup(bucket_stats, ["bucket"]).join(members).where("reach >= least_central")
    )
    members = members.withColumn("settled", col("cluster") == col("largest.cluster"))

    slices = _split_into_slices(members, ["bucket", "settled", "central"])
    slice_struct = struct("settled", "central", "slice", "paragraphs")
    left, right = (
        slices.select("bucket", slice_struct.alias(name)) for name in ("one", "other")
    )
    unsettled_pairs = left.where("one.central AND NOT one.settled").join(
        right, "bucket"
    )
    unsettled_noncentral = right.where("NOT other.central AND NOT other.settled")
    return union_by_name(
        unsettled_pairs.where("NOT other.central OR one <= other"),
        left.where("one.central AND one.settled").join(unsettled_noncentral, "bucket"),
    ).selectExpr(
        "sort_array(array_union(one.paragraphs, other.paragraphs)) AS paragraphs"
    )


def _compute_size_bounds(texts: DataFrame, threshold: float) -> DataFrame:
    """Compute each paragraph's shingle set ``size`` and the largest size it can match (``reach``).

    Sets of sizes m and n meet the threshold t only if they share at least t (m + n) / (1 + t)
    elements, and shingles unique to one paragraph cannot contribute to that overlap.
    """
    corpus = BlockedCorpus(texts.select(col("paragraph").alias("doc_id"), "text"))

    def compute_bounds(block: Block, responses: pa.Table) -> pa.Table:
        shingles = _hash_shingles(block.text)
        row_indices = shingles.rows()
        size = np.bincount(
            row_indices[
                first_occurrence_indices(
                    factorize(shingles.values.view(np.int64) + row_indices)
                )
            ]
        )
        is_unique = read_count_responses(shingles.values, responses, "counts") == 1
        max_overlap = size - Ragged(is_unique, shingles.offsets).reduce()
        max_match_size = (
            np.floor(max_overlap * (1 + threshold) / threshold + 1e-6).astype(np.int64)
            - size
        )
        return pa.table(
            {"paragraph": block.rows["doc_id"], "size": size, "reach": max_match_size}
        )

    shingle_counts = corpus.count_keys(lambda block: _hash_shingles(block.text).values)
    return corpus.apply(
        compute_bounds, shingle_counts, "paragraph long, size long, reach long"
    )


def _verify_candidates(
    groups: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Verify each distinct group of ``paragraphs`` and return edges between matching clusters."""
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    schema = "source long, target long"
    arrow_schema = ddl_to_arrow_schema(schema)

    def verify_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                edge
                for group in batch["members"]
                for edge in _generate_edges(group.as_py(), exact_threshold)
            ]
            yield pa.RecordBatch.from_pylist(edges, arrow_schema)

    distinct_groups = (
        groups.select("paragraphs").where(F.size("paragraphs") > 1).distinct()
    )
    members = distinct_groups.select(
        xxhash64("paragraphs").alias("group"), explode("paragraphs").alias("paragraph")
    )
    member = struct("cluster", col("text").cast("binary").alias("text"))
    grouped = members.join(texts, "paragraph").groupBy("group")
    return stored(
        grouped.agg(collect_list(member).alias("members")).mapInArrow(
            verify_groups, schema
        )
    )


def _generate_edges(members: list[dict], threshold: Fraction) -> Iterator[dict]:
    """Run incremental single-linkage clustering on the members, yielding one edge per merge."""
    shingle_ids, clusters, parents = {}, {}, {}
    numerator, denominator = threshold.as_integer_ratio()
    for member in members:
        words = member["text"].split()
        shingles = zip(*[words[offset:] for offset in range(SHINGLE_WORDS)])
        indices = [
            shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in shingles
        ]
        mask = np.zeros(len(shingle_ids), bool)
        mask[indices] = True
        bitset = int.from_bytes(np.packbits(mask, bitorder="little"), "little")

        root = member["cluster"]
        while root in parents:
            root = parents[root]
        bitsets = clusters.pop(root, [])
        for other_root, other_bitsets in list(clusters.items()):
            for other in other_bitsets:
                if (
                    denominator * (bitset & other).bit_count()
                    >= numerator * (bitset | other).bit_count()
                ):
                    yield {"source": root, "target": other_root}
                    parents[other_root], bitsets = (
                        root,
                        clusters.pop(other_root) + bitsets,
                    )
                    break
        clusters[root] = [*bitsets, bitset]


def _assign_clusters(edges: DataFrame) -> DataFrame:
    return connected_components(edges).toDF("paragraph", "cluster")

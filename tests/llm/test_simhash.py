import random
from itertools import combinations

import pytest
import xxhash

from footfall.llm import simhash
from tests.llm.corpus import (
    to_sorted_tuples,
    with_clashing_columns,
    documents,
    edge_case_documents,
    generate_text,
    replace_word,
    split_words,
)


def reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[pos : pos + 3] for pos in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(fingerprints, radius):
    pairs = combinations(fingerprints, 2)
    return [
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]


def cluster_brute_force(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct = {fingerprint for _, fingerprint in fingerprints}
    components = find_connected_components(
        distinct, find_pairs_within_radius(distinct, 3)
    )
    for doc_id, fingerprint in fingerprints:
        member_ids = [
            id_
            for id_, candidate in fingerprints
            if candidate in components[fingerprint] and id_ is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def generate_random_walk_fingerprints(seed):
    """Generate fingerprints from random walks that flip one to five bits per step."""
    rng, fingerprints = random.Random(seed), set()
    for _ in range(25):
        value = rng.getrandbits(64)
        bits = rng.choice([range(64), range(52, 64), range(10)])
        for _ in range(12):
            value ^= sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 5)))
            fingerprints.add(value - 2**63)
    return fingerprints


@pytest.mark.parametrize(
    "radius, cell_variants", [(3, 10**6), (3, 5000), (4, 10**6), (1, 10**6)]
)
def test_hamming_edge_components_match_all_pairs_comparison(
    spark, radius, cell_variants
):
    fingerprints = generate_random_walk_fingerprints(radius)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = simhash.find_hamming_edges(fingerprints_df, radius, cell_variants).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def make_near_duplicates():
    original = generate_text("original", 600)
    return [(100 + n, replace_word(original, 7 * n, "changed")) for n in range(40)]


def test_edge_case_components_match_brute_force(spark):
    rows = edge_case_documents() + make_near_duplicates()
    results = simhash.find_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    unsigned_rows = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in results
    ]
    assert to_sorted_tuples(unsigned_rows) == to_sorted_tuples(
        cluster_brute_force(rows)
    )
    assert len({row.fingerprint for row in results if row.component_id == 100}) > 5


def test_keeps_one_row_per_component(spark):
    first, second, third = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (3, first),
        (3, first),
        (4, first.upper()),
        (None, first),
        (None, second),
        (3, third),
    ]
    docs = with_clashing_columns(documents(spark, [*rows, (6, ""), (5, None)]))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(3, first), (None, second), (3, third), (5, None)]
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(expected)


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0


def test_sample_matches_brute_force(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in cluster_brute_force(rows)
    ]
    assert to_sorted_tuples(
        simhash.query_simhash_components(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)

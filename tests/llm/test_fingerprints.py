import random
from collections import Counter
from itertools import combinations

import xxhash
from pyspark.sql.functions import col

from footfall.llm import fingerprints
from tests.llm.corpus import (
    to_sorted_tuples,
    with_clashing_columns,
    documents,
    edge_case_documents,
    generate_text,
    split_words,
)


def reference_kmer_tuples(text):
    """Yield each slot's two lowest-hash (k-mer, occurrence) pairs in text order, by brute force."""
    words = split_words(text)
    occurrences = Counter()
    hashed_kmers = []
    for position in range(max(len(words) - 1, 1)):
        kmer = tuple(words[position : position + 2])
        kmer_hash = 42
        for word in kmer:
            kmer_hash = xxhash.xxh64_intdigest(word.encode(), kmer_hash)
        if occurrences[kmer]:
            kmer_hash = xxhash.xxh64_intdigest(
                (kmer_hash >> 32 << 32).to_bytes(8, "little"), 42
            )
            kmer_hash = xxhash.xxh64_intdigest(
                occurrences[kmer].to_bytes(4, "little"), kmer_hash
            )
        hashed_kmers.append((position, kmer_hash >> 32, (kmer, occurrences[kmer])))
        occurrences[kmer] += 1
    for slot in range(64):
        lowest = sorted(
            hashed_kmers, key=lambda entry: (entry[1] - 2**31 - slot * 2**26) % 2**32
        )[:2]
        yield tuple(indexed_kmer for _, _, indexed_kmer in sorted(lowest))


def collect_fingerprints(spark, texts):
    rows = fingerprints.fingerprint_texts(documents(spark, enumerate(texts))).collect()
    return [row.fingerprint for row in sorted(rows)]


def compare_positions(left, right):
    return [a == b for a, b in zip(left, right, strict=True)]


def test_slot_matches_agree_with_reference_kmer_tuples(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 60))) for _ in range(30)]
    texts += [text for _, text in edge_case_documents()]
    references = [list(reference_kmer_tuples(text)) for text in texts]
    for (left, left_ref), (right, right_ref) in combinations(
        zip(collect_fingerprints(spark, texts), references), 2
    ):
        assert compare_positions(left, right) == compare_positions(left_ref, right_ref)


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    words = generate_text(1, 3000).split()
    replacements = generate_text(2, 3000, "bb").split()
    versions = [words[: 3000 - n] + replacements[:n] for n in (0, 150, 750, 1800, 3000)]
    versions += [words[1500:] + words[:1500], words * 3]
    original, *variants = collect_fingerprints(spark, map(" ".join, versions))
    *edited, swapped, tripled = (
        sum(compare_positions(original, variant)) / 64 for variant in variants
    )
    assert (
        edited == sorted(set(edited), reverse=True)
        and edited[0] > 0.7 > edited[-1] == 0
    )
    assert 0.3 < swapped < 0.7 and tripled < 0.3


def test_similarity_is_computed_against_referenced_document(spark):
    rows = [
        (1, "a b c"),
        (2, " a  b\nc"),
        (2, " a  b\nc"),
        (3, None),
        (4, ""),
        (None, "a b c"),
    ]
    docs = with_clashing_columns(documents(spark, rows)).withColumn(
        "other", col("doc_id") + 1
    )
    similarity_df = fingerprints.add_similarity(
        fingerprints.fingerprint_texts(docs), "other", "near"
    )
    expected = [(1, 1.0), (2, 0.0), (2, 0.0), (3, 1.0), (4, None), (None, None)]
    assert (
        to_sorted_tuples(similarity_df.select("doc_id", "near").collect()) == expected
    )


def test_empty_input(spark):
    assert collect_fingerprints(spark, []) == []


def test_plan_has_no_python_udfs(spark, capsys):
    spark.range(3).select(
        fingerprints.order_minhash(col("id").cast("string"))
    ).explain()
    assert "Python" not in capsys.readouterr().out

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import quality
from tests.llm.corpus import (
    to_sorted_tuples,
    with_clashing_columns,
    documents,
    edge_case_documents,
    generate_text,
    split_words,
)

BASE_MEASUREMENTS = quality.METRIC_COLUMNS[:5]


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        pos + n
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("a é\n\r#\xa0 ", max_size=80), min_size=1, max_size=5))
def test_metrics_match_brute_force(texts):
    metrics = quality.measure(pa.array(texts))
    assert list(zip(*[metrics[name] for name in BASE_MEASUREMENTS])) == [
        *map(brute_force, texts)
    ]


def test_computes_metrics_for_every_edge_case_row(spark):
    rows = edge_case_documents()
    metrics_df = quality.build_quality_metrics(
        with_clashing_columns(documents(spark, rows))
    )
    expected = [(doc_id, *brute_force(text)) for doc_id, text in rows]
    assert to_sorted_tuples(
        metrics_df.select("doc_id", *BASE_MEASUREMENTS).collect()
    ) == to_sorted_tuples(expected)


def junk():
    """Return synthetic texts, keyed by the single quality rule each one violates."""
    words = generate_text("junk", 60).split()
    return {
        "too_short": " ".join(words[:9]),
        "repeated_phrases": " ".join(words[:44] + words[:5]),
        "many_symbols": "### ".join(words),
        "few_letters": " ".join(map(str, range(100, 160))),
        "shouting": " ".join(words).upper(),
        "odd_word_length": " ".join(word * 6 for word in words),
        "one_word_dominates": " buy ".join(words),
        "repeated_lines": "".join(f"{word} {word}s\nhome\nshare\n" for word in words),
    }


def test_each_rule_rejects_only_violating_documents(spark):
    words = generate_text("junk", 60).split()
    borderline_valid = [" ".join(words[:10]), " ".join(words[:45] + words[:5])]
    metrics_df = quality.build_quality_metrics(
        documents(spark, enumerate([*junk().values(), *borderline_valid]))
    )
    results = quality.apply_policy(metrics_df).orderBy("doc_id").collect()
    assert [row.failed_rules for row in results] == [[rule] for rule in junk()] + [
        [],
        [],
    ]
    assert [row.kept for row in results] == [False] * 8 + [True] * 2


def test_policies_and_ablations_require_only_persisted_metrics(spark, tmp_path):
    uppercase_with_symbols = junk()["many_symbols"].upper()
    texts = [
        generate_text(1, 60),
        generate_text(2, 20),
        junk()["shouting"],
        uppercase_with_symbols,
    ]
    quality.build_quality_metrics(
        documents(spark, enumerate(texts)), f"{tmp_path}/ledger"
    )
    metrics_df = spark.read.parquet(f"{tmp_path}/ledger")

    for policy, expected_count in [
        (quality.BASE, 4),
        (quality.STANDARD, 2),
        (quality.STRICT, 1),
    ]:
        assert (
            quality.apply_policy(metrics_df, policy).where("kept").count()
            == expected_count
        )
    ablations = {
        row.rule: tuple(row)[1:]
        for row in quality.compute_rule_ablations(metrics_df).collect()
    }
    assert ablations["shouting"] == (True, 2, 2, 3, 80, 140)
    assert ablations["many_symbols"] == (True, 1, 2, 2, 80, 80)
    assert ablations["under_fifty_words"] == (False, 1, 2, 1, 80, 60)


def test_filter_preserves_columns_and_duplicate_rows(spark):
    valid_rows = [
        (1, generate_text(1, 30)),
        (1, generate_text(1, 30)),
        (None, generate_text(2, 30)),
    ]
    docs = with_clashing_columns(
        documents(spark, [*valid_rows, (1, "short"), (None, None), (2, "")])
    )
    filtered_df = quality.filter_by_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert to_sorted_tuples(filtered_df.collect()) == to_sorted_tuples(
        with_clashing_columns(documents(spark, valid_rows)).collect()
    )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert quality.filter_by_quality(docs).count() == 0
    ablations = quality.compute_rule_ablations(
        quality.build_quality_metrics(docs)
    ).collect()
    assert {row.kept_documents_if_switched for row in ablations} == {0}


def test_filter_decisions_agree_with_labels(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    joined_df = quality.query_quality_ledger(spark, large_dir).join(labels_df, "doc_id")
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in joined_df.where("NOT base_failed").collect()
    )
    assert confusion_matrix[1, False] <= 0.002 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]

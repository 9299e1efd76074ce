import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import repeats
from footfall.llm.arrays import to_byte_arrays
from footfall.llm.run_length_index import RunLengthIndex
from tests.llm.corpus import (
    to_sorted_tuples,
    with_clashing_columns,
    documents,
    edge_case_documents,
    generate_text,
)


def find_repeats_brute_force(rows, min_length=50):
    texts = [
        (np.inf if id_ is None else id_, (text or "").encode()) for id_, text in rows
    ]
    earliest_rank = {}
    for rank, data in sorted(texts):
        for pos in range(len(data) - min_length + 1):
            earliest_rank.setdefault(data[pos : pos + min_length], rank)
    for (doc_id, _), (rank, data) in zip(rows, texts):
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - min_length + 1):
            if earliest_rank[data[pos : pos + min_length]] < rank:
                removal_mask[pos : pos + min_length] = b"x" * min_length
        spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            b for b, is_removed in zip(data, removal_mask) if not is_removed
        )


def collect_repeats(docs, min_length=50):
    return to_sorted_tuples(
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in repeats.find_duplicate_substrings(docs, min_length).collect()
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab\x00", max_size=40), min_size=1, max_size=6), st.integers(1, 20)
)
def test_matching_statistics_agree_with_naive_suffix_array(strings, limit):
    index = RunLengthIndex(to_byte_arrays(pa.array(strings)))
    text = index.text.tolist()
    suffix_array = sorted(range(len(text)), key=lambda pos: text[pos:])
    predecessor = dict(zip(suffix_array[1:], suffix_array))
    pointers, lengths = index.matching_statistics(limit)
    for start, string in zip(index.starts, strings):
        for pos in range(start, start + len(string)):
            common_prefix = os.path.commonprefix(
                [text[pos : start + len(string)], text[predecessor[pos] :]]
            )
            assert (pointers[pos], lengths[pos]) == (
                predecessor[pos],
                min(len(common_prefix), limit),
            )


def test_index_size_does_not_scale_with_duplicate_count():
    single_index, duplicated_index = (
        RunLengthIndex(to_byte_arrays(pa.array([generate_text(1, 20)] * n)))
        for n in (1, 500)
    )
    assert (
        len(duplicated_index.run_end_samples) <= len(single_index.run_end_samples) + 2
    )


def test_edge_cases_match_brute_force(spark):
    rows = edge_case_documents()
    assert collect_repeats(
        with_clashing_columns(documents(spark, rows))
    ) == to_sorted_tuples(find_repeats_brute_force(rows))


def test_match_requires_fifty_bytes_from_single_earlier_document(spark):
    text = generate_text("boundary", 60)
    rows = [
        (1, text[:100]),
        (2, text[100:200]),
        (3, f"#{text[:49]}#"),
        (4, f"#{text[10:60]}#"),
    ]
    rows += [
        (5, text[70:130]),
        (6, text[200:260] * 2),
        (7, text[50:100] + text[150:200]),
    ]
    spans_by_doc = {
        doc_id: spans for doc_id, _, spans, _ in collect_repeats(documents(spark, rows))
    }
    assert spans_by_doc == {
        1: [],
        2: [],
        3: [],
        4: [(1, 51)],
        5: [],
        6: [],
        7: [(0, 100)],
    }


@pytest.mark.parametrize("length", [8, 21, 50, 90])
def test_frequent_passages_in_varying_contexts_match_brute_force(spark, length):
    rng = random.Random(length)
    passages = [generate_text(seed, rng.randint(1, 14), "bb") for seed in range(12)] + [
        "=" * 40
    ]
    texts = ["".join(rng.choices(passages, k=rng.randint(0, 30))) for _ in range(300)]
    rows = [(rng.randrange(250), text) for text in texts + texts[:1] * 150]
    assert collect_repeats(documents(spark, rows), length) == to_sorted_tuples(
        find_repeats_brute_force(rows, length)
    )


def test_substring_removal_preserves_valid_utf8_and_columns(spark):
    passage = generate_text("passage", 20)
    rows = [
        (1, f"{passage}é"),
        (2, f"before {passage}è after"),
        (3, passage),
        (4, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated_df = repeats.remove_duplicate_substrings(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected_df = with_clashing_columns(
        documents(spark, [rows[0], (2, "before  after"), (4, "")])
    )
    assert to_sorted_tuples(deduplicated_df.collect()) == to_sorted_tuples(
        expected_df.collect()
    )


def test_empty_input(spark):
    assert repeats.remove_duplicate_substrings(documents(spark, [])).count() == 0


def test_sample_matches_brute_force(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in find_repeats_brute_force(rows)
    ]
    assert to_sorted_tuples(
        repeats.query_repeated_bytes(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)

import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from footfall.llm import packing
from footfall.llm.round_robin import FIXED_POINT_SCALE, DeficitRoundRobin
from tests.llm.corpus import (
    to_sorted_tuples,
    with_clashing_columns,
    documents,
    edge_case_documents,
    generate_text,
)
from tests.llm.test_tokenizer import library_encoder, tokenizer

TOKENIZER_FILE = packing.TOKENIZER_FILE


def reference_window_schedule(sizes, weights, length):
    """Return each window's sorted queue ids by simulating deficit round robin token by token."""
    remaining = list(sizes)
    deficits = [0] * len(sizes)
    served = []
    while any(remaining):
        active_weights = [
            weight * bool(count) for weight, count in zip(weights, remaining)
        ]
        for queue, weight in enumerate(active_weights):
            deficits[queue] += int(
                FIXED_POINT_SCALE * Fraction(weight, sum(active_weights[queue:]))
            )
            if deficits[queue] >= FIXED_POINT_SCALE:
                deficits[queue] -= FIXED_POINT_SCALE
                remaining[queue] -= 1
                served.append(queue)
                break
    return [
        sorted(served[start : start + length])
        for start in range(0, len(served), length)
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.tuples(st.integers(1, 60), st.integers(1, 40)), min_size=1, max_size=5),
    st.integers(1, 16),
)
def test_schedule_matches_reference_simulation(queues, length):
    sizes, weights = zip(*queues)
    schedule = DeficitRoundRobin(sizes, weights, length)
    windows = dict(enumerate(reference_window_schedule(sizes, weights, length)))
    for queue, size in enumerate(sizes):
        positions = [
            (n, i)
            for n in windows
            for i, owner in enumerate(windows[n])
            if owner == queue
        ]
        window_ids, starts, offsets = schedule.turns(queue, size // 2, size)
        for token in range(size // 2, size):
            turn = np.searchsorted(starts, token, "right") - 1
            assert (
                window_ids[turn],
                offsets[turn] + token - starts[turn],
            ) == positions[token]


def test_deficits_stay_exact_over_thirty_trillion_tokens():
    schedule = DeficitRoundRobin([10**13, 2 * 10**13], [1, 2], 2048)
    windows = 10**10 + np.arange(4)
    first, second = (np.diff(schedule.before(queue, windows)[0]) for queue in (0, 1))
    assert sorted(first) == [682, 683, 683]
    assert set(first + second) == {2048}


def encode_document(text):
    return library_encoder(TOKENIZER_FILE)(text or "") + [packing.EOS_TOKEN_ID]


def assert_windows_fully_packed(pieces, length):
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.length > 0 and piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    *full_lengths, last_length = (
        token_counts[seq_id] for seq_id in range(len(token_counts))
    )
    assert set(full_lengths) == {length} and 0 < last_length <= length


def test_packs_each_edge_case_token_exactly_once(spark):
    rows = edge_case_documents()
    pieces = packing.pack_documents(
        with_clashing_columns(documents(spark, rows)), tokenizer(TOKENIZER_FILE)
    ).collect()
    assert_windows_fully_packed(pieces, 2048)
    packed = Counter(
        (piece.doc_id, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.token_ids, "<u4").tolist(), piece.start
        )
    )
    expected = [
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate(encode_document(text))
    ]
    assert packed == Counter(expected)


def make_multi_source_docs(spark):
    sources = ["hot", "hot", "books", "code", None]
    rows = [(n, generate_text(n, 10 + n % 50), sources[n % 5]) for n in range(200)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_sequences_match_weights_until_a_source_is_exhausted(spark):
    weights = {"hot": 0.3, "books": 0.45, None: 0.25}
    pieces = packing.pack_documents(
        make_multi_source_docs(spark), tokenizer(TOKENIZER_FILE), weights, 128
    ).collect()
    assert_windows_fully_packed(pieces, 128)
    tokens = defaultdict(Counter)
    cumulative_tokens = Counter()
    for piece in pieces:
        tokens[piece.sequence_id][
            piece.source if piece.source in weights else None
        ] += piece.length
    last_with_books = max(seq_id for seq_id in tokens if tokens[seq_id]["books"])
    assert last_with_books > 30
    for seq_id in range(last_with_books):
        cumulative_tokens += tokens[seq_id]
        for source, weight in weights.items():
            assert abs(tokens[seq_id][source] - 128 * weight) < 2
            assert abs(cumulative_tokens[source] - 128 * weight * (seq_id + 1)) < 2


def test_unlimited_queues_preserve_each_source_share(spark):
    text = generate_text("same", 10)
    rows = [(n, text, f"source {n}") for n in range(packing.MAX_QUEUES + 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    length = 4 * len(rows)
    pieces = packing.pack_documents(
        docs, tokenizer(TOKENIZER_FILE), length=length, max_queues=None
    ).collect()
    assert_windows_fully_packed(pieces, length)
    assert sum(piece.length for piece in pieces) == len(rows) * len(
        encode_document(text)
    )
    first_sequence = {
        piece.source: piece.length for piece in pieces if piece.sequence_id == 0
    }
    assert len(first_sequence) == len(rows)


def test_sequences_are_independent_of_partitioning(spark, monkeypatch):
    def collect_sequences(docs):
        pieces = packing.pack_documents(
            docs, tokenizer(TOKENIZER_FILE), length=500, max_queues=2
        )
        return packing.assemble_sequences(pieces, 500).collect()

    expected = collect_sequences(make_multi_source_docs(spark))
    monkeypatch.setattr(packing, "_STRETCH_TOKENS", 300)
    assert to_sorted_tuples(
        collect_sequences(make_multi_source_docs(spark).repartition(3))
    ) == to_sorted_tuples(expected)
    assert {len(row.token_ids) for row in expected} == {4 * 500}
    assert {doc_id for row in expected for doc_id in row.doc_ids} == set(range(200))


def test_null_doc_ids_do_not_cause_partition_skew(spark, no_broadcasts):
    docs = with_clashing_columns(
        documents(spark, [(None, generate_text(n, 20)) for n in range(200)])
    )
    pieces = packing.pack_documents(docs, tokenizer(TOKENIZER_FILE))
    partition_counts = (
        pieces.where("start = 0").groupBy(spark_partition_id()).count().collect()
    )
    sizes = [size for _, size in partition_counts]
    assert sum(sizes) == 200 and max(sizes) < 100


def test_empty_input(spark):
    assert (
        packing.pack_documents(
            with_clashing_columns(documents(spark, [])), tokenizer(TOKENIZER_FILE)
        ).count()
        == 0
    )


def test_piece_checksums_match_token_ids_on_sample_data(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    tokens_by_doc = {
        row.doc_id: np.array(encode_document(row.text), "<u4") for row in rows
    }
    pieces = packing.query_packed_pieces(spark, sample_dir).collect()
    assert_windows_fully_packed(pieces, 2048)
    doc_offsets = Counter()
    for piece in sorted(pieces):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }

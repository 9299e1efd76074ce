import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from footfall.llm import scoring
from footfall.llm.documents import hash_fraction
from tests.llm.corpus import (
    to_sorted_tuples,
    with_clashing_columns,
    documents,
    edge_case_documents,
    split_words,
)


def events(text):
    """Return each token with its unigram, bigram and trigram contexts."""
    tokens = [
        "begin",
        "begin",
        *(word.encode().lower() for word in split_words(text)),
        "end",
    ]
    return [(w, [(), (v,), (u, v)]) for u, v, w in zip(tokens, tokens[1:], tokens[2:])]


class ReferenceNgramModel:
    def __init__(self, texts):
        ngrams = [
            (c, token)
            for text in texts
            for token, contexts in events(text)
            for c in contexts
        ]
        self.counts = Counter(ngrams)
        self.contexts = Counter(context for context, _ in ngrams)
        self.words = sum(context == () for context, _ in self.counts)

    def evidence(self, token, contexts):
        """Return the weight bucket and probability estimates: uniform, then by increasing order."""
        seen_contexts = [context for context in contexts if self.contexts[context]]
        estimates = [
            self.counts[context, token] / self.contexts[context]
            for context in seen_contexts
        ]
        bucket = (
            64 * len(seen_contexts) + self.contexts[seen_contexts[-1]].bit_length() - 1
        )
        return bucket, [1 / (self.words + 1), *estimates]

    def row(self, text, weights):
        total = self.contexts[()]
        counts = [self.counts[(), token] for token, _ in events(text)]
        base_score = sum(
            log10((count + 0.5) / (total + 0.5 * (self.words + 1))) for count in counts
        )
        estimates = [self.evidence(*event) for event in events(text)]
        score = sum(
            log10(sum(w * p for w, p in zip(weights[b], probs)))
            for b, probs in estimates
        )
        return len(counts), sum(map(bool, counts)), total, base_score, score


def test_edge_case_scores_match_reference_model(spark):
    rows = edge_case_documents()
    scored = scoring.score_documents(
        with_clashing_columns(documents(spark, rows)), col("doc_id") < 10
    )
    is_training = {doc_id: doc_id is not None and doc_id < 10 for doc_id, _ in rows}
    model = ReferenceNgramModel(text for doc_id, text in rows if is_training[doc_id])
    expected = [
        (id_, not is_training[id_], *model.row(text, scored.weights))
        for id_, text in rows
    ]
    for actual_row, expected_row in zip(
        to_sorted_tuples(scored.scores.collect()),
        to_sorted_tuples(expected),
        strict=True,
    ):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row[5:] == pytest.approx(expected_row[5:], rel=1e-9)
    assert scored.weights.sum(axis=1) == pytest.approx(1)


def generate_markov_text(seed):
    """Generate text from a noisy second-order Markov chain."""
    rng, words = random.Random(seed), [0, 0]
    for _ in range(60):
        next_word = (3 * words[-1] + 5 * words[-2] + 1) % 17
        words.append(next_word if rng.random() < 0.7 else rng.randrange(17))
    return " ".join(f"w{word}" for word in words[2:])


def test_deleted_interpolation_weights_maximise_likelihood(spark):
    docs = documents(spark, [(n, generate_markov_text(n)) for n in range(1200)])
    is_training = col("doc_id") < 1000
    scored = scoring.score_documents(docs, is_training)
    held_out_totals = (
        scored.scores.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert held_out_totals[0] > 0.6 * held_out_totals[1]

    is_tuning = hash_fraction("text") < scoring.DELETED_FRACTION
    training_rows = docs.where(is_training).select("text", is_tuning).collect()
    model = ReferenceNgramModel(
        text for text, is_tuning in training_rows if not is_tuning
    )
    tuning_estimates = [
        model.evidence(*e)
        for text, is_tuning in training_rows
        if is_tuning
        for e in events(text)
    ]
    ((top_bucket, _),) = Counter(bucket for bucket, _ in tuning_estimates).most_common(
        1
    )
    estimates = np.array(
        [probs for bucket, probs in tuning_estimates if bucket == top_bucket]
    )
    random_weights = np.random.default_rng(0).dirichlet([0.2, 0.2, 0.2, 3], 2000)
    best_random_score = np.log(estimates @ random_weights.T + 1e-300).mean(axis=0).max()
    assert (
        np.log(estimates @ scored.weights[top_bucket]).mean()
        > best_random_score - 0.002
    )


def test_empty_training_set_and_empty_input(spark):
    scored = scoring.score_documents(
        documents(spark, [(1, "two words")]), lit(False), order=2
    )
    assert to_sorted_tuples(scored.scores.collect()) == [(1, True, 3, 0, 0, 0.0, 0.0)]
    assert scoring.score_documents(documents(spark, []), lit(True)).scores.count() == 0


def test_sample_counts_match_reference_model(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    tokens_by_doc = {
        doc_id: [token for token, _ in events(text)] for doc_id, text in rows
    }
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 1 for doc_id in tokens_by_doc}
    counts = Counter(
        token
        for id_, tokens in tokens_by_doc.items()
        if not held_out[id_]
        for token in tokens
    )
    total = counts.total()
    scores = scoring.query_language_model_scores(spark, sample_dir).collect()
    assert len(scores) == len(rows)
    for row in scores:
        token_freqs = np.array([counts[token] for token in tokens_by_doc[row.doc_id]])
        assert row[1:5] == (
            held_out[row.doc_id],
            len(token_freqs),
            np.count_nonzero(token_freqs),
            total,
        )
        base_score = np.log10(
            (token_freqs + 0.5) / (total + 0.5 * (len(counts) + 1))
        ).sum()
        assert row.base_score == pytest.approx(base_score, rel=1e-9)
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0

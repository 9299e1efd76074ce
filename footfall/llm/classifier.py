"""A text classifier that feeds mean-pooled hashed subword embeddings into a linear softmax layer.

The model follows Joulin et al. (EACL 2017). It is trained with stochastic gradient descent on a
bounded sample of labelled rows, using subword counts computed in Spark, then applied to full texts.
A fifth of the sample is held out to calibrate the probabilities and the rejection threshold.
"""

from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    isnotnull,
    posexplode,
)

from footfall.llm.arrays import Ragged, to_byte_arrays, sliding_uint64, split_words
from footfall.llm.documents import (
    Columns,
    hash_fraction,
    map_text_batches,
    sanitized_text,
)
from footfall.operators.lookups import Lookup

SUBWORD_BYTES = (2, 3, 4)
BUCKET_BITS = 17
EMBEDDING_DIM = 16

# Maximum number of labelled documents to sample, roughly balanced across labels.
MAX_EXAMPLES = 2000

# Minimum precision required on the holdout examples that are not rejected.
TARGET_PRECISION = 0.98

# Bytes of text per prediction batch. Its word embeddings use about 40 times as much memory.
PREDICTION_BATCH_BYTES = 2 << 20

_EPOCHS, _LEARNING_RATE = 3, 0.5
_EXCERPT_WORDS = (2, 12)
_POSITIONS_PER_BATCH = 1 << 13
# Padding bucket for subwords that would cross a word boundary. Its embedding stays zero.
_NO_SUBWORD = 1 << BUCKET_BITS


@dataclass(frozen=True)
class Classifier:
    """A trained model. Its size is fixed except for one column of ``weights`` per label.

    A mean over few subwords is noisy, so the logits of a text with ``n`` subwords are scaled by
    ``sharpness * n / (n + caution)``. A prediction is rejected if its highest probability is below
    ``threshold``.
    """

    labels: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    caution: float = 1.0
    threshold: float = 0.6

    def posteriors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's label probabilities (uniform if it has no words) and word count."""
        words = split_words(to_byte_arrays(texts))
        subwords = _hash_subwords(words.vocabulary)
        subword_counts = sum(
            np.maximum(subwords.lengths - size + 1, 0) for size in SUBWORD_BYTES
        )

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            token_values = Ragged(
                word_values.take(words.ids.values, axis=0), words.ids.offsets
            )
            return token_values.reduce(dtype=word_values.dtype)

        return (
            self._softmax(
                sum_per_text(self._word_sums(subwords)), sum_per_text(subword_counts)
            ),
            words.ids.lengths,
        )

    def _word_sums(self, subwords: Ragged) -> np.ndarray:
        """Sum each word's subword embeddings in batches, since one word can span a whole text."""
        sums = np.zeros((len(subwords.lengths), EMBEDDING_DIM))
        for offset in range(0, len(subwords.values), _POSITIONS_PER_BATCH):
            batch = subwords.values[offset : offset + _POSITIONS_PER_BATCH]
            position_sums = sum(
                self.embeddings.take(buckets, axis=0) for buckets in batch.T
            )
            first_word, last_word = subwords.row_at(
                np.array([offset, offset + len(batch) - 1])
            )
            starts = np.maximum(
                subwords.offsets[first_word : last_word + 1] - offset, 0
            )
            sums[first_word : last_word + 1] += np.add.reduceat(
                position_sums.astype(np.float64), starts
            )
        return sums

    def _softmax(self, sums: np.ndarray, subword_counts: np.ndarray) -> np.ndarray:
        return _softmax(
            sums
            / (subword_counts[:, None] + self.caution)
            @ self.weights
            * self.sharpness
        )


class _Example(NamedTuple):
    label: int
    buckets: np.ndarray
    counts: np.ndarray


def train_classifier(
    labelled_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> Classifier:
    """Train on ``label`` and ``text``, dropping null labels, blank texts and duplicates."""
    sample = _sample_subword_counts(labelled_df, max_examples).toArrow()
    sample = sample.sort_by(
        [(name, "ascending") for name in ("label", "turn", "version")]
    )
    labels = sorted(set(sample["label"].to_pylist()))
    train_set = []
    holdout_set = []
    doc_counts = dict.fromkeys(labels, 0)
    for label, version, buckets, counts in zip(*sample.drop_columns("turn").columns):
        doc_counts[label.as_py()] += version.as_py() == 0
        features = buckets.values.to_numpy(), counts.values.to_numpy().astype(
            np.float32
        )
        split = train_set if doc_counts[label.as_py()] % 5 else holdout_set
        split.append(_Example(labels.index(label.as_py()), *features))
    model = _fit_sgd(labels, train_set)
    return _calibrate(model, holdout_set) if holdout_set else model


def _sample_subword_counts(labelled_df: DataFrame, max_examples: int) -> DataFrame:
    """Count subwords in each sampled text and in two short excerpts, indexed by ``version``."""
    df = labelled_df.select(col("label").cast("string"), sanitized_text()).where(
        isnotnull("label")
    )
    label_counts = Lookup(df.groupBy("label").count(), ["label"])
    # Approximate each row's rank in a random ordering within its label, avoiding a sort.
    approx_rank = hash_fraction("text") * col("count")
    sample = (
        label_counts.join(df)
        .select("label", approx_rank.alias("turn"), "text")
        .where(col("turn") * label_counts.rows.count() < max_examples)
        .where(col("text").rlike(r"\S"))
        .distinct()
        .orderBy("turn", "label")
        .limit(max_examples)
    )
    words = array_remove(F.split("text", r"\s+"), "")
    midpoint = (F.size(words) / 2).cast("int") + 1
    excerpts = [
        array_join(F.slice(words, midpoint, size), " ") for size in _EXCERPT_WORDS
    ]
    versions = posexplode(array("text", *excerpts)).alias("version", "text")
    texts = sample.repartition("turn").select("label", "turn", versions)
    return map_text_batches(
        texts, _count_subwords, "buckets array<int>, counts array<int>", 1 << 19
    )


def _hash_subwords(vocabulary: pa.Array) -> Ragged:
    """Return the subword hash buckets at each byte offset of each lowercased, space-padded word."""
    words = to_byte_arrays(pc.utf8_lower(vocabulary.cast(pa.string())))
    padded = Ragged(
        np.insert(words.values, np.repeat(words.offsets, 2)[1:-1], ord(" ")),
        words.offsets + 2 * np.arange(len(words.offsets)),
    )
    windows = sliding_uint64(padded.values)
    buckets = np.empty((len(SUBWORD_BYTES), len(windows)), np.int64)
    for row, size in zip(buckets, SUBWORD_BYTES):
        subword = windows & ((1 << 8 * size) - 1) | (1 << 8 * size)
        row[:] = subword * 0x9E3779B97F4A7C15 >> (64 - BUCKET_BITS)
        row[~padded.fits(size)] = _NO_SUBWORD
    return Ragged(buckets.T, padded.offsets)


def _count_subwords(texts: pa.Array) -> Columns:
    words = split_words(to_byte_arrays(texts))
    subwords = _hash_subwords(words.vocabulary).take(words.ids.values)
    row_indices = np.repeat(words.ids.rows(), subwords.lengths)
    keys = (row_indices[:, None] * _NO_SUBWORD + subwords.values)[
        subwords.values != _NO_SUBWORD
    ]
    keys, counts = np.unique(keys, return_counts=True)
    row_indices, buckets = np.divmod(keys, _NO_SUBWORD)
    offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1)).astype(np.int32)
    return {
        "buckets": pa.ListArray.from_arrays(offsets, buckets.astype(np.int32)),
        "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
    }


def _fit_sgd(labels: list[str], examples: list[_Example]) -> Classifier:
    """Minimize cross-entropy with per-example SGD and a learning rate that decays to zero.

    Embeddings are initialized to zero, so subwords unseen in training do not favor any label.
    """
    rng = np.random.default_rng(0)
    embeddings = np.zeros((_NO_SUBWORD + 1, EMBEDDING_DIM), np.float32)
    weights = rng.normal(0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, len(labels))).astype(
        np.float32
    )
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(_EPOCHS)])
    for step, index in enumerate(order):
        label, buckets, counts = examples[index]
        lr = _LEARNING_RATE * (1 - step / len(order))
        freqs = counts / counts.sum()
        vectors = embeddings.take(buckets, axis=0)
        mean = freqs @ vectors
        error = _softmax(mean @ weights)
        error[label] -= 1
        # Normalize both updates so an example's effect on its logits is independent of its length.
        embeddings[buckets] = vectors - np.outer(
            lr * freqs / (freqs @ freqs), weights @ error
        )
        weights -= np.outer(lr * mean / (10 + 10 * mean @ mean), error)
    # Quantize so that sums are exact and a prediction does not depend on the rest of its batch.
    return Classifier(labels, np.round(embeddings * 4096) / 4096, weights)


def _calibrate(model: Classifier, examples: list[_Example]) -> Classifier:
    """Grid-search the logit scale, then pick the lowest threshold meeting the target precision."""
    sums = np.array(
        [counts @ model.embeddings[buckets] for _, buckets, counts in examples]
    )
    subword_counts = np.array(
        [example.counts.sum() for example in examples], np.float64
    )
    y_true = np.array([example.label for example in examples])

    def log_loss(candidate: Classifier) -> float:
        true_label_probs = candidate._softmax(sums, subword_counts)[
            np.arange(len(y_true)), y_true
        ]
        return -np.log(true_label_probs + 1e-9).sum()

    param_grid = product(np.geomspace(0.25, 8, 11), np.geomspace(1, 256, 9))
    model = min(
        (replace(model, sharpness=s, caution=c) for s, c in param_grid), key=log_loss
    )

    posteriors = model._softmax(sums, subword_counts)
    confidence_order = np.argsort(-posteriors.max(axis=1))
    is_correct = (posteriors.argmax(axis=1) == y_true)[confidence_order]
    meets_precision = np.cumsum(is_correct) >= TARGET_PRECISION * np.arange(
        1, len(y_true) + 1
    )
    min_threshold = posteriors.max(axis=1)[confidence_order][meets_precision].min(
        initial=1
    )
    return replace(model, threshold=max(float(min_threshold), model.threshold))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

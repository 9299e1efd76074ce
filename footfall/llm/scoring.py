"""Document scoring with an n-gram language model smoothed by deleted interpolation.

A token's probability is a mixture of the uniform distribution and the maximum-likelihood
estimates of each order (Jelinek and Mercer, 1980). The weights are bucketed by the longest context
seen in training and the log2 of its count. A tenth of the training texts (the deleted split) is
excluded from the counts, and expectation-maximisation finds the weights that predict it best. The
final model then counts all training texts.

N-grams are not pruned, so the counts are about as large as the corpus. They stay distributed: each
block of documents requests the totals of its own n-grams from the shards, keyed by 64-bit hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from footfall.functions.numbers import total
from footfall.llm.arrays import (
    Ragged,
    to_byte_arrays,
    hash_bytes,
    lower_ascii,
    lengths_to_offsets,
    splitmix64,
    split_words,
)
from footfall.llm.documents import (
    BATCH_BYTES,
    doc_id,
    hash_fraction,
    in_fold,
    read_documents,
    get_shuffle_partitions,
    split_batches,
    stored,
    sanitized_text,
)
from footfall.llm.parcels import (
    build_count_requests,
    request_schema,
    read_count_responses,
    sum_over_blocks,
)
from footfall.operators.relational import union_by_name
from footfall.schemas import column_names

NGRAM_ORDER = 3
DELETED_FRACTION = 0.1

_UNSEEN, _RETAINED, _DELETED = range(3)
_BLOCK_SCHEMA = "doc_ids array<long>, parts array<byte>, lengths array<long>, vocabulary binary, tokens binary"
# Sentinel hashes for the end-of-text token and the beginning-of-text context.
_END, _BEGINNING = np.uint64(1), np.uint64(2)

_BUCKETS_PER_ORDER = 64
# To fit the weights, estimates are quantised in log2 steps of 1/4. Level 255 represents zero.
_LEVELS_PER_OCTAVE, _ZERO_LEVEL = 4, 255


@dataclass(frozen=True)
class ScoringResult:
    """Per-document ``scores`` and per-bucket ``weights`` (uniform first, then by n-gram order)."""

    scores: DataFrame
    weights: np.ndarray


def score_documents(
    docs: DataFrame, is_training: Column, order: int = NGRAM_ORDER
) -> ScoringResult:
    """Train on the documents where ``is_training`` is true, then score all documents.

    Tokens are ASCII-lowercased words followed by an end-of-text token. Each row has ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two
    log10 probabilities: ``base_score`` from add-0.5 smoothed unigrams, and the model's ``score``.

    Null and empty texts have only the end token, and long texts are not truncated. Every row is
    counted and scored, including null ids and duplicates. Without training data every token is out
    of vocabulary, so both scores are 0. Empty input returns no rows.
    """
    if not 1 <= order <= 6:
        raise ValueError("order must be from 1 to 6")
    blocks = _tokenize_blocks(docs, is_training)
    n_shards = max(blocks.count(), get_shuffle_partitions(docs.sparkSession))
    # Run the largest shuffle first, before the responses for the other orders take up storage.
    responses = union_by_name(
        *[_count_ngrams(blocks, n, n_shards) for n in range(order, 0, -1)]
    )
    vocab_size = (
        responses.where(col("order") == 1).agg(total(col("new_keys"))).first()[0]
    )
    stats = _CorpusStats(order, vocab_size, *_compute_split_sizes(blocks))
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("target"))

    cell_counts = cogrouped.applyInArrow(
        lambda block, counts: _count_deleted_tokens(_Block.of(block), counts, stats),
        "cell long, tokens long",
    )
    weights = _fit_interpolation_weights(cell_counts, stats)
    scores = cogrouped.applyInArrow(
        lambda block, counts: _score_block(_Block.of(block), counts, stats, weights),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
    )
    return ScoringResult(scores, weights)


class _CorpusStats(NamedTuple):
    """The model order, training vocabulary size, and text and token counts by split name."""

    order: int
    words: int
    texts: dict[str, int]
    tokens: dict[str, int]


class _Block(NamedTuple):
    doc_ids: pa.Array
    parts: np.ndarray
    tokens: Ragged

    @classmethod
    def of(cls, row: pa.Table | pa.RecordBatch) -> "_Block":
        doc_ids, splits, lengths = (
            row[name][0].values for name in ("doc_ids", "parts", "lengths")
        )
        offsets = lengths_to_offsets(lengths.to_numpy())
        token_ids = _decompress_ints(row["tokens"][0].as_buffer(), offsets[-1])
        hashes = np.frombuffer(row["vocabulary"][0].as_py(), "<u8")[token_ids]
        return cls(doc_ids, splits.to_numpy(), Ragged(hashes, offsets))

    def token_parts(self) -> np.ndarray:
        return np.repeat(self.parts, self.tokens.lengths)

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token within each text, using ``fill_value`` for the first."""
        shifted = np.roll(values, 1)
        shifted[self.tokens.offsets[:-1]] = fill_value
        return shifted

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token."""
        hashes = self.tokens.values
        for _ in range(order - 1):
            hashes = splitmix64(self.previous(hashes, _BEGINNING)) + self.tokens.values
        return hashes


def _tokenize_blocks(docs: DataFrame, is_training: Column) -> DataFrame:
    """Materialise one row of dictionary-encoded tokens for every few megabytes of text."""
    names = column_names(_BLOCK_SCHEMA)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            words = split_words(lower_ascii(to_byte_arrays(batch["text"])))
            doc_fields = [batch["doc_id"], batch["part"], words.ids.lengths + 1]
            columns = [
                pa.ListArray.from_arrays([0, len(batch)], field) for field in doc_fields
            ]
            vocabulary = np.append(hash_bytes(words.vocabulary), _END)
            token_ids = np.insert(
                words.ids.values, words.ids.offsets[1:], len(words.vocabulary)
            )
            columns += [
                pa.array([vocabulary.tobytes()]),
                pa.array([_compress_ints(token_ids)]),
            ]
            yield pa.record_batch(columns, names=names)

    # Split on a hash of the text, so duplicates cannot leak between the deleted and retained splits.
    train_split = when(
        hash_fraction(sanitized_text()) < DELETED_FRACTION, _DELETED
    ).otherwise(_RETAINED)
    split = when(is_training, train_split).otherwise(_UNSEEN).cast("byte").alias("part")
    blocks = docs.select(doc_id(), split, sanitized_text()).mapInArrow(
        tokenize_batches, _BLOCK_SCHEMA
    )
    return stored(blocks.withColumn("block", monotonically_increasing_id()))


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers with zstd, splitting them into byte planes first for a better ratio."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _decompress_ints(data: pa.Buffer, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * count, "zstd"), np.uint8).reshape(
        4, -1
    )
    return np.column_stack(tuple(planes)).view("<u4").ravel()


def _compute_split_sizes(blocks: DataFrame) -> tuple[dict[str, int], dict[str, int]]:
    filters = {
        "retained": col("parts") == _RETAINED,
        "trained": col("parts") != _UNSEEN,
    }
    text_counts = struct(
        *[count_if(in_split).alias(name) for name, in_split in filters.items()]
    )
    token_counts = [
        total(when(in_split, col("lengths"))).alias(name)
        for name, in_split in filters.items()
    ]
    doc_lengths = blocks.select(inline(arrays_zip("parts", "lengths")))
    text_counts, token_counts = doc_lengths.agg(
        text_counts, struct(*token_counts)
    ).first()
    return text_counts.asDict(), token_counts.asDict()


def _count_ngrams(blocks: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Return the corpus-wide counts of each block's n-grams in the retained and deleted splits."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            block = _Block.of(row)
            splits = block.token_parts()
            weights = {"retained": splits == _RETAINED, "deleted": splits == _DELETED}
            requests = build_count_requests(
                row["block"][0].as_py(), block.ngrams(order), n_shards, **weights
            )
            yield from requests.to_batches()

    requests = blocks.mapInArrow(build_requests, request_schema("retained", "deleted"))
    return stored(sum_over_blocks(requests)).withColumn("order", lit(order))


def _estimate_probabilities(
    block: _Block, responses: pa.Table, stats: _CorpusStats, split: str
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return each token's bucket, per-order estimates and unigram count, based on ``split``."""
    fields = ["retained"] if split == "retained" else ["retained", "deleted"]
    context_counts = np.full(len(block.tokens.values), stats.tokens[split])
    buckets = np.zeros(len(context_counts), np.int64)
    estimates = []
    counts = []
    for order in range(1, stats.order + 1):
        order_responses = responses.filter(responses["order"].to_numpy() == order)
        counts.append(
            read_count_responses(block.ngrams(order), order_responses, *fields)
        )
        estimates.append(counts[-1] / np.maximum(context_counts, 1))
        _, exponents = np.frexp(context_counts)
        buckets = np.where(
            context_counts > 0, order * _BUCKETS_PER_ORDER + exponents - 1, buckets
        )
        context_counts = block.previous(counts[-1], stats.texts[split])
    return buckets, estimates, counts[0]


def _count_deleted_tokens(
    block: _Block, responses: pa.Table, stats: _CorpusStats
) -> pa.Table:
    """Count deleted-split tokens by cell: the bucket, then one byte per quantised estimate."""
    buckets, estimates, _ = _estimate_probabilities(block, responses, stats, "retained")
    is_deleted = block.token_parts() == _DELETED
    cells = buckets[is_deleted]
    for estimate in estimates:
        levels = np.rint(
            -_LEVELS_PER_OCTAVE * np.log2(np.maximum(estimate[is_deleted], 1e-30))
        )
        cells = cells << 8 | np.minimum(levels, _ZERO_LEVEL).astype(np.int64)
    cells, token_counts = np.unique(cells, return_counts=True)
    return pa.table({"cell": cells, "tokens": token_counts})


def _fit_interpolation_weights(
    cell_counts: DataFrame, stats: _CorpusStats
) -> np.ndarray:
    """Fit weights per bucket. Quantisation bounds the number of cells regardless of corpus size."""
    cells = cell_counts.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
    buckets = cells.withColumn("bucket", shiftright("cell", 8 * stats.order)).groupBy(
        "bucket"
    )
    schema = "bucket long, weights array<double>"
    weights_df = stored(
        buckets.applyInArrow(lambda group: _run_em(group, stats), schema)
    )
    weights_by_bucket = dict(weights_df.collect())

    # A bucket with no deleted-split tokens falls back to the previous bucket's weights.
    weights = np.zeros(((stats.order + 1) * _BUCKETS_PER_ORDER, stats.order + 1))
    for bucket, row in enumerate(weights):
        order, log_count = divmod(bucket, _BUCKETS_PER_ORDER)
        fallback = weights[bucket - 1, : order + 1] if log_count else 1 / (order + 1)
        row[: order + 1] = weights_by_bucket.get(bucket, fallback)
    return weights


def _run_em(cells: pa.Table, stats: _CorpusStats) -> pa.Table:
    """Run expectation-maximisation for one bucket. A pseudocount of 1 keeps weights positive."""
    cells = cells.sort_by("cell")
    bucket = cells["bucket"][0].as_py()
    token_counts = cells["tokens"].to_numpy()
    orders = np.arange(1, bucket // _BUCKETS_PER_ORDER + 1)
    levels = cells["cell"].to_numpy()[:, None] >> 8 * (stats.order - orders) & 0xFF
    estimates = np.where(levels == _ZERO_LEVEL, 0, 2 ** (-levels / _LEVELS_PER_OCTAVE))
    estimates = np.column_stack(
        [np.full(len(token_counts), 1 / (stats.words + 1)), estimates]
    )

    weights = np.full(len(orders) + 1, 1 / (len(orders) + 1))
    for _ in range(500):
        expected_counts = (
            weights * (token_counts / (estimates @ weights) @ estimates) + 1
        )
        previous_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - previous_weights).max() < 1e-6:
            break
    return pa.table({"bucket": [bucket], "weights": [weights]})


def _score_block(
    block: _Block, responses: pa.Table, stats: _CorpusStats, weights: np.ndarray
) -> pa.Table:
    buckets, estimates, counts = _estimate_probabilities(
        block, responses, stats, "trained"
    )
    components = [1 / (stats.words + 1), *estimates]
    model_probs = sum(
        weight[buckets] * component for weight, component in zip(weights.T, components)
    )
    train_tokens = stats.tokens["trained"]
    base_probs = (counts + 0.5) / (train_tokens + 0.5 * (stats.words + 1))

    def sum_per_document(values: np.ndarray, dtype: type) -> np.ndarray:
        return Ragged(values, block.tokens.offsets).reduce(dtype=dtype)

    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": block.parts == _UNSEEN,
            "n_tokens": block.tokens.lengths,
            "n_known": sum_per_document(counts > 0, np.int64),
            "train_tokens": np.full(len(block.parts), train_tokens),
            "base_score": sum_per_document(np.log10(base_probs), np.float64),
            "score": sum_per_document(np.log10(model_probs), np.float64),
        }
    )


def query_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on four fifths of the documents, then score all documents."""
    return score_documents(read_documents(spark, data_dir), ~in_fold(5, 1)).scores

"""Resample a corpus to target domain weights using probabilistic domain assignments.

A classifier trained on a labelled table gives each document a posterior over the domains. A
document sampled at a given rate adds rate x tokens x posterior to each domain's expected total.
The rates are bounded by 0 and ``max_rate`` and minimise the squared errors between these totals
and their targets, each divided by the domain's available tokens (its supply).

The solver is projected gradient descent with momentum (Beck and Teboulle, SIAM J. Imaging Sci.
2009), with one aggregation over all documents per step. A rate's gradient is its posterior times
one scalar per domain, so tasks replay the steps instead of materializing intermediate rates.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    floor,
    get,
    lit,
    map_from_arrays,
    when,
)

from footfall.llm.classifier import PREDICTION_BATCH_BYTES, Classifier, train_classifier
from footfall.llm.documents import (
    DOCUMENT_KEY,
    Columns,
    hash_fraction,
    document_key_columns,
    map_text_batches,
    read_documents,
    stored,
    replicate_documents,
)
from footfall.operators.lookups import Lookup
from footfall.sources import dataset

LOW_QUALITY_DOMAIN = "low quality"

# The fit has converged when a step changes no total by more than this fraction of the budget.
TOLERANCE = 1e-4
MAX_STEPS = 100

# Sampling a domain's full supply would require every document with a nonzero posterior for it.
_HEADROOM = 0.95

# Target weights by domain, or a function that derives them from each domain's expected tokens.
Weights = Mapping[str, float] | Callable[[Mapping[str, float]], Mapping[str, float]]


@dataclass(frozen=True)
class Mixture:
    """Fitted per-document sampling ``rates``, with available, target and expected tokens per domain."""

    rates: DataFrame
    supply: dict[str, float]
    targets: dict[str, float]
    expected: dict[str, float]


def domain_posteriors(docs: DataFrame, model: Classifier) -> DataFrame:
    """Return each document's key, ``posteriors`` and ``n_tokens`` (word count plus one EOS token)."""

    def predict(texts: pa.Array) -> Columns:
        posteriors, word_counts = model.posteriors(texts)
        return {"n_tokens": word_counts + 1, "posteriors": posteriors.tolist()}

    schema = "n_tokens long, posteriors array<double>"
    return map_text_batches(
        docs.select(*document_key_columns(), "text"),
        predict,
        schema,
        PREDICTION_BATCH_BYTES,
    )


def fit_mixture(
    doc_posteriors: DataFrame,
    domains: Sequence[str],
    weights: Weights,
    max_rate: float = 4.0,
    budget: float | None = None,
) -> Mixture:
    """Fit a sampling ``rate`` for each row of :func:`domain_posteriors` and draw ``copies`` with that mean.

    ``budget`` is the number of tokens to sample; infeasible targets are matched as closely as
    possible. By default each domain gets its share of the corpus's tokens, capped just below what
    it can supply at ``max_rate``, so a rare domain's shortfall does not reduce the other targets.

    A text without words has a uniform posterior. Equal posteriors get equal rates, and duplicate
    rows get equal copy counts. If no domain has a weight (e.g. there are no labels), every rate
    is 1. Empty input returns no rows.
    """
    unit_rates = doc_posteriors.select(
        *DOCUMENT_KEY, "n_tokens", "posteriors", lit(1.0).alias("rate")
    )
    doc_posteriors = rates = stored(unit_rates)
    supply = targets = expected = _compute_expected_tokens(doc_posteriors, len(domains))
    weights_by_domain = (
        weights(dict(zip(domains, supply))) if callable(weights) else weights
    )
    target_weights = np.array(
        [weights_by_domain.get(domain, 0.0) for domain in domains]
    ) * (supply > 0)
    if target_weights.any():
        shares = target_weights / target_weights.sum()
        if budget is None:
            targets = np.minimum(supply.sum() * shares, _HEADROOM * max_rate * supply)
        else:
            targets = budget * shares
        rates, expected = _fit_sampling_rates(doc_posteriors, supply, targets, max_rate)

    copies = floor(col("rate") + hash_fraction(lit("mixing"), *DOCUMENT_KEY))
    totals_by_domain = [
        dict(zip(domains, totals.tolist())) for totals in (supply, targets, expected)
    ]
    return Mixture(rates.withColumn("copies", copies), *totals_by_domain)


def sample_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Replicate each document by its sampled copy count, preserving all columns."""
    return replicate_documents(docs, mixture.rates.where(col("copies") != 1))


def _compute_expected_tokens(rates: DataFrame, num_domains: int) -> np.ndarray:
    """Return the expected token count per domain at the given sampling rates."""
    contributions = [
        col("rate") * col("n_tokens") * col("posteriors")[i] for i in range(num_domains)
    ]
    sums = array(
        *[coalesce(F.sum(contribution), lit(0.0)) for contribution in contributions]
    )
    return np.array(rates.agg(sums).first()[0])


def _fit_sampling_rates(
    doc_posteriors: DataFrame, supply: np.ndarray, targets: np.ndarray, max_rate: float
) -> tuple[DataFrame, np.ndarray]:
    """Return the documents with their fitted rates, and the resulting expected tokens per domain.

    Residuals are normalised by domain supply and gradients by token count. Since posteriors sum
    to 1, the curvature is at most 1, so a step size of 1 never overshoots.
    """
    initial_rate = targets.sum() / supply.sum()
    steps = []
    previous = current = initial_rate * supply
    for iteration in range(MAX_STEPS):
        momentum = max(iteration - 1, 0) / (iteration + 2)
        lookahead = current + momentum * (current - previous)
        steps.append((momentum, (lookahead - targets) / np.maximum(supply, 1)))
        rates = _replay_gradient_steps(
            doc_posteriors, initial_rate, tuple(steps), max_rate
        )
        previous = current
        current = _compute_expected_tokens(rates, len(supply))
        if (
            np.abs([current - lookahead, current - previous]).max()
            <= TOLERANCE * targets.sum()
        ):
            break
    return stored(rates), current


def _replay_gradient_steps(
    doc_posteriors: DataFrame,
    initial_rate: float,
    steps: Sequence[tuple[float, np.ndarray]],
    max_rate: float,
) -> DataFrame:
    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posteriors = (
                batch["posteriors"].flatten().to_numpy().reshape(len(batch), -1)
            )
            previous_rates = rates = np.full(len(batch), initial_rate)
            for momentum, residuals in steps:
                unclipped_rates = (
                    rates
                    + momentum * (rates - previous_rates)
                    - (posteriors * residuals).sum(axis=1)
                )
                previous_rates = rates
                rates = np.clip(unclipped_rates, 0, max_rate)
            yield batch.drop_columns("rate").append_column("rate", pa.array(rates))

    return doc_posteriors.mapInArrow(replay, doc_posteriors.schema)


def balance_languages(
    docs: DataFrame, labels: DataFrame, max_rate: float = 4.0
) -> Mixture:
    """Fit a mixture that weights each language by the square root of its token count.

    ``labels`` has a ``quality`` of 0 or 1 for some ids. Documents with quality 0 are training
    examples for the low-quality domain, which gets zero weight; the rest are examples of their ``lang``.
    """
    quality_lookup = Lookup(
        labels.groupBy("doc_id").agg(F.min("quality").alias("quality")), ["doc_id"]
    )
    domain = when(col("quality") == 0, LOW_QUALITY_DOMAIN).when(
        col("quality") == 1, col("lang")
    )
    labelled = quality_lookup.join(docs.select("doc_id", "lang", "text"))
    model = train_classifier(labelled.select(domain.alias("label"), "text"))

    def compute_weights(supply: Mapping[str, float]) -> dict[str, float]:
        return {
            name: tokens**0.5
            for name, tokens in supply.items()
            if name != LOW_QUALITY_DOMAIN
        }

    return fit_mixture(
        domain_posteriors(docs, model), model.labels, compute_weights, max_rate
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(dataset.path(data_dir, "labels"))


def query_mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate, copy count, most likely domain and that domain's token totals."""
    mixture = balance_languages(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )
    top_domain_index = (
        array_position("posteriors", array_max("posteriors")).cast("int") - 1
    )
    domains = lit(list(mixture.targets)).cast("array<string>")

    def get_top_domain_tokens(tokens_by_domain: Mapping[str, float]) -> Column:
        return get(
            lit(list(tokens_by_domain.values())).cast("array<double>"), top_domain_index
        )

    return mixture.rates.select(
        "doc_id",
        "n_tokens",
        "rate",
        "copies",
        map_from_arrays(domains, "posteriors").alias("posteriors"),
        get(domains, top_domain_index).alias("domain"),
        get_top_domain_tokens(mixture.targets).alias("domain_target_tokens"),
        get_top_domain_tokens(mixture.expected).alias("domain_expected_tokens"),
    )

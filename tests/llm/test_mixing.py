from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from footfall.llm import mixing
from tests.llm.corpus import (
    to_sorted_tuples,
    with_clashing_columns,
    documents,
    edge_case_documents,
    generate_text,
)

DOMAINS = ["web", "books", "code"]


def members(spark, concentration):
    rng = np.random.default_rng(1)
    posteriors = rng.dirichlet(concentration * np.array([0.7, 0.2, 0.1]), 3000)
    rows = [
        (n, n, int(rng.integers(1, 200)), p.tolist()) for n, p in enumerate(posteriors)
    ]
    schema = "doc_id long, text_hash long, n_tokens long, posteriors array<double>"
    return spark.createDataFrame(rows, schema).coalesce(2)


def weighted_domain_token_totals(rows, weight_col):
    return sum(
        row[weight_col] * row.n_tokens * np.array(row.posteriors) for row in rows
    )


def test_soft_memberships_reach_token_targets(spark):
    weights = {"web": 3, "books": 4, "code": 3}
    rows = mixing.fit_mixture(
        members(spark, 0.5), DOMAINS, weights, 10.0, 100_000
    ).rates.collect()
    assert weighted_domain_token_totals(rows, "rate") == pytest.approx(
        [30_000, 40_000, 30_000], rel=2e-3
    )
    assert weighted_domain_token_totals(rows, "copies") == pytest.approx(
        [30_000, 40_000, 30_000], rel=0.1
    )
    assert all(0 <= row.rate <= 10 for row in rows)
    assert all(abs(row.copies - row.rate) < 1 for row in rows)


def test_unreachable_target_is_capped_by_max_rate(spark):
    weights = {"web": 1, "code": 1, "absent": 5}
    mixture = mixing.fit_mixture(members(spark, 0.01), DOMAINS, weights, 1.0, 200_000)
    assert mixture.rates.agg(F.min("rate"), F.max("rate")).first() == (0, 1)
    assert mixture.expected["code"] == pytest.approx(mixture.supply["code"], rel=0.02)
    assert mixture.expected["web"] == pytest.approx(100_000, rel=0.02)
    assert mixture.expected["books"] < 0.02 * mixture.supply["books"]


@pytest.mark.parametrize("max_rate, books", [(1.0, 285_000), (4.0, 490_000)])
def test_rare_domain_does_not_reduce_other_targets(spark, max_rate, books):
    sizes = [699_900, 300_000, 100]
    rows = [(n, n, size, np.eye(3)[n].tolist()) for n, size in enumerate(sizes)]
    schema = "doc_id long, text_hash long, n_tokens long, posteriors array<double>"
    weights = {"web": 50, "books": 49, "code": 1}
    mixture = mixing.fit_mixture(
        spark.createDataFrame(rows, schema), DOMAINS, weights, max_rate
    )
    expected = pytest.approx([500_000, books, 95 * max_rate], rel=2e-3)
    assert weighted_domain_token_totals(mixture.rates.collect(), "rate") == expected
    assert list(mixture.targets.values()) == expected


def test_edge_case_sample_counts_match_assigned_copies(spark):
    rows = edge_case_documents() + [
        (100 + n, generate_text(n, 300, "bb")) for n in range(10)
    ]
    docs = with_clashing_columns(documents(spark, rows))
    docs = docs.withColumn(
        "lang", when(col("doc_id").between(100, 110), "bb").otherwise("aa")
    )
    label_rows = [(doc_id, 1) for doc_id, _ in rows] + [(11, 0), (12, None)]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    mixture = mixing.balance_languages(docs, labels)
    rates = mixture.rates.collect()
    sampled_df = mixing.sample_mixture(docs, mixture)
    assert len(rates) == len(rows) and sampled_df.dtypes == docs.dtypes
    assert all(row.copies > 1 for row in rates if row.doc_id in range(100, 110))
    expected_counts = Counter(row.doc_id for row in rates for _ in range(row.copies))
    assert Counter(row.doc_id for row in sampled_df.collect()) == expected_counts


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_samples_each_document_once_without_labels(spark, rows):
    docs = with_clashing_columns(documents(spark, rows))
    mixture = mixing.balance_languages(
        docs, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert (
        to_sorted_tuples(
            mixing.sample_mixture(docs, mixture).select("doc_id", "text").collect()
        )
        == rows
    )


def test_ground_truth_languages_reach_targets_on_sample_data(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = mixing.query_mixture_rates(spark, sample_dir).join(docs, "doc_id").collect()
    targets = {row.domain: row.domain_target_tokens for row in rows}
    for lang in {row.lang for row in rows}:
        expected = sum(row.rate * row.n_tokens * row.posteriors[lang] for row in rows)
        actual = sum(row.rate * row.n_tokens for row in rows if row.lang == lang)
        assert expected == pytest.approx(targets[lang], rel=0.02)
        assert actual == pytest.approx(targets[lang], rel=0.05)

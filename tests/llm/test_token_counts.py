from pyspark.sql.functions import lit

from footfall.llm.token_counts import count_tokens, query_token_counts
from tests.llm.corpus import (
    to_sorted_tuples,
    with_clashing_columns,
    documents,
    edge_case_documents,
    generate_text,
)
from tests.llm.test_tokenizer import library_encoder, tokenizer

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"


def expected(rows, tokenizer_name=PIECES):
    texts = [(doc_id, text or "") for doc_id, text in rows]
    return to_sorted_tuples(
        (id_, len(text.encode()), len(library_encoder(tokenizer_name)(text)))
        for id_, text in texts
    )


def test_counts_edge_cases_and_caches_each_distinct_text_once(spark, tmp_path):
    rows = edge_case_documents()
    counts_df = count_tokens(
        with_clashing_columns(documents(spark, rows)), tokenizer(PIECES), str(tmp_path)
    )
    assert to_sorted_tuples(counts_df.collect()) == expected(rows)
    assert spark.read.parquet(str(tmp_path)).count() == len(
        {text or "" for _, text in rows}
    )


def test_only_cache_misses_are_encoded_and_appended(spark, tmp_path):
    cached_rows = [(1, generate_text(1, 30))]
    new_rows = [(2, generate_text(2, 30)), (3, generate_text(2, 30))]
    count_tokens(documents(spark, cached_rows), tokenizer(PIECES), f"{tmp_path}/first")
    # Replace the cached count with a sentinel to verify that cache hits are not re-encoded.
    sentinel_df = spark.read.parquet(f"{tmp_path}/first").withColumn(
        "n_tokens", lit(10**12)
    )
    sentinel_df.write.partitionBy("tokenizer").parquet(
        cache_path := f"{tmp_path}/second"
    )

    for _ in range(2):
        counts_df = count_tokens(
            documents(spark, cached_rows + new_rows), tokenizer(PIECES), cache_path
        )
        assert to_sorted_tuples(counts_df.collect()) == [
            (1, len(cached_rows[0][1]), 10**12),
            *expected(new_rows),
        ]
        assert spark.read.parquet(cache_path).count() == 2

    byte_bpe_counts_df = count_tokens(
        documents(spark, cached_rows), tokenizer(BYTES), cache_path
    )
    assert to_sorted_tuples(byte_bpe_counts_df.collect()) == expected(
        cached_rows, BYTES
    )


def test_empty_input(spark, tmp_path):
    assert (
        count_tokens(documents(spark, []), tokenizer(PIECES), str(tmp_path)).count()
        == 0
    )


def test_sample_counts_match_library_encoder(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected_rows = [(*counts, counts[2] > 4096) for counts in expected(rows)]
    assert to_sorted_tuples(
        query_token_counts(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected_rows)

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from footfall.llm import language
from tests.llm.corpus import (
    SYLLABLES,
    to_sorted_tuples,
    with_clashing_columns,
    documents,
    edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    sizes = {"aa": 900, "bb": 60, "cc": 25}
    rows = [
        (generate_text(n, 40, lang), lang)
        for lang, size in sizes.items()
        for n in range(size)
    ]
    rows += [(None, "aa"), ("", "no text"), (generate_text(0, 40, "bb"), None)] + rows[
        :1
    ] * 500
    training_df = spark.createDataFrame(rows, "text string, lang string")
    return language.train_language_model(training_df, max_examples=150)


def test_learns_rare_languages_from_small_sample(model):
    assert model.labels == list(SYLLABLES)
    for index, lang in enumerate(model.labels):
        posteriors, _ = model.posteriors(
            pa.array([generate_text(f"new {n}", 8, lang) for n in range(100)])
        )
        assert (posteriors[:, index] >= model.threshold).mean() >= 0.95


def test_predicts_language_only_for_texts_with_letters(spark, model):
    rows = edge_case_documents()
    predictions = language.identify_languages(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    has_letters = [(doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows]
    assert to_sorted_tuples(
        (row.doc_id, row.lang_pred != "und") for row in predictions
    ) == to_sorted_tuples(has_letters)
    assert all(0 <= row.score <= 1 for row in predictions)
    assert all((row.score == 0) == (row.lang_pred == "und") for row in predictions)
    assert {row.language for row in predictions if row.doc_id in (6, 7, 8, 9)} == {"aa"}


def test_rejects_unknown_script(spark, model):
    docs = documents(
        spark, [(1, "Это текст на языке которого модель никогда не видела")]
    )
    (row,) = language.identify_languages(docs, model).collect()
    assert row.lang_pred in model.labels and row.language == "und"


def test_empty_training_set_and_empty_input(spark, model):
    docs = with_clashing_columns(documents(spark, [(1, "some text")]))
    untrained = language.train_language_model(docs)
    assert to_sorted_tuples(language.identify_languages(docs, untrained).collect()) == [
        (1, "und", 0.0, "und")
    ]
    assert language.identify_languages(documents(spark, []), model).count() == 0


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    true_labels = dict(docs.select("doc_id", "lang").collect())
    predictions = language.query_document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
    assert accuracy >= 0.97
    assert abs(np.mean([row.score for row in held_out]) - accuracy) < 0.03

    # Corrupt the held-out labels to check that they do not leak into training.
    is_held_out = col("doc_id").isin([row.doc_id for row in held_out])
    mislabelled_df = docs.withColumn(
        "lang", when(is_held_out, "zz").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert to_sorted_tuples(
        language.query_document_languages(spark, str(tmp_path)).collect()
    ) == to_sorted_tuples(predictions)

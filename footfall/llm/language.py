"""Language identification with a classifier trained on language-labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from footfall.llm.classifier import (
    MAX_EXAMPLES,
    PREDICTION_BATCH_BYTES,
    Classifier,
    train_classifier,
)
from footfall.llm.documents import (
    Columns,
    doc_id,
    in_fold,
    map_text_batches,
    read_documents,
    sanitized_text,
)

UNDETERMINED = "und"


def train_language_model(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES
) -> Classifier:
    """Train a classifier on at most ``max_examples`` documents that have both ``text`` and ``lang``."""
    return train_classifier(
        docs.select(col("lang").alias("label"), "text"), max_examples
    )


def identify_languages(docs: DataFrame, model: Classifier) -> DataFrame:
    """Predict each document's most likely language, ``lang_pred``, and its calibrated probability, ``score``.

    ``language`` is the final label: the prediction, or ``und`` if the score is below the model's
    threshold. Null texts, texts without letters, and all texts under an untrained model get ``und``
    with score 0. Long texts are not truncated, and ties are broken alphabetically. Each input row
    produces one output row that depends only on its text. Empty input returns no rows.
    """

    def predict(texts: pa.Array) -> Columns:
        posteriors, _ = model.posteriors(texts)
        scores = np.column_stack([posteriors, np.zeros(len(texts))])
        labels = pa.array([*model.labels, UNDETERMINED])
        return {
            "lang_pred": labels.take(scores.argmax(axis=1)),
            "score": scores.max(axis=1),
        }

    texts = docs.select(
        doc_id(), sanitized_text().rlike(r"\p{L}").alias("has_letter"), "text"
    )
    predictions = map_text_batches(
        texts, predict, "lang_pred string, score double", PREDICTION_BATCH_BYTES
    ).select(
        "doc_id",
        when(col("has_letter"), col("lang_pred"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        when(col("has_letter"), col("score")).otherwise(0.0).alias("score"),
    )
    language = when(col("score") >= model.threshold, col("lang_pred")).otherwise(
        UNDETERMINED
    )
    return predictions.withColumn("language", language)


def query_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents and predict the language of all of them."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "language"
    )

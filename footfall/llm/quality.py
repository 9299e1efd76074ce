"""Rule-based quality filtering, backed by a table of per-document metrics and failure bitmasks.

The texts are scanned once to compute the metrics and evaluate every rule. Policies and ablations
use the stored bitmasks, so trying another policy never rescans the corpus.

A word is a run of characters other than ASCII whitespace. A null or empty text has no words and
fails ``too_short``. Long texts are not truncated. Each row is evaluated on its text alone, so
duplicate rows and null ids each get a metrics row, and empty input produces an empty table.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    expr,
    lit,
    when,
)

from footfall.llm.arrays import (
    Ragged,
    TokenizedWords,
    to_byte_arrays,
    split_lines,
    factorize,
    concat_ranges,
    split_words,
)
from footfall.llm.documents import (
    Columns,
    document_key_columns,
    map_text_batches,
    read_documents,
    stored,
    replicate_documents,
)
from footfall.operators.relational import summary_rows

SYMBOLS = b"#*$%&|<>"

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letter_words",
    "n_capital_words",
    "top_word_count",
)

# Failure condition for each rule. A rule's position determines its bit, so append new rules at the end.
RULES = {
    "too_short": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "n_symbols > 5 AND 100 * n_symbols > 25 * n_words",
    "few_letters": "100 * n_letter_words < 60 * n_words",
    "shouting": "100 * n_capital_words > 50 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "one_word_dominates": "top_word_count > 10 AND 100 * top_word_count > 30 * n_words",
    "repeated_lines": "n_dup_lines > 2 AND 100 * n_dup_lines > 50 * n_lines",
    "under_fifty_words": "n_words < 50",
    "very_long": "n_words > 100000",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """The rules that a document must pass. To change a policy, add a new version."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def failures(self) -> Column:
        return col("failure_bits").bitwiseAND(self.mask)


BASE = QualityPolicy("base-1", ("too_short", "repeated_phrases"))
STANDARD = QualityPolicy(
    "standard-1",
    (
        *BASE.rules,
        "many_symbols",
        "few_letters",
        "shouting",
        "odd_word_length",
        "one_word_dominates",
        "repeated_lines",
    ),
)
STRICT = QualityPolicy("strict-1", (*STANDARD.rules, "under_fifty_words", "very_long"))


def build_quality_metrics(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize and return each document's key, quality metrics and ``failure_bits``.

    ``path`` is a new directory to write the table to. If omitted, it is stored as an intermediate table.
    """
    schema = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    raw_metrics = map_text_batches(
        docs.select(*document_key_columns(), "text"), measure, schema, size=1 << 20
    )
    bits = [
        expr(condition).cast("long") * RULE_BITS[name]
        for name, condition in RULES.items()
    ]
    metrics = raw_metrics.withColumn("failure_bits", reduce(Column.bitwiseOR, bits))
    if path is None:
        return stored(metrics)
    metrics.write.parquet(path)
    return docs.sparkSession.read.schema(metrics.schema).parquet(path)


def apply_policy(metrics: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Add the ``kept`` flag, the ``policy`` version and the names of its ``failed_rules``."""
    failed_rules = [
        when(policy.failures().bitwiseAND(bit) != 0, name)
        for name, bit in RULE_BITS.items()
    ]
    return metrics.withColumns(
        {
            "kept": policy.failures() == 0,
            "policy": lit(policy.version),
            "failed_rules": array_compact(array(*failed_rules)),
        }
    )


def compute_rule_ablations(
    metrics: DataFrame, policy: QualityPolicy = STANDARD
) -> DataFrame:
    """For each rule, count its failures and the documents and words kept if the rule were toggled.

    Toggling disables a rule that the policy enforces, or enables one that it does not.
    """
    counts_by_bitmask = metrics.groupBy("failure_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )

    def count_passing(mask: int, count_column: str) -> Column:
        passes = col("failure_bits").bitwiseAND(mask) == 0
        return coalesce(F.sum(when(passes, col(count_column))), lit(0))

    summaries = [
        {
            "rule": name,
            "enforced": name in policy.rules,
            "failed_documents": count_passing(0, "documents")
            - count_passing(bit, "documents"),
            "kept_documents": count_passing(policy.mask, "documents"),
            "kept_documents_if_switched": count_passing(policy.mask ^ bit, "documents"),
            "kept_words": count_passing(policy.mask, "words"),
            "kept_words_if_switched": count_passing(policy.mask ^ bit, "words"),
        }
        for name, bit in RULE_BITS.items()
    ]
    return summary_rows(counts_by_bitmask, summaries)


def filter_by_quality(docs: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Return the documents that pass the policy, preserving all columns."""
    rejected = apply_policy(build_quality_metrics(docs), policy).where(~col("kept"))
    return replicate_documents(docs, rejected.withColumn("copies", lit(0)))


def measure(texts: pa.Array) -> Columns:
    """Compute the :data:`METRIC_COLUMNS` for each text."""
    text = to_byte_arrays(texts)
    words = split_words(text)
    vocabulary = words.vocabulary.cast(pa.string())

    def reduce_per_text(
        word_values: np.ndarray, operation: np.ufunc = np.add
    ) -> np.ndarray:
        return Ragged(word_values, words.ids.offsets).reduce(operation)

    def sum_per_text(vocabulary_values: pa.Array) -> np.ndarray:
        return reduce_per_text(
            vocabulary_values.to_numpy(zero_copy_only=False)[words.ids.values]
        )

    # Assign one id per distinct (document, word) pair.
    doc_word_ids = factorize(words.ids.rows() * len(vocabulary) + words.ids.values)
    symbol_positions = np.flatnonzero(
        reduce(np.logical_or, (text.values == symbol for symbol in SYMBOLS))
    )
    n_lines, n_distinct_lines = _count_lines(text, words)
    return {
        "n_words": words.ids.lengths,
        "word_chars": sum_per_text(pc.utf8_length(vocabulary)),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, text.offsets)),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": reduce_per_text(
            _flag_repeated_phrases(Ragged(doc_word_ids, words.ids.offsets))
        ),
        "n_lines": n_lines,
        "n_letter_words": sum_per_text(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_capital_words": sum_per_text(pc.utf8_is_upper(vocabulary)),
        "top_word_count": reduce_per_text(
            np.bincount(doc_word_ids)[doc_word_ids], np.maximum
        ),
    }


def _count_lines(text: Ragged, words: TokenizedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = split_lines(text)
    non_blank = np.flatnonzero(np.diff(np.searchsorted(words.starts, lines.offsets)))
    line_ids = factorize(
        pc.replace_substring(lines.to_binary().take(non_blank), "\n", "")
    )
    doc_indices = text.row_at(lines.offsets[non_blank])
    _, first_indices = np.unique(
        doc_indices * len(non_blank) + line_ids, return_index=True
    )
    n_texts = len(text.lengths)
    return np.bincount(doc_indices, minlength=n_texts), np.bincount(
        doc_indices[first_indices], minlength=n_texts
    )


def _flag_repeated_phrases(words: Ragged) -> np.ndarray:
    """Flag each word that is part of a 5-gram occurring more than once in the same text."""
    ngram_ids = words.values
    for shift in (1, 2, 1):
        ngram_ids = factorize(ngram_ids * len(ngram_ids) + np.roll(ngram_ids, -shift))
    starts = np.flatnonzero(words.fits(5))
    starts = starts[np.bincount(ngram_ids[starts])[ngram_ids[starts]] > 1]
    is_repeated = np.zeros(len(ngram_ids), bool)
    is_repeated[concat_ranges(starts, np.full(len(starts), 5))] = True
    return is_repeated


def query_quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask and result under the standard policy."""
    results = apply_policy(build_quality_metrics(read_documents(spark, data_dir)))
    leading_columns = [
        "doc_id",
        *METRIC_COLUMNS[:5],
        (BASE.failures() != 0).alias("base_failed"),
        "kept",
    ]
    return results.select(
        *leading_columns, *METRIC_COLUMNS[5:], "failure_bits", "policy", "failed_rules"
    )

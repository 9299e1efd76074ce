"""Cached token counting, so that each text is encoded only once per tokenizer.

The cache is an append-only Parquet directory of content digests and counts, partitioned by
tokenizer version. Counts are deterministic for a given key, so duplicate entries from interrupted
or concurrent runs are harmless.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2, unhex

from footfall.llm.documents import (
    Columns,
    doc_id,
    map_text_batches,
    read_documents,
    stored,
    sanitized_text,
)
from footfall.llm.tokenizer import Tokenizer
from footfall.operators.lookups import Lookup
from footfall.sources.files import Location
from footfall.sources.scratch import new_scratch_path

TOKEN_LIMIT = 4096

_CACHE_SCHEMA = "digest binary, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache_path: str) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes`` and ``n_tokens``, and cache any new counts.

    Text is normalised only in ways that cannot change a count: null becomes the empty string, which
    has no tokens, and invalid UTF-8 bytes are replaced. Long texts are not truncated. There is one
    output row per input row, including null ids and duplicates. Empty input returns no rows.
    """
    spark = docs.sparkSession
    cache_dir = Location(spark, cache_path) / f"tokenizer={tokenizer.version}"
    digest = unhex(sha2("text", 256))
    texts = docs.select(doc_id(), sanitized_text()).withColumn("digest", digest)
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    doc_digests = stored(texts.select("doc_id", n_bytes, "digest"))

    def read_cache() -> DataFrame:
        return spark.read.schema(_CACHE_SCHEMA).parquet(cache_dir.path)

    def deduplicate_texts(df: DataFrame) -> DataFrame:
        """Return the distinct texts. Map-side aggregation shuffles each text once per task."""
        return df.select("digest", "text").distinct()

    if cache_dir.exists():
        uncached_digests = (
            doc_digests.select("digest")
            .distinct()
            .join(read_cache(), "digest", "left_anti")
        )
        uncached_lookup = Lookup(uncached_digests, ["digest"])
        cache_misses = uncached_lookup.join(
            deduplicate_texts(uncached_lookup.narrow(texts)), "left_semi"
        )
    else:
        cache_misses = deduplicate_texts(texts)

    def count_batch_tokens(batch: pa.Array) -> Columns:
        return {"n_tokens": tokenizer.encode(batch).lengths}

    new_counts = stored(
        map_text_batches(cache_misses, count_batch_tokens, "n_tokens long")
    )
    if not (cache_dir.exists() and new_counts.isEmpty()):
        new_counts.write.mode("append").parquet(cache_dir.path)

    count_lookup = Lookup(read_cache().distinct(), ["digest"])
    return count_lookup.join(doc_digests, "left").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def query_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using a fresh cache, and flag those over the context limit."""
    tokenizer = Tokenizer.from_file("piece_bpe_32k.model")
    counts = count_tokens(
        read_documents(spark, data_dir), tokenizer, new_scratch_path(spark, "counts")
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)

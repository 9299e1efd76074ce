"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

DATA_DIR contains ``documents.parquet`` and ``labels.parquet``. Each stage consumes the full output
of the previous one, and every stage except the last preserves the document schema.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.llm import mixing, packing, quality, repeats, simhash
from footfall.llm.documents import run_stages, read_documents
from footfall.llm.tokenizer import Tokenizer
from footfall.session import build_session
from footfall.sources.scratch import cleaned_up


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including null and empty texts."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document, and drop documents left empty."""
    return repeats.remove_duplicate_substrings(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant languages. Rates are capped at 1 to avoid reintroducing duplicates."""
    labels = mixing.read_labels(spark, sf_dir)
    return mixing.sample_mixture(
        docs, mixing.balance_languages(docs, labels, max_rate=1.0)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences stratified by source and return their tokenized segments."""
    tokenizer = Tokenizer.from_file(packing.TOKENIZER_FILE)
    return packing.with_checksums(packing.pack_documents(docs, tokenizer))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeats),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, writing each stage's output to the shared directory."""
    stages = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return run_stages(read_documents(spark, sf_dir), stages)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the sequences")
    args = parser.parse_args()
    with cleaned_up():
        segments = run(build_session("footfall-corpus"), args.data_dir)
        packing.assemble_sequences(segments).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()

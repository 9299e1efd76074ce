"""Helpers for reading documents, processing their text in batches and applying the results."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    crc32,
    explode,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm.arrays import lengths_to_offsets, slices
from footfall.operators.lookups import Lookup
from footfall.sources import dataset
from footfall.sources.scratch import cleaned_up, materialize, working_folder

# Bytes of text a task processes per batch. Temporary arrays use about 20 times as much memory.
BATCH_BYTES = 4 << 20

# Composite key that distinguishes documents even when IDs are null or duplicated.
DOCUMENT_KEY = ["doc_id", "text_hash"]

_LOW_FOOTPRINT_CONF = {
    # Spark otherwise keeps shuffle files until the next garbage collection, so an operator's peak
    # disk usage would be the sum over its steps rather than that of the largest step.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both the JVM and Python hold a batch off-heap, and larger batches would be split anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
}

Columns = Mapping[str, ArrayLike]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(dataset.path(data_dir, "documents"))


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def document_key_columns() -> list[Column]:
    return [doc_id(), xxhash64("text").alias("text_hash")]


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the ID string's CRC-32 modulo ``num_folds`` is ``fold``. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def stored(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared storage and clean up its shuffle files."""
    with _low_footprint_conf(df.sparkSession):
        return materialize(df)


def run_stages(
    df: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Run and materialize each stage in order, deleting scratch tables and earlier outputs."""
    spark, previous_dir = df.sparkSession, None
    for stage in stages:
        output_dir = working_folder(spark)
        with cleaned_up(), _low_footprint_conf(spark):
            result = stage(df)
            result.write.parquet(output_dir.path)
        if previous_dir:
            previous_dir.remove()
        df = spark.read.schema(result.schema).parquet(output_dir.path)
        previous_dir = output_dir
    return df


@contextmanager
def _low_footprint_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in _LOW_FOOTPRINT_CONF}
    try:
        for name, value in _LOW_FOOTPRINT_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def split_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of about ``size`` bytes of text."""
    for batch in batches:
        for start, end in slices(
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy()), size
        ):
            yield batch.slice(start, end - start)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    output_ddl: str,
    size: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of whole texts and replace ``text`` with the columns it returns."""
    schema = StructType(
        df.drop("text").schema.fields + StructType.fromDDL(output_ddl).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size):
            input_columns = dict(zip(batch.column_names, batch.columns))
            yield pa.RecordBatch.from_pydict(
                {**input_columns, **func(batch["text"])}, arrow_schema
            )

    return df.withColumn("text", sanitized_text()).mapInArrow(process_batches, schema)


def replicate_documents(docs: DataFrame, overrides: DataFrame) -> DataFrame:
    """Emit each document ``copies`` times if its key is in ``overrides``, and once otherwise.

    Only the overrides are joined, so the texts are not shuffled as long as the overrides are small.
    """
    copy_counts = overrides.groupBy(*DOCUMENT_KEY).agg(
        F.max("copies").cast("int").alias("copies")
    )
    keyed_docs = docs.select(*document_key_columns(), struct("*").alias("document"))
    repeats = explode(array_repeat(lit(0), coalesce("copies", lit(1))))
    joined = Lookup(copy_counts, DOCUMENT_KEY).join(keyed_docs, "left")
    return joined.select("document", repeats).select("document.*")

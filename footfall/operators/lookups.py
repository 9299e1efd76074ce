"""Lookup table joins that tolerate skewed join keys.

Adaptive query execution splits a skewed join only if nothing else relies on its partitioning,
which rules out most joins that follow or precede an aggregation. Worse, a later aggregation or
window on the same key would then skip its own shuffle, leaving all of a hot key's rows in one task.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import NumericType

from footfall.functions.numbers import total
from footfall.operators.relational import null_safe_join, scalar_aggregate
from footfall.sources.scratch import materialize, materialize_with_metrics

# Maximum in-memory size of a broadcast lookup table. File size is not a reliable estimate, as
# Parquet can compress similar rows a hundredfold.
BROADCAST_BYTES = 64 << 20
_BYTES_PER_FIELD = 16

# Number of 64-bit words in a large table's Bloom filter. With 20 million keys it still rejects 90%
# of non-matching rows. Beyond that false positives increase, but there are no false negatives.
FILTER_WORDS = 1 << 21

# Keys are hashed into buckets, and each bucket gets one salt per ``1 / NUM_CHUNKS`` of all rows.
NUM_BUCKETS = 1 << 16
NUM_CHUNKS = 1 << 12


class Lookup:
    """A lookup table that is materialized and measured once, for null-safe joins on ``keys``.

    ``size_bound`` is a known upper bound on the in-memory size in bytes. If it is small enough to
    broadcast, the table is neither materialized nor measured.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], size_bound: float = math.inf
    ) -> None:
        self.rows = df
        self.keys = list(keys)
        self.size = size_bound
        if not self.is_small:
            self.rows, (self.size,) = materialize_with_metrics(
                df, size=total(estimate_row_size(df))
            )

    @property
    def is_small(self) -> bool:
        return self.size <= BROADCAST_BYTES

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Run an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join with ``df`` on the left.

        A small table is broadcast. For a large one, rows that cannot be in the result are filtered
        out before the shuffle, and hot keys are salted.
        """
        if self.is_small:
            return null_safe_join(df, broadcast(self.rows), self.keys, how)
        return self._salted_join(
            self.narrow(df) if how in ("inner", "left_semi") else df, how
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Semi-join ``df`` to the table, materializing shuffled results so reuse is cheap."""
        matched = self.join(df, "left_semi")
        return matched if self.is_small else materialize(matched)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` to the table's keys without shuffling it. May keep false positives."""
        if self.is_small:
            return self.join(df, "left_semi")

        key_hash = self._key_hash(df)
        word_index = pmod(key_hash, lit(FILTER_WORDS))
        mask = reduce(
            Column.bitwiseOR,
            [_bit_mask(shiftright(key_hash, shift)) for shift in (40, 48, 56)],
        )
        bloom_filter = self.rows.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        may_match = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(mask) == mask
        )
        return df.join(broadcast(materialize(bloom_filter)), may_match, "left_semi")

    def _salted_join(self, df: DataFrame, how: str) -> DataFrame:
        """Join with hot keys salted, growing the table by about ``NUM_CHUNKS / NUM_BUCKETS``."""
        bucket = pmod(self._key_hash(df), lit(NUM_BUCKETS))
        bucket_counts = materialize(df.groupBy(bucket.alias("_bucket")).count())
        salt_count = ceil(
            col("count") / scalar_aggregate(bucket_counts, F.sum("count")) * NUM_CHUNKS
        )
        hot_buckets = bucket_counts.select(
            "_bucket", salt_count.alias("_pieces")
        ).where(col("_pieces") > 1)

        def with_salt_count(side_df: DataFrame) -> DataFrame:
            annotated = side_df.join(
                broadcast(hot_buckets), bucket == col("_bucket"), "left"
            )
            return annotated.fillna(1, ["_pieces"]).drop("_bucket")

        # Salt by partition ID: unlike a row hash it also spreads duplicate rows, and unlike a
        # random number it is stable across task retries.
        salt = spark_partition_id() % col("_pieces")
        all_salts = explode(sequence(lit(0), col("_pieces") - 1))
        salted = with_salt_count(df).withColumn("_salt", salt).drop("_pieces")
        replicated = (
            with_salt_count(self.rows).withColumn("_salt", all_salts).drop("_pieces")
        )
        # Force a sort-merge join, or the planner could broadcast the table based on its file size.
        joined = null_safe_join(
            salted, replicated.hint("merge"), [*self.keys, "_salt"], how
        )
        return joined.drop("_salt")

    def _key_hash(self, df: DataFrame) -> Column:
        """Hash the join keys, cast to their types in ``df`` so that both sides hash equally."""
        return xxhash64(*[col(key).cast(df.schema[key].dataType) for key in self.keys])


def estimate_row_size(df: DataFrame) -> Column:
    """Estimate a row's in-memory bytes: a fixed cost per field plus non-numeric string lengths."""
    byte_lengths = [
        coalesce(octet_length(col(field.name).cast("string")), lit(0))
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    return sum(byte_lengths, lit(_BYTES_PER_FIELD * (len(df.columns) + 1)))


def _bit_mask(number: Column) -> Column:
    """Return a 64-bit mask with one bit set, indexed by the lowest six bits of ``number``."""
    return call_function(
        "shiftleft", lit(1).cast("long"), number.bitwiseAND(63).cast("int")
    )

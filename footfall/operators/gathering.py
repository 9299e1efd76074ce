"""Aggregate after a single shuffle of the input rows into partitions of bounded size.

Spark runs a partial aggregation before shuffling. With high-cardinality groups that saves nothing:
each task holds its whole input in a hash table, and every later step shuffles as much data again.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from footfall.operators.relational import union_by_name

# Keys are counted in this many hash buckets, which bounds the data collected to the driver.
NUM_BUCKETS = 1 << 12
# Fewer rows than this do not justify a separate task, even if a core is idle.
_MIN_ROWS = 10_000


def aggregate_colocated(
    df: DataFrame,
    keys: Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
    rows_per_task: int,
) -> DataFrame:
    """Repartition and apply ``aggregate_fn``, whose every step must group by at least ``keys``.

    ``df`` is counted first, so it should be read directly from files. The number of partitions
    scales with that count. Keys too frequent for one task are aggregated without repartitioning.
    """
    bucket = pmod(xxhash64(*keys), lit(NUM_BUCKETS))
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    skew_threshold = sum(bucket_counts.values()) / NUM_BUCKETS + rows_per_task
    hot_buckets = [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count > skew_threshold
    ]
    unskewed_count = sum(
        count for count in bucket_counts.values() if count <= skew_threshold
    )

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        ceil(unskewed_count / rows_per_task),
        min(parallelism, unskewed_count // _MIN_ROWS),
        1,
    )
    if not hot_buckets:
        return aggregate_fn(df.repartition(num_partitions, *keys))
    is_hot = bucket.isin(hot_buckets)
    repartitioned = df.where(~is_hot).repartition(num_partitions, *keys)
    return union_by_name(aggregate_fn(repartitioned), aggregate_fn(df.where(is_hot)))

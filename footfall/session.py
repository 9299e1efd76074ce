"""SparkSession setup with the recommended configuration for the jobs.

Results do not depend on these settings, so an externally created session also works.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static settings that cannot be changed after the application starts.
STARTUP_SETTINGS = {
    # A refresh generates more classes than the default cache holds, so each batch would recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Runtime settings. Cluster defaults and ``spark-submit --conf`` take precedence.
QUERY_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Concurrent writers let a task skip the sort when it writes only a few date partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # A day exceeds the default 128 groups, so sketches would fall back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Late events are always accepted, so streaming state is never evicted and belongs on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "footfall",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = settings or {}
    spark = builder.config(map={**STARTUP_SETTINGS, **settings}).getOrCreate()
    submitted_conf = spark.sparkContext.getConf()
    for name, value in QUERY_SETTINGS.items():
        if name not in settings and not submitted_conf.contains(name):
            spark.conf.set(name, value)
    return spark


@contextmanager
def unless_set(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set in the session.

    Concurrent jobs also see the value, so only use this for settings that control partitioning.
    """
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)

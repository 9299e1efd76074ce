"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession

from footfall.sources.files import Location

# Scratch directories written within the innermost ``cleaned_up`` block.
_written_folders: ContextVar[list[Location] | None] = ContextVar(
    "written", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_scratch_root(spark)}/footfall-{app_id}/{label}-{uuid4().hex}"


def create_scratch_namespace(spark: SparkSession) -> str:
    """Create a catalog namespace unique to this run and return its name."""
    name = f"footfall_{uuid4().hex}"
    folder = new_scratch_path(spark, "namespace")
    spark.sql(f"CREATE NAMESPACE {name} LOCATION :folder", {"folder": folder})
    return name


def working_folder(spark: SparkSession) -> Location:
    """Return a new scratch location, deleted when the enclosing :func:`cleaned_up` block exits."""
    folder = Location(spark, new_scratch_path(spark, "rows"))
    if (tracked_folders := _written_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back to truncate its lineage.

    Unlike a cache, the result survives executor loss. Unlike a checkpoint, it provides size
    statistics to the planner and supports column pruning.
    """
    return _write_and_reload(df, working_folder(df.sparkSession))


def _write_and_reload(df: DataFrame, folder: Location) -> DataFrame:
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Row]:
    """Like :func:`materialize`, but also return the named aggregates of the written rows."""
    return _collect_metrics(materialize(df), aggregates)


def _collect_metrics(
    df: DataFrame, aggregates: dict[str, Column]
) -> tuple[DataFrame, Row]:
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return df, df.agg(*agg_exprs).first()


class IterationCheckpoints:
    """Rolling checkpoints for algorithms in which each iteration needs only the previous one."""

    def __init__(self) -> None:
        self._latest: Location | None = None

    def save(self, df: DataFrame, **aggregates: Column) -> tuple[DataFrame, Row]:
        """Like :func:`materialize_with_metrics`, but also delete the previous checkpoint."""
        previous, self._latest = self._latest, working_folder(df.sparkSession)
        materialized_df = _write_and_reload(df, self._latest)
        if previous:
            previous.remove()
        return _collect_metrics(materialized_df, aggregates)


@contextmanager
def cleaned_up() -> Iterator[None]:
    """On exit, delete the scratch tables that :func:`materialize` wrote within the block.

    Without this, a stream would accumulate scratch data with every micro-batch. DataFrames created
    in the block may depend on those tables, so write or show them before it exits.
    """
    tracked_folders: list[Location] = []
    token = _written_folders.set(tracked_folders)
    try:
        yield
    finally:
        _written_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()

"""Read-only access to raw exports: nested Parquet files at any depth under a root directory.

Spark skips names that start with ``_`` or ``.``, but exports must be read regardless of their file
or directory name. This module therefore lists the root itself and passes explicit paths to Spark.
"""

import re
from collections.abc import Collection, Iterable, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from footfall.operators.relational import union_by_name
from footfall.schemas import EXPORT, RAW_SCHEMA, no_rows
from footfall.session import unless_set
from footfall.sources import catalog, scratch
from footfall.sources.files import Location

EXPORT_SUFFIX = ".parquet"

_EXPORT_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": f"*{EXPORT_SUFFIX}",
}
# Prefixes of the staging directories where writers keep uncommitted files.
_STAGING_PREFIXES = ("_temporary", ".spark-staging", ".hive-staging", "__magic")
_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")


def is_export(path_col: str) -> Column:
    """Check for the export suffix. Files with another suffix or case are copies, not exports."""
    return col(path_col).endswith(EXPORT_SUFFIX)


def list_exports(spark: SparkSession, root: str | Sequence[str]) -> dict[str, str]:
    """Map each export's URI to its version. Raise an error if a root does not exist."""
    roots = [Location(spark, folder) for folder in _as_list(root)]
    files = (file for folder in roots for file in folder.files(_is_staging_folder))
    return {uri: version for uri, version in files if uri.endswith(EXPORT_SUFFIX)}


def create_file_list_df(
    spark: SparkSession, files: Iterable[str], column: str
) -> DataFrame:
    """Create a DataFrame with one row per file, passed to Spark as a single Arrow table."""
    return spark.createDataFrame(pa.table({column: pa.array(list(files), pa.string())}))


def has_hidden_name(address: str) -> bool:
    """Return whether Spark treats this file name as hidden and will not read it directly."""
    return address.rpartition("/")[2].startswith(("_", "."))


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit Spark's file listing to one task per core instead of one per file."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return unless_set(spark, config_key, spark.sparkContext.defaultParallelism)


def read_exports(spark: SparkSession, uris: Collection[str]) -> DataFrame:
    """Read the given files with the declared schema, adding the source file as ``EXPORT``."""
    reader = spark.read.schema(RAW_SCHEMA).option("recursiveFileLookup", True)
    dfs = [no_rows(spark, f"{RAW_SCHEMA}, {EXPORT} string")]
    if visible_paths := [
        _ensure_readable_path(spark, uri) for uri in uris if not has_hidden_name(uri)
    ]:
        with limit_listing_parallelism(spark):
            dfs.append(with_export_path(reader.parquet(*visible_paths)))
    for uri in filter(has_hidden_name, uris):
        source_url = lit(Location(spark, uri).url())
        dfs.append(
            reader.parquet(_ensure_readable_path(spark, uri)).withColumn(
                EXPORT, source_url
            )
        )
    return union_by_name(*dfs)


def with_export_path(df: DataFrame) -> DataFrame:
    return df.withColumn(EXPORT, col("_metadata.file_path"))


def read_raw(spark: SparkSession, root: str | Sequence[str]) -> DataFrame:
    """Read all exports with the declared schema. Extra fields are ignored; missing ones are null.

    Pass multiple roots if historical exports are archived separately from new ones.
    """
    return read_exports(spark, list_exports(spark, root)).drop(EXPORT)


def discover_raw(spark: SparkSession, root: str | Sequence[str]) -> DataFrame:
    """Read all exports with schema merging. This reads every file's Parquet footer."""
    paths = [_ensure_readable_path(spark, uri) for uri in list_exports(spark, root)]
    with limit_listing_parallelism(spark):
        return spark.read.options(mergeSchema=True, recursiveFileLookup=True).parquet(
            *paths
        )


def register_raw(
    spark: SparkSession,
    root: str | Sequence[str],
    name: str,
    exclude_cols: Sequence[str] = (),
) -> DataFrame:
    """Register the exports as the external table ``name``, using their merged schema.

    A table has a single location, and Spark skips hidden paths within it. Multiple roots, or a
    root with hidden exports, are therefore registered as a session-scoped temporary view instead.
    """
    exports_df = discover_raw(spark, root).drop(*exclude_cols)
    if isinstance(root, str) and not _list_hidden_exports(spark, root):
        catalog.register_folder(
            spark, name, root, exports_df.schema, **_EXPORT_READ_OPTIONS
        )
    else:
        name = name.rpartition(".")[2]
        exports_df.createOrReplaceTempView(name)
    return spark.table(name)


def stream_files(
    spark: SparkSession,
    root: str,
    schema: str = RAW_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``root``, reading each once in arrival order.

    Hidden directories are monitored only if they already contain an export when this is called.
    """
    reader = spark.readStream.schema(schema).options(**_EXPORT_READ_OPTIONS)
    # By default, the file source skips files modified more than a week before the newest one.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folders = {
        "",
        *[file.rpartition("/")[0] for file in _list_hidden_exports(spark, root)],
    }
    # Special characters cannot be escaped inside glob braces, so replace them with a wildcard.
    patterns = ",".join(
        sorted(_GLOB_METACHARACTERS.sub("?", f).replace(",", "?") for f in folders)
    )
    root_glob = _GLOB_METACHARACTERS.sub("?", root.rstrip("/"))
    return reader.parquet(f"{root_glob}{{{patterns}}}" if patterns else root_glob)


def require_disjoint_paths(
    spark: SparkSession, root: str | Sequence[str], target: str
) -> None:
    """Raise ValueError if output in ``target`` could overwrite exports or be read as exports."""
    output = Location(spark, target)
    for folder in _as_list(root):
        raw_root = Location(spark, folder)
        if raw_root.holds(output) or output.holds(raw_root):
            raise ValueError(
                f"the output folder {target} overlaps the raw root {folder}"
            )


def _is_staging_folder(folder_name: str) -> bool:
    return folder_name.startswith(_STAGING_PREFIXES)


def _list_hidden_exports(spark: SparkSession, root: str) -> list[str]:
    """Return the paths, relative to ``root``, of exports that Spark's file listing would skip."""
    prefix = Location(spark, root).uri().rstrip("/")
    relative_paths = (uri.removeprefix(prefix) for uri in list_exports(spark, root))
    return [path for path in relative_paths if "/_" in path or "/." in path]


def _ensure_readable_path(spark: SparkSession, address: str) -> str:
    """Return the file's glob-escaped path, or the path of a scratch copy if its name is hidden."""
    if not has_hidden_name(address):
        return _GLOB_METACHARACTERS.sub(r"\\\g<0>", address)
    scratch_copy = scratch.working_folder(spark) / f"export{EXPORT_SUFFIX}"
    Location(spark, address).copy_to(scratch_copy)
    return scratch_copy.path


def _as_list(root: str | Sequence[str]) -> list[str]:
    return [root] if isinstance(root, str) else list(root)

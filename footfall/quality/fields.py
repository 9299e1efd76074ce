"""Catalog of export fields, with the schema layouts that contain them and their non-null counts."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, struct
from pyspark.sql.types import ArrayType, DataType, StructType

from footfall.operators.relational import union_by_name, summary_rows
from footfall.sources import dataset
from footfall.sources.raw import discover_raw, register_raw


class _LeafField(NamedTuple):
    """A schema leaf. ``value`` selects it from ``rows``, where enclosing arrays are exploded."""

    path: tuple[str, ...]
    data_type: DataType
    rows: DataFrame
    value: Column


def catalog_raw_exports(
    spark: SparkSession,
    root: str | Sequence[str],
    table_name: str,
    layouts: Mapping[str, str],
    excluded_columns: Sequence[str] = (),
) -> DataFrame:
    """Register the exports under ``root`` as ``table_name`` and return their field catalog.

    ``layouts`` maps each schema layout to compare to its directory. ``excluded_columns`` are
    omitted from both the table and the catalog.
    """
    layout_dfs = {
        layout: discover_raw(spark, directory) for layout, directory in layouts.items()
    }
    return field_catalog(
        register_raw(spark, root, table_name, excluded_columns), layout_dfs
    )


def field_catalog(exports: DataFrame, layouts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per leaf field of ``exports``, reading each column once.

    ``filled`` is the field's non-null count, taken per element inside arrays. Each entry in
    ``layouts`` adds an ``in_<name>`` column indicating whether that layout contains the field.
    """
    paths_by_layout = {
        name: {leaf.path for leaf in _iter_leaf_fields(df)}
        for name, df in layouts.items()
    }
    summaries = defaultdict(list)
    for leaf in _iter_leaf_fields(exports):
        summaries[leaf.rows].append(
            {
                "field_path": ".".join(leaf.path),
                "data_type": leaf.data_type.simpleString(),
                **{
                    f"in_{name}": leaf.path in paths
                    for name, paths in paths_by_layout.items()
                },
                "filled": count(leaf.value),
            }
        )
    return union_by_name(
        *[summary_rows(df, field_stats) for df, field_stats in summaries.items()]
    )


def _iter_leaf_fields(exports: DataFrame) -> Iterator[_LeafField]:
    """Yield every leaf field of a nested schema with its path. Arrays add no path segment."""

    def traverse(
        path: tuple, data_type: DataType, df: DataFrame, value: Column
    ) -> Iterator[_LeafField]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from traverse(
                    (*path, field.name), field.dataType, df, value[field.name]
                )
        elif isinstance(data_type, ArrayType):
            exploded = df.select(explode(value).alias("entry"))
            yield from traverse(path, data_type.elementType, exploded, col("entry"))
        else:
            yield _LeafField(path, data_type, df, value)

    return traverse(
        (), exports.schema, exports.select(struct("*").alias("row")), col("row")
    )


def query_catalog_raw_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register raw events and arrivals as ``raw_exports`` and list the fields of both layouts."""
    layouts = {
        "old": dataset.path(data_dir, "raw_events"),
        "new": dataset.path(data_dir, "raw_arrivals"),
    }
    delivery_columns = ("file_path", "arrived_at")
    return catalog_raw_exports(
        spark, list(layouts.values()), "raw_exports", layouts, delivery_columns
    )

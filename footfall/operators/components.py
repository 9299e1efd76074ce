"""Connected components of a graph whose edges have ``source`` and ``target`` columns.

Large-star and small-star steps alternate (Kiveris et al., SoCC 2014), so a chain of any length
collapses in a logarithmic number of iterations. Neighbours are aggregated, never collected into
lists, and edges of high-degree nodes are salted. Each iteration is checkpointed to shared storage,
so losing an executor recomputes at most one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from footfall.operators.lookups import Lookup, estimate_row_size
from footfall.sources.scratch import IterationCheckpoints


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with their component's minimum node as ``component``, omitting that node."""
    endpoints = ("source", "target")
    star_edges = (
        edges.where(col("source") != col("target"))
        .select(greatest(*endpoints).alias("high"), least(*endpoints).alias("low"))
        .distinct()
        .withColumn("moved", lit(True))
    )
    checkpoints = IterationCheckpoints()
    while True:
        # The edge count never grows, and each new edge takes both endpoints from existing edges.
        size_bound = count("*") * 2 * F.max(estimate_row_size(star_edges))
        current_edges, metrics = checkpoints.save(
            star_edges, moved=count_if("moved"), size=size_bound
        )
        if not metrics["moved"]:
            return current_edges.select(
                col("high").alias("node"), col("low").alias("component")
            )
        star_edges = _small_star(
            _large_star(current_edges, metrics["size"]), metrics["size"]
        )


def _with_min_neighbour(edges: DataFrame, endpoint: str, size_bound: int) -> DataFrame:
    """Add ``least``, the minimum neighbour of each ``endpoint``, or null if none is smaller."""
    min_neighbours = edges.groupBy(col("high").alias(endpoint)).agg(
        F.min("low").alias("least")
    )
    return Lookup(min_neighbours, [endpoint], size_bound=size_bound).join(edges, "left")


def _large_star(edges: DataFrame, size_bound: int) -> DataFrame:
    """Replace each edge's low endpoint with its minimum neighbour, if that is smaller."""
    return _with_min_neighbour(edges, "low", size_bound).select(
        "high", coalesce("least", "low").alias("low"), isnotnull("least").alias("moved")
    )


def _small_star(edges: DataFrame, size_bound: int) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and attach its other smaller ones there."""
    is_min_neighbour = col("low") == col("least")
    return (
        _with_min_neighbour(edges, "high", size_bound)
        .groupBy(
            when(is_min_neighbour, col("high")).otherwise(col("low")).alias("high"),
            col("least").alias("low"),
        )
        .agg(bool_or(col("moved") | ~is_min_neighbour).alias("moved"))
    )

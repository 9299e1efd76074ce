"""Iterative graph algorithms implemented as joins and aggregations.

Nodes have a ``node`` column, and edges have ``source`` and ``target``. Each algorithm periodically
checkpoints to shared storage, which truncates lineage and limits recomputation after an executor
is lost. Neighbours are aggregated, never collected into lists, so high-degree nodes are safe.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count_if, isnull, lit, when

from footfall.functions.numbers import total
from footfall.operators.lookups import Lookup
from footfall.operators.relational import union_by_name
from footfall.sources.scratch import IterationCheckpoints

STEPS_PER_CHECKPOINT = 12
LINK_BYTES_PER_TASK = 16 << 20


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each node's PageRank as ``rank``, using edge ``weight`` and uniform teleportation.

    The ranks are proportional to the solution of ``score = 1 + damping * inflow(score)``, which
    needs no special case for dangling nodes. Their total error is less than ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and less than 1")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    damped_weight = (damping * col("weight") / col("outflow")).alias("share")
    transitions = edges.join(out_weights, "source").select(
        "source", "target", damped_weight
    )
    edge_lookup = Lookup(union_by_name(transitions, _self_loops(nodes)), ["source"])

    score = col("score")
    delta = col("score") - col("before")
    update_aggs = (
        (1 + total(score * col("share"))).alias("score"),
        F.max(when(isnull("share"), score)).alias("before"),
    )
    scores = nodes.select(col("node").alias("source"), lit(1.0).alias("score"))
    checkpoints = IterationCheckpoints()
    while True:
        scores, metrics = checkpoints.save(
            _propagate_values(scores, edge_lookup, *update_aggs),
            mass=total(score),
            residual=total(F.abs(delta)),
            drift=avg(delta),
        )
        if metrics["residual"] <= tolerance * (1 - damping) / 2 * metrics["mass"]:
            return scores.select("source", score / metrics["mass"]).toDF("node", "rank")
        # Rescale to cancel drift in the total score, which removes the slowest-decaying error.
        scores = scores.select(
            "source", (1 + (score - 1) / (1 - metrics["drift"])).alias("score")
        )


def shortest_depths(nodes: DataFrame, edges: DataFrame, start: str) -> DataFrame:
    """Return the minimum hop count from ``start`` to each reachable node, as ``depth``."""
    unit_edges = edges.select("source", "target", lit(1).alias("length"))
    self_loops = _self_loops(nodes).withColumn("length", lit(0))
    edge_lookup = Lookup(union_by_name(unit_edges, self_loops), ["source"])

    min_depth = F.min(col("depth") + col("length")).alias("depth")
    visited = (
        nodes.where(col("node") == start).select("node", lit(0)).toDF("source", "depth")
    )
    checkpoints = IterationCheckpoints()
    for frontier_depth in count(STEPS_PER_CHECKPOINT, STEPS_PER_CHECKPOINT):
        visited, metrics = checkpoints.save(
            _propagate_values(visited, edge_lookup, min_depth),
            newest=count_if(col("depth") == frontier_depth),
        )
        if not metrics["newest"]:
            return visited.withColumnRenamed("source", "node")


def _self_loops(nodes: DataFrame) -> DataFrame:
    """Return a self-loop per node, which retains it in the next step without an extra join."""
    return nodes.select("node", "node").toDF("source", "target")


def _propagate_values(
    node_values: DataFrame, edge_lookup: Lookup, *aggregates: Column
) -> DataFrame:
    """Repeatedly send each ``source``'s values along its edges and aggregate them by target.

    A site's graph is often small regardless of event volume, so the partition count is based on
    the measured size of the edges. Otherwise scheduling overhead would dominate the computation.
    """
    node_values = node_values.repartition(
        1 + edge_lookup.size // LINK_BYTES_PER_TASK, "source"
    )
    edges = (
        broadcast(edge_lookup.rows)
        if edge_lookup.is_small
        else edge_lookup.rows.hint("merge")
    )
    for _ in range(STEPS_PER_CHECKPOINT):
        messages_by_target = node_values.join(edges, "source").groupBy(
            col("target").alias("source")
        )
        node_values = messages_by_target.agg(*aggregates)
    return node_values

"""Absorbing Markov chains, represented as rows of ``source``, ``target`` and ``weight``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from footfall.functions.numbers import total
from footfall.operators.relational import union_by_name
from footfall.sources.scratch import IterationCheckpoints, materialize

# Truncate the series once the total unabsorbed probability across all walks falls below this.
_CONVERGENCE_TOLERANCE = 1e-13


def expected_visits(transitions: DataFrame) -> DataFrame:
    """Compute the expected ``visits`` to ``target`` for a random walk starting at ``source``.

    The weights in ``transitions`` are probabilities. A state's absorption probability is 1 minus
    its outgoing weights, and every walk must eventually be absorbed. The result is the fundamental
    matrix ``I + Q + Q^2 + ...``, with zero entries omitted. Each iteration doubles the number of
    terms summed, so long walks need few iterations.
    """
    states = transitions.select(
        explode(array("source", "target")).alias("state")
    ).distinct()
    identity_matrix = states.select("state", "state", lit(1.0)).toDF(
        "source", "target", "visits"
    )
    walks = materialize(
        union_by_name(
            identity_matrix, transitions.withColumnRenamed("weight", "chance")
        )
    )
    checkpoints = IterationCheckpoints()
    while True:
        walks, metrics = checkpoints.save(
            _double_walk_length(walks), going_on=total("chance")
        )
        if metrics["going_on"] < _CONVERGENCE_TOLERANCE:
            return walks.where(col("visits") > 0).drop("chance")


def _double_walk_length(walks: DataFrame) -> DataFrame:
    """Advance ``visits`` (before step n) and ``chance`` (probability at step n) to step 2n."""
    transitions = walks.where(col("chance") > 0).select("source", "target", "chance")
    value_columns = ("visits", "chance")
    extended_walks = (
        walks.withColumnRenamed("target", "via")
        .join(transitions.toDF("via", "target", "onward"), "via")
        .select(
            "source",
            "target",
            *[(col(name) * col("onward")).alias(name) for name in value_columns]
        )
    )
    return (
        union_by_name(walks.drop("chance"), extended_walks)
        .groupBy("source", "target")
        .agg(*[total(name).alias(name) for name in value_columns])
    )

"""Markov chain attribution of conversions to traffic media, based on removal effects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnull,
    lit,
    struct,
    substr,
    when,
)

from footfall.functions.events import VISITOR_KEY, moment
from footfall.functions.numbers import ratio, total
from footfall.operators.chains import expected_visits
from footfall.operators.lookups import Lookup
from footfall.operators.relational import scalar_aggregate, union_by_name
from footfall.operators.sessions import sessions
from footfall.operators.timeline import with_previous
from footfall.sources import dataset
from footfall.sources.scratch import materialize

NO_MEDIUM = "(not set)"

# Markov chain states. Channels are prefixed so that no medium collides with the conversion state.
_WIN, _CHANNEL = "win", "channel:"
_MAX_TIMESTAMP = 2**62


def count_channel_transitions(events: DataFrame) -> DataFrame:
    """Count channel-to-channel transitions in journeys, and conversions at the target channel.

    A journey is a visitor's sessions ordered by start time (nulls last), up to and including the
    first conversion. Its first transition has a null ``source``.
    """
    order_columns = ("moment", "session_id")
    session_start = coalesce(F.min(moment()), lit(_MAX_TIMESTAMP)).alias("moment")
    channel = concat(lit(_CHANNEL), coalesce("traffic_medium", lit(NO_MEDIUM)))
    touchpoints = materialize(
        sessions(events, session_start, attributes=["traffic_medium"]).select(
            VISITOR_KEY, *order_columns, "converted", channel.alias("target")
        )
    )
    first_conversion = F.min(struct(*order_columns)).alias("win")
    converters = Lookup(
        touchpoints.where("converted").groupBy(VISITOR_KEY).agg(first_conversion),
        [VISITOR_KEY],
    )
    is_in_journey = isnull("win") | (struct(*order_columns) <= col("win"))
    journeys = converters.join(touchpoints, "left").where(is_in_journey)
    return (
        with_previous(journeys, [VISITOR_KEY], order_columns, carry=["target"])
        .groupBy(col("previous.target").alias("source"), "target")
        .agg(count("*").alias("moves"), count_if("converted").alias("wins"))
    )


def markov_attribution(events: DataFrame) -> DataFrame:
    """Return each medium's removal effect and attributed conversions, null if no journey converts.

    Removing a channel loses exactly the conversions whose journeys include it, so the chain is
    solved once rather than once per channel. The fitted chain reproduces the observed visit and
    conversion counts, so the number of journeys reaching a channel equals its total visits divided
    by the expected visits to it in a journey that starts there.
    """
    transition_counts = materialize(count_channel_transitions(events))
    channel_totals = transition_counts.groupBy(col("target").alias("source")).agg(
        F.sum("moves").alias("visits"), F.sum("wins").alias("wins")
    )
    channel_edges = transition_counts.join(channel_totals, "source").select(
        "source", "target", "moves", "visits"
    )
    conversion_edges = channel_totals.withColumns(
        {"target": lit(_WIN), "moves": col("wins")}
    )
    probability = ratio("moves", "visits").alias("weight")
    transition_matrix = union_by_name(channel_edges, conversion_edges).select(
        "source", "target", probability
    )

    def sum_visits_to(state: Column | str) -> Column:
        return total(when(col("target") == state, col("visits")))

    removal_losses = materialize(
        expected_visits(transition_matrix)
        .groupBy("source")
        .agg(
            ratio(sum_visits_to(_WIN), sum_visits_to(col("source"))).alias(
                "wins_per_visit"
            )
        )
        .join(channel_totals, "source")
        .withColumn("lost", col("visits") * col("wins_per_visit"))
    )
    total_conversions = scalar_aggregate(removal_losses, F.sum("wins"))
    return removal_losses.select(
        substr("source", lit(len(_CHANNEL) + 1)).alias("channel"),
        ratio("lost", total_conversions).alias("removal_effect"),
        (
            total_conversions
            * ratio("lost", scalar_aggregate(removal_losses, F.sum("lost")))
        ).alias("conversions"),
    )


def query_markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions to traffic media in proportion to their removal effects."""
    return markov_attribution(dataset.events(spark, data_dir))

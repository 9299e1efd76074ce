"""Change data capture (CDC) on visitor profiles, for consumers that sync incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    lit,
    split,
    struct,
    when,
)

from footfall.functions.events import VISITOR_KEY
from footfall.functions.text import concat_matching_names
from footfall.marts.profile import dim_visitor_profile
from footfall.operators.lookups import Lookup
from footfall.operators.relational import union_by_name
from footfall.plans.incremental import MART_INPUT_COLUMNS
from footfall.sources import dataset


def profile_changes(history: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return the profiles ``new_events`` adds or changes over ``history``, with changed columns.

    Only visitors in ``new_events`` are profiled, and each differs at least in its event count.
    ``days_since_last_visit`` is excluded because a later date changes it for every visitor.
    """
    visitors = Lookup(new_events.select(VISITOR_KEY).distinct(), [VISITOR_KEY])
    profiles = _build_old_and_new_profiles(
        visitors.matching(history.select(*MART_INPUT_COLUMNS)), new_events
    )
    old, new = col("old"), col("new")
    compared_cols = profiles.schema["new"].dataType.fieldNames()
    change_flags = {name: ~new[name].eqNullSafe(old[name]) for name in compared_cols}
    events_added, revenue_added = (
        new[name] - coalesce(old[name], lit(0))
        for name in ("total_events", "total_revenue_usd")
    )
    return profiles.select(
        VISITOR_KEY,
        when(old.isNotNull(), "changed").otherwise("added").alias("change_type"),
        when(old.isNotNull(), concat_matching_names(change_flags)).alias(
            "changed_columns"
        ),
        events_added.cast("long").alias("events_added"),
        revenue_added.cast("decimal(13,2)").alias("revenue_added_usd"),
    )


def _build_old_and_new_profiles(history: DataFrame, new_events: DataFrame) -> DataFrame:
    """Build each visitor's profile before and after ``new_events`` as structs ``old`` and ``new``.

    Both are built in one pass by treating ``old:<id>`` and ``new:<id>`` as separate visitors.
    """
    events = union_by_name(
        history.withColumn("version", explode(lit(["old", "new"]))),
        new_events.withColumn("version", lit("new")),
    )
    profiles = dim_visitor_profile(
        events.withColumn(VISITOR_KEY, concat_ws(":", "version", VISITOR_KEY))
    )
    profile = struct(*profiles.drop(VISITOR_KEY, "days_since_last_visit").columns)
    version, visitor_id = (
        get(split(VISITOR_KEY, ":", limit=2), index) for index in (0, 1)
    )
    return profiles.groupBy(visitor_id.alias(VISITOR_KEY)).agg(
        *[F.max(when(version == name, profile)).alias(name) for name in ("old", "new")]
    )


def query_profile_changes_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles changed by the new events, for consumers that sync incrementally."""
    return profile_changes(
        dataset.events(spark, data_dir), dataset.new_events(spark, data_dir)
    )

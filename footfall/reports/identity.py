"""Identity resolution for visitors linked directly or transitively by shared logins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif

from footfall.functions.events import VISITOR_KEY, all_not_null
from footfall.operators.components import connected_components
from footfall.operators.lookups import Lookup
from footfall.operators.relational import union_by_name
from footfall.sources import dataset
from footfall.sources.scratch import materialize


def identity_stitching(events: DataFrame) -> DataFrame:
    """Map visitors to identities keyed by minimum visitor id, with visitor and login counts.

    Null and empty ids are treated as missing. Each login is represented by its minimum visitor id,
    so visitors who share a login form a star graph instead of needing pairwise edges.
    """
    visitor_logins = materialize(
        events.where(col(VISITOR_KEY) != "")
        .select(
            col(VISITOR_KEY).alias("node"), nullif("user_id", lit("")).alias("login")
        )
        .distinct()
    )
    valid_logins = visitor_logins.where(all_not_null("login"))
    representatives = Lookup(
        valid_logins.groupBy("login").agg(F.min("node").alias("owner")), ["login"]
    )
    edges = (
        representatives.join(valid_logins)
        .select("node", "owner")
        .toDF("source", "target")
    )
    visitors = materialize(
        union_by_name(
            visitor_logins.select("node"),
            representatives.rows.withColumnRenamed("owner", "node"),
        )
        .groupBy("node")
        .agg(count("login").alias("owned_logins"))
        .join(connected_components(edges), "node", "left")
        .select(
            "node", "owned_logins", coalesce("component", "node").alias("identity_id")
        )
    )
    identity_counts = visitors.groupBy("identity_id").agg(
        count("*").alias("identity_visitors"),
        F.sum("owned_logins").alias("identity_logins"),
    )
    visitors_with_counts = Lookup(identity_counts, ["identity_id"]).join(visitors)
    return visitors_with_counts.select(
        col("node").alias(VISITOR_KEY), *identity_counts.columns
    )


def query_identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve visitors into cross-device identities."""
    return identity_stitching(dataset.events(spark, data_dir))

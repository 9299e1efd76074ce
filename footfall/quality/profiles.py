"""Data quality checks for the visitor marts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from footfall.functions.events import VISITOR_KEY
from footfall.functions.measures import ACQUISITION_COLUMNS
from footfall.functions.numbers import ratio, total
from footfall.marts.profile import dim_visitor_profile
from footfall.marts.users import dim_users
from footfall.operators.relational import null_safe_join, union_by_name, summary_rows
from footfall.sources import dataset
from footfall.sources.scratch import materialize

# Columns that both visitor marts have but define differently.
SHARED_COLUMNS = (
    "country",
    "city",
    "preferred_device",
    "operating_system",
    "browser",
    *ACQUISITION_COLUMNS,
)


def profile_invariants(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Count the rows that violate each documented invariant of the visitor profile.

    Events without sessions or dates cause real violations. A rule that evaluates to null counts
    as a violation.
    """
    touch_columns = {
        VISITOR_KEY: VISITOR_KEY,
        "first_seen_date": "event_date",
        **ACQUISITION_COLUMNS,
    }
    touches = events.select(
        *[col(column).alias(name) for name, column in touch_columns.items()]
    )
    distinct_touches = touches.distinct().withColumn("first_touch", lit(True))
    rules = {**_row_rules(), "first_touch": col("first_touch")}
    rule_results = materialize(
        null_safe_join(profiles, distinct_touches, list(touch_columns), "left").select(
            VISITOR_KEY,
            *[
                condition.eqNullSafe(True).alias(name)
                for name, condition in rules.items()
            ]
        )
    )
    uniqueness_summary = (
        rule_results.groupBy(VISITOR_KEY)
        .count()
        .agg(
            lit("one_row_per_visitor").alias("rule_name"),
            total("count").alias("checked"),
            total(when(col("count") > 1, col("count"))).alias("violations"),
        )
    )
    rule_summaries = [
        {"rule_name": name, "checked": count("*"), "violations": count_if(~col(name))}
        for name in rules
    ]
    return union_by_name(uniqueness_summary, summary_rows(rule_results, rule_summaries))


def _row_rules() -> dict[str, Column]:
    visitor_type = col("visitor_type")
    sessions = col("total_sessions")
    has_revenue = col("total_revenue_usd") > 0
    return {
        "visitor_type": ((visitor_type == "New") & (sessions == 1))
        | ((visitor_type == "Returning") & (sessions > 1)),
        "value_flags": ((col("is_high_value") == 1) == has_revenue)
        & col("has_converted").isin(0, 1),
        "journey_dates": (col("first_seen_date") <= col("last_seen_date"))
        & (col("days_since_first_visit") >= 0)
        & (col("days_since_last_visit") >= 0)
        & (col("active_days") >= 1),
        "session_ratios": (sessions > 0) & (sessions >= col("bounce_sessions")),
    }


def compare_visitor_marts(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count mismatches per shared column between users (max) and profiles (mode or first value)."""
    joined = null_safe_join(
        users.select(VISITOR_KEY, struct(*SHARED_COLUMNS).alias("user")),
        profiles.select(VISITOR_KEY, struct(*SHARED_COLUMNS).alias("profile")),
        [VISITOR_KEY],
    )

    def compare_column(name: str) -> dict:
        user_value = col("user")[name]
        profile_value = col("profile")[name]
        return {
            "column_name": name,
            "visitors": count("*"),
            "differing": count_if(~user_value.eqNullSafe(profile_value)),
            "null_in_profile_only": count_if(
                user_value.isNotNull() & profile_value.isNull()
            ),
        }

    mismatch_counts = summary_rows(
        joined, [compare_column(name) for name in SHARED_COLUMNS]
    )
    return mismatch_counts.withColumn("differing_share", ratio("differing", "visitors"))


def query_profile_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the visitor profile's documented invariants on the full dataset."""
    events = dataset.events(spark, data_dir)
    return profile_invariants(dim_visitor_profile(events), events)


def query_compare_visitor_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the users and profile marts disagree on their shared columns."""
    events = dataset.events(spark, data_dir)
    return compare_visitor_marts(dim_users(events), dim_visitor_profile(events))

"""Validation and loading of the visitor profile table.

Parquet enforces neither non-null keys nor string lengths, so these constraints are checked here.
Strings are never truncated: an invalid row is written unchanged to a table of rejected rows, along
with the names of the columns that failed validation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from footfall.functions.events import VISITOR_KEY
from footfall.functions.text import concat_matching_names
from footfall.marts.profile import DIM_VISITOR_PROFILE, dim_visitor_profile
from footfall.marts.store import Mart, MartStore, MartVersion
from footfall.sources import dataset, scratch

REJECTED_PROFILES = Mart(
    "refused_visitor_profiles", f"{DIM_VISITOR_PROFILE.schema}, broken_columns string"
)

# Maximum length of each string column in the profile table, in Unicode code points.
MAX_COLUMN_LENGTHS = {
    "user_pseudo_id": 64,
    "visitor_type": 10,
    "most_visited_page_title": 512,
    "preferred_device": 32,
    "preferred_platform": 32,
    "acquisition_source": 256,
    "acquisition_medium": 256,
    "acquisition_campaign": 256,
    "country": 128,
    "city": 128,
    "browser": 128,
    "operating_system": 128,
}


class RejectedProfilesError(ValueError):
    """Raised when a strict load finds profiles that violate the table's constraints."""


def broken_columns() -> Column:
    """Return the comma-separated names of invalid columns, or an empty string if all are valid."""
    violations = {
        name: length(name) > limit for name, limit in MAX_COLUMN_LENGTHS.items()
    }
    violations[VISITOR_KEY] |= col(VISITOR_KEY).isNull()
    return concat_matching_names(violations)


def validate_profiles(
    profiles: DataFrame, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return accepted and rejected profiles, computed once. If ``strict``, raise on rejections."""
    validated = scratch.materialize(
        profiles.withColumn("broken_columns", broken_columns())
    )
    is_rejected = col("broken_columns") != ""
    if strict:
        _raise_if_rejected(validated.where(is_rejected))
    return validated.where(~is_rejected), validated.where(is_rejected)


def stage_profiles(
    store: MartStore, profiles: DataFrame, strict: bool = False
) -> list[MartVersion]:
    """Write the accepted and rejected profiles as new, unpublished versions."""
    is_valid = broken_columns() == ""
    with store.stage_fitting(DIM_VISITOR_PROFILE, profiles, is_valid) as (
        accepted_version,
        invalid,
    ):
        rejected = invalid.withColumn("broken_columns", broken_columns())
        if strict:
            _raise_if_rejected(rejected)
        return [accepted_version, store.stage(REJECTED_PROFILES, rejected)]


def _raise_if_rejected(rejected: DataFrame) -> None:
    count, example = rejected.agg(F.count("*"), F.max("broken_columns")).first()
    if count:
        raise RejectedProfilesError(
            f"{count} profile(s) do not fit, for example in {example}"
        )


def load_profiles(store: MartStore, profiles: DataFrame, strict: bool = False) -> None:
    """Overwrite the profile table. If ``strict``, any rejection raises and leaves it unchanged."""
    store.publish(stage_profiles(store, profiles, strict))


def query_typed_profile_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all profiles, then read both tables back to report which were rejected and why."""
    store = MartStore.in_scratch(spark)
    load_profiles(store, dim_visitor_profile(dataset.events(spark, data_dir)))
    accepted = store.read(DIM_VISITOR_PROFILE).select(
        VISITOR_KEY, lit("").alias("broken_columns"), lit(True).alias("is_stored")
    )
    rejected = store.read(REJECTED_PROFILES).select(
        VISITOR_KEY, "broken_columns", lit(False).alias("is_stored")
    )
    return accepted.unionByName(rejected)

"""Checks on the marts' dimension values, to detect changed or inconsistent tracking tags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, date_add, greatest, lit, trim

from footfall.functions.events import CHANNEL_COLUMNS, all_not_null
from footfall.functions.numbers import ratio, total
from footfall.functions.ordering import frequency_sort_key
from footfall.functions.times import week_start
from footfall.operators.relational import union_by_name
from footfall.operators.tallies import count_low_cardinality_values
from footfall.sources import dataset
from footfall.sources.scratch import materialize

DIMENSIONS = (
    "event_name",
    "platform",
    "device_category",
    "device_os",
    "device_browser",
    "geo_country",
    "geo_city",
    *CHANNEL_COLUMNS,
)

# Collation that ignores case, accents and Unicode normalization form.
_LOOSE_COLLATION = "UNICODE_CI_AI"


def spelling_variants(
    events: DataFrame, attributes: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Find variants of a more frequent value in case, accents, Unicode form or surrounding spaces.

    The marts compare strings exactly, so each variant forms its own group, and a variant of
    ``page_view`` is not counted as a page view. Frequency ties go to the spelling that sorts first.
    """
    # Each window partition holds only the distinct spellings of one value.
    variant_window = Window.partitionBy(
        "attribute", collate(trim("value"), _LOOSE_COLLATION)
    )
    return (
        count_low_cardinality_values(events, [], attributes)
        .where(all_not_null("value"))
        .select(
            "attribute",
            col("value").alias("variant"),
            col("occurrences").alias("events"),
            F.min(frequency_sort_key())
            .over(variant_window)["value"]
            .alias("usual_value"),
            F.max("occurrences").over(variant_window).alias("usual_events"),
        )
        .where(col("variant") != col("usual_value"))
    )


def dimension_drift(
    events: DataFrame, attributes: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Measure the week-over-week drift in each attribute's value distribution.

    ``drift`` is the total variation distance from the previous week's distribution, from 0 to 1.
    ``top_gainer`` is the value whose share increased most, and ``top_gain`` is that increase. Null
    is treated as a value, so a field that stops being sent shows up as a gain for null.
    """
    dated_events = events.where(all_not_null("event_date")).withColumn(
        "week_start", week_start("event_date")
    )
    weekly_counts = materialize(
        count_low_cardinality_values(dated_events, ["week_start"], attributes)
    )
    aligned_counts = union_by_name(
        weekly_counts.withColumnRenamed("occurrences", "now"),
        weekly_counts.withColumnRenamed("occurrences", "before").withColumn(
            "week_start", date_add("week_start", 7)
        ),
    )
    group_keys = ["week_start", "attribute"]
    weekly_totals = aligned_counts.groupBy(*group_keys).agg(
        F.sum("now").alias("events"), F.sum("before").alias("events_before")
    )
    # Compare shares over a common denominator so that ties are exact.
    current_total, previous_total = (
        col(name).cast("decimal(18,0)") for name in ("events", "events_before")
    )
    gain = col("now") * previous_total - col("before") * current_total
    return (
        aligned_counts.groupBy(*group_keys, "value")
        .agg(total("now").alias("now"), total("before").alias("before"))
        .join(weekly_totals.where(all_not_null("events", "events_before")), group_keys)
        .withColumn("gain", gain)
        .groupBy(*group_keys, "events", "events_before")
        .agg(
            ratio(
                F.sum(greatest("gain", lit(0))), current_total * previous_total
            ).alias("drift"),
            F.min(frequency_sort_key("value", "gain"))["value"].alias("top_gainer"),
            ratio(F.max("gain"), current_total * previous_total).alias("top_gain"),
        )
    )


def query_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List event name, device, location and channel variants with their most frequent spelling."""
    return spelling_variants(dataset.events(spark, data_dir))


def query_dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly drift in the distribution of event names, devices, locations and channels."""
    return dimension_drift(dataset.events(spark, data_dir))

"""Split events into training history and a holdout of the most recent days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit

from footfall.functions.events import all_not_null

HOLDOUT_DAYS = 14


def with_age(events: DataFrame) -> DataFrame:
    """Drop undated events and add ``age``, the days before the latest date (holdout: age < 14)."""
    latest_date = events.agg(F.max("event_date")).first()[0]
    age = datediff(lit(latest_date).cast("date"), "event_date")
    return events.where(all_not_null("event_date")).withColumn("age", age)

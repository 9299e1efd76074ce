"""Session bounce prediction based on the first page view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from footfall.functions.events import SESSION_KEY, all_not_null, is_page_view, moment
from footfall.functions.urls import site_section
from footfall.models.classifier import train_and_score, log_bucket
from footfall.models.holdout import HOLDOUT_DAYS, with_age
from footfall.operators.sessions import sessions
from footfall.sources import dataset
from footfall.sources.scratch import materialize


def predict_bounces(events: DataFrame) -> DataFrame:
    """Score sessions that start in the holdout period with a model trained on earlier sessions.

    Features are limited to what is known at a session's first page view: traffic medium, device,
    site section and the visitor's session number.
    """
    source_columns = (
        "traffic_medium",
        "device_category",
        "page_location",
        "ga_session_number",
    )
    first_page_view = F.min(when(is_page_view(), struct(moment(), *source_columns)))
    features = {
        "medium": col("opening.traffic_medium"),
        "device": col("opening.device_category"),
        "section": site_section("opening.page_location"),
        "familiarity": log_bucket(col("opening.ga_session_number")),
    }
    session_features = materialize(
        sessions(
            with_age(events.where(all_not_null("event_timestamp"))),
            first_page_view.alias("opening"),
            F.max("age").alias("age"),
        )
        .where(col("pageviews") > 0)
        .withColumns({**features, "bounced": col("bounced").cast("int")})
        .select(*SESSION_KEY, "age", "bounced", *features)
    )
    is_holdout = col("age") < HOLDOUT_DAYS
    train_df = session_features.where(~is_holdout)
    holdout_df = session_features.where(is_holdout)
    predictions = train_and_score(train_df, holdout_df, list(features), "bounced")
    return predictions.select(*SESSION_KEY, "bounced", "score")


def query_bounce_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounce probability and actual outcome for each session in the last 14 days."""
    return predict_bounces(dataset.events(spark, data_dir))

"""Discovery reports: referrer hosts, UTM-tagged links and site search."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from footfall.functions import urls
from footfall.functions.events import (
    SESSION_KEY,
    VISITOR_KEY,
    all_not_null,
    has_event_name,
    is_page_view,
)
from footfall.functions.numbers import total
from footfall.functions.params import INT_VALUE_FIELD, event_param
from footfall.functions.text import normal_term
from footfall.operators.flatten import flatten
from footfall.operators.lookups import Lookup
from footfall.operators.sessions import converted_sessions
from footfall.sources import dataset

# Maps each UTM tag to the recorded channel column it should match.
LINK_TAGS = {
    "utm_source": "traffic_source",
    "utm_medium": "traffic_medium",
    "utm_campaign": "traffic_campaign",
}


def referrer_hosts(events: DataFrame) -> DataFrame:
    """Count page views by referrer host. A host is internal if any event was recorded on it."""
    internal_hosts = (
        events.select("hostname")
        .distinct()
        .select(
            urls.normalize_host("hostname").alias("referrer_host"),
            lit(True).alias("is_own"),
        )
        .distinct()
    )
    return (
        events.where(is_page_view() & all_not_null("page_referrer"))
        .withColumn("referrer_host", urls.url_host("page_referrer"))
        .groupBy("referrer_host", *SESSION_KEY)
        .count()
        .groupBy("referrer_host")
        .agg(
            F.sum("count").alias("pageviews"),
            count_distinct(VISITOR_KEY).alias("visitors"),
            count_if(all_not_null(*SESSION_KEY)).alias("sessions"),
        )
        .join(internal_hosts, "referrer_host", "left")
        .fillna({"is_own": False})
    )


def campaign_link_tags(events: DataFrame) -> DataFrame:
    """Count page views and mismatches with the recorded channel, grouped by the URL's UTM tags."""
    query = urls.url_query("page_location")
    mismatch_conditions = [
        all_not_null(tag) & ~col(tag).eqNullSafe(col(column))
        for tag, column in LINK_TAGS.items()
    ]
    return (
        events.where(is_page_view() & col("page_location").contains("utm_"))
        .withColumns({tag: urls.url_parameter(query, tag) for tag in LINK_TAGS})
        .withColumns({tag: urls.percent_decode(col(tag)) for tag in LINK_TAGS})
        .groupBy(*LINK_TAGS)
        .agg(
            count(coalesce(*LINK_TAGS)).alias("pageviews"),
            count_distinct(VISITOR_KEY).alias("visitors"),
            count_if(reduce(or_, mismatch_conditions)).alias("mismatches"),
        )
        .where(col("pageviews") > 0)
    )


def site_search_terms(raw_events: DataFrame) -> DataFrame:
    """Count searches per term and the sessions that converted, before or after the search.

    Reads the raw nested exports because the curated table drops the search term.
    """
    searches = (
        raw_events.where(has_event_name("view_search_results"))
        .groupBy(
            normal_term(event_param("search_term")).alias("term"),
            VISITOR_KEY,
            event_param("session_id", INT_VALUE_FIELD).alias("session_id"),
        )
        .count()
        .where(col("term") != "")
    )
    return (
        Lookup(converted_sessions(flatten(raw_events)), SESSION_KEY)
        .join(searches, "left")
        .groupBy("term")
        .agg(
            total("count").alias("searches"),
            count_distinct(VISITOR_KEY).alias("visitors"),
            count_if(all_not_null(*SESSION_KEY)).alias("sessions"),
            count("converted").alias("conversions"),
        )
    )


def query_referrer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report page views by internal and external referrer host."""
    return referrer_hosts(dataset.events(spark, data_dir))


def query_campaign_link_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the UTM tags of viewed URLs with the channel recorded on the event."""
    return campaign_link_tags(dataset.events(spark, data_dir))


def query_site_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report searches and session conversions per site search term."""
    return site_search_terms(dataset.raw_events(spark, data_dir))

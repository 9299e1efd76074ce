"""Navigation path reports. Page views within a session are ordered by timestamp, then by page."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from footfall.functions.events import (
    SESSION_KEY,
    all_not_null,
    is_page_view,
    moment,
    page,
)
from footfall.functions.numbers import ratio, total
from footfall.functions.times import MICROS_PER_SECOND
from footfall.operators.lookups import Lookup
from footfall.operators.relational import union_by_name
from footfall.operators.sessions import converted_sessions, sessions
from footfall.operators.timeline import with_previous
from footfall.sources import dataset
from footfall.sources.scratch import materialize

_SORT_COLUMNS = ("moment", "page")


def _is_path_view() -> Column:
    return is_page_view() & all_not_null(
        *SESSION_KEY, "page_location", "event_timestamp"
    )


def _build_path_steps(events: DataFrame) -> DataFrame:
    """Deduplicate each session's page views, adding their row ``count`` and ``previous`` view."""
    views = (
        events.where(_is_path_view()).groupBy(*SESSION_KEY, moment(), page()).count()
    )
    return with_previous(views, SESSION_KEY, _SORT_COLUMNS)


def entry_exit_pages(events: DataFrame) -> DataFrame:
    """Count entrances and exits per page, attributing bounces and revenue to the entry page."""
    view = when(_is_path_view(), struct(moment(), page()))
    endpoints = sessions(
        events, F.min(view)["page"].alias("entry"), F.max(view)["page"].alias("exit")
    )
    outcome_columns = ["bounced", "revenue"]
    unpivoted = endpoints.where(all_not_null("entry")).unpivot(
        outcome_columns, ["entry", "exit"], "end", "page"
    )
    view_counts = events.where(_is_path_view()).groupBy(page()).count()
    is_entry = col("end") == "entry"
    return (
        union_by_name(view_counts, unpivoted)
        .groupBy("page")
        .agg(
            F.sum("count").alias("pageviews"),
            count_if(is_entry).alias("entrances"),
            count_if(~is_entry).alias("exits"),
            count_if(is_entry & col("bounced")).alias("bounces"),
            total(when(is_entry, col("revenue"))).cast("double").alias("revenue_usd"),
        )
    )


def page_transitions(events: DataFrame) -> DataFrame:
    """Count page-to-page transitions within sessions, with their share and mean duration."""
    transition = struct(
        col("previous.page").alias("from_page"),
        lit(1).cast("long").alias("moves"),
        ((col("moment") - col("previous.moment")) / MICROS_PER_SECOND).alias("seconds"),
    )
    # Each duplicate of a page view counts as a self-transition with zero duration.
    self_transitions = struct(
        col("page").alias("from_page"),
        (col("count") - 1).alias("moves"),
        lit(0.0).alias("seconds"),
    )
    transitions = materialize(
        _build_path_steps(events)
        .select(
            col("page").alias("to_page"), inline(array(transition, self_transitions))
        )
        .where(all_not_null("from_page") & (col("moves") > 0))
        .groupBy("from_page", "to_page")
        .agg(F.sum("moves").alias("moves"), F.sum("seconds").alias("seconds"))
    )
    outgoing_totals = transitions.groupBy("from_page").agg(
        F.sum("moves").alias("departures")
    )
    return transitions.join(outgoing_totals, "from_page").select(
        "from_page",
        "to_page",
        "moves",
        ratio("moves", "departures").alias("move_share"),
        ratio("seconds", "moves").alias("avg_seconds"),
    )


def top_page_sequences(events: DataFrame, count: int = 100) -> DataFrame:
    """Return the top three-page sequences by session count, with conversions. Ignore reloads."""
    page_changes = materialize(
        _build_path_steps(events)
        .where(col("previous.page") != col("page"))
        .select(*SESSION_KEY, *_SORT_COLUMNS, col("previous.page").alias("from_page"))
    )
    sequence_columns = ("page_1", "page_2", "page_3")
    session_sequences = (
        with_previous(page_changes, SESSION_KEY, _SORT_COLUMNS, carry=["from_page"])
        .where(all_not_null("previous"))
        .select(*SESSION_KEY, "previous.from_page", "from_page", "page")
        .toDF(*SESSION_KEY, *sequence_columns)
        .distinct()
    )
    sort_order = [desc("sessions"), *sequence_columns]
    return (
        Lookup(converted_sessions(events), SESSION_KEY)
        .join(session_sequences, "left")
        .groupBy(*sequence_columns)
        .agg(F.count("*").alias("sessions"), F.count("converted").alias("conversions"))
        .orderBy(*sort_order)
        .limit(count)
        .select(row_number().over(Window.orderBy(*sort_order)).alias("rank_no"), "*")
    )


def query_entry_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for the actual entry and exit pages of sessions."""
    return entry_exit_pages(dataset.events(spark, data_dir))


def query_page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of next pages for each page."""
    return page_transitions(dataset.events(spark, data_dir))


def query_top_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common three-page sequences."""
    return top_page_sequences(dataset.events(spark, data_dir))

"""Site graph reports, with viewed pages as nodes and observed clicks as edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from footfall.functions.events import all_not_null, is_page_view
from footfall.functions.numbers import total
from footfall.functions.urls import strip_query_and_fragment
from footfall.operators.graphs import page_rank, shortest_depths
from footfall.operators.relational import union_by_name
from footfall.sources import dataset
from footfall.sources.scratch import materialize

HOME_PAGE = "https://shop.tolvique.example/"


def build_click_graph(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return nodes (pages with view counts) and edges (views referred by another viewed page)."""
    view_counts = materialize(
        events.where(is_page_view() & all_not_null("page_location"))
        .groupBy(
            strip_query_and_fragment("page_referrer").alias("source"),
            strip_query_and_fragment("page_location").alias("target"),
        )
        .agg(count("*").alias("weight"))
    )
    nodes = view_counts.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("pageviews")
    )
    edges = view_counts.where(col("source") != col("target")).join(
        nodes.withColumnRenamed("node", "source"), "source", "left_semi"
    )
    return nodes, edges


def page_importance(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute inbound clicks, outbound clicks and PageRank per page. The ranks sum to 1."""
    nodes, edges = build_click_graph(events)
    return (
        union_by_name(
            edges.select("target", "weight").toDF("node", "clicks_in"),
            edges.select("source", "weight").toDF("node", "clicks_out"),
            page_rank(nodes, edges, damping),
        )
        .groupBy(col("node").alias("page"))
        .agg(
            total("clicks_in").alias("clicks_in"),
            total("clicks_out").alias("clicks_out"),
            F.max("rank").alias("importance"),
        )
    )


def click_depth(events: DataFrame, start_page: str) -> DataFrame:
    """Compute the shortest path length from ``start_page`` to each page; null if unreachable."""
    nodes, edges = build_click_graph(events)
    depths = shortest_depths(nodes, edges, start_page)
    nodes_with_depth = nodes.join(depths, "node", "left")
    return nodes_with_depth.select(col("node").alias("page"), "depth", "pageviews")


def query_page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's PageRank over observed clicks."""
    return page_importance(dataset.events(spark, data_dir))


def query_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of clicks from the home page to each page."""
    return click_depth(dataset.events(spark, data_dir), HOME_PAGE)

"""Behavioral segmentation of visitors."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count_distinct,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from footfall.concurrency import run_concurrently
from footfall.functions import measures
from footfall.functions.events import VISITOR_KEY, all_not_null
from footfall.sources import dataset
from footfall.sources.scratch import materialize

FEATURE_COLUMNS = ("sessions", "pageviews", "engagement_sec", "revenue_usd")


def visitor_clusters(
    events: DataFrame, num_clusters: int = 5, restarts: int = 4
) -> DataFrame:
    """Cluster visitors with k-means on their sessions, page views, engagement and revenue.

    Features are log-transformed and standardized so that neither feature scale nor bot traffic
    dominates. K-means can converge to a poor local optimum, so the best of ``restarts`` runs is
    kept.
    """
    visitors = materialize(
        events.where(all_not_null(VISITOR_KEY))
        .groupBy(VISITOR_KEY)
        .agg(
            count_distinct("session_id").alias("sessions"),
            measures.pageviews().alias("pageviews"),
            measures.seconds(measures.engagement_msec()).alias("engagement_sec"),
            measures.revenue().cast("double").alias("revenue_usd"),
        )
    )
    scaled_features = _standardize_features(visitors)
    if not scaled_features:
        return visitors.withColumn("cluster_id", lit(0))
    features_df = visitors.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )

    def fit(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=num_clusters, seed=seed, initSteps=4, maxIter=200, tol=1e-3
        )
        return estimator.setPredictionCol("cluster_id").fit(features_df)

    models = run_concurrently(
        events.sparkSession, [partial(fit, seed) for seed in range(restarts)]
    )
    return min(models, key=_model_sort_key).transform(features_df).drop("features")


def _standardize_features(visitors: DataFrame) -> list[Column]:
    """Return the log-transformed, standardized features, excluding constant ones."""
    log_features = [log1p(greatest(F.col(name), lit(0))) for name in FEATURE_COLUMNS]
    stats = visitors.agg(
        *[
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_features
        ]
    ).first()
    return [
        (col - mean) / stddev
        for col, (mean, stddev, varies) in zip(log_features, stats)
        if varies
    ]


def _model_sort_key(model: KMeansModel) -> tuple[int, float]:
    """Rank models by most non-empty clusters, then by lowest training cost."""
    num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
    return -num_nonempty, model.summary.trainingCost


def query_visitor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each visitor to one of five behavioral segments, including the underlying measures."""
    return visitor_clusters(dataset.events(spark, data_dir))

"""Binary classification with logistic regression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, log2

from footfall.sources.scratch import materialize_with_metrics

NUM_HASHED_FEATURES = 1 << 12
RIDGE_PENALTY = 1e-3


def log_bucket(count: Column) -> Column:
    """Bucket a count on a log2 scale in steps of 0.5, so that similar rows become identical."""
    return floor(2 * log2(1 + greatest(count, lit(0)).cast("double"))) / 2


def train_and_score(
    train_df: DataFrame, scoring_df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Fit a logistic regression and add ``score``, the probability of label 1, to ``scoring_df``.

    String features are hashed, so null and unseen values need no special handling. Identical
    training rows are aggregated into one weighted row to keep optimizer iterations cheap. If the
    training data has fewer than two classes, the score is constant.
    """
    weighted_examples, label_range = materialize_with_metrics(
        train_df.groupBy(*features, label).count(),
        least=F.min(label),
        greatest=F.max(label),
    )
    if label_range["least"] == label_range["greatest"]:
        return scoring_df.withColumn("score", lit(float(label_range["least"] or 0)))

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    estimator = LogisticRegression(
        labelCol=label, weightCol="count", regParam=RIDGE_PENALTY, standardization=False
    )
    predictions = estimator.fit(hasher.transform(weighted_examples)).transform(
        hasher.transform(scoring_df)
    )
    # Round the score because its last digits depend on task completion order.
    score = F.round(vector_to_array(col("probability"))[1], 9)
    return predictions.select(*scoring_df.columns, score.alias("score"))

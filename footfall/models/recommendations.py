"""Recommend product pages to each visitor based on consecutive product views.

A candidate's score is its highest affinity with any product the visitor has viewed, plus a small
popularity term. Affinities come from consecutive first views, so the number of pairs grows
linearly rather than quadratically with a visitor's views.

Each product has a list of neighbours ranked by that score, and a global list ranks all products by
popularity. A visitor with n views excludes at most n entries of a list, so their top ten are among
the first n + 10 of each. This gives the exact result without scoring every product.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    struct,
    unix_date,
)

from footfall.functions.events import (
    VISITOR_KEY,
    all_not_null,
    has_event_name,
    moment,
    page,
)
from footfall.functions.numbers import ratio
from footfall.functions.times import MICROS_PER_DAY
from footfall.models.holdout import HOLDOUT_DAYS, with_age
from footfall.operators.lookups import Lookup
from footfall.operators.relational import scalar_aggregate, union_by_name, top_per_group
from footfall.operators.timeline import with_row_number, with_previous
from footfall.sources import dataset
from footfall.sources.scratch import materialize

# Added to a product's observation count to shrink the affinities of rarely viewed products.
SHRINKAGE = 20
# A pair with this many co-occurrences gets half weight, since rare pairs may be coincidental.
PRIOR_COOCCURRENCES = 1
POPULARITY_WEIGHT = 0.5

# Scores are summed as fixed-point integers so that row order cannot change a ranking.
_SCORE_SCALE = 10**12


def product_recommendations(events: DataFrame, count: int = 10) -> DataFrame:
    """Return each visitor's top ``count`` unseen products, using only views before the holdout."""
    # Views without a timestamp default to the start of their event date.
    viewed_at = coalesce(moment(), unix_date("event_date") * MICROS_PER_DAY)
    first_views = materialize(
        with_age(events)
        .where(has_event_name("view_item") & all_not_null(VISITOR_KEY, "page_location"))
        .where(col("age") >= HOLDOUT_DAYS)
        .groupBy(VISITOR_KEY, page())
        .agg(F.min(viewed_at).alias("moment"))
    )
    products = Lookup(_compute_popularity(first_views), ["number"])
    candidate_lists = Lookup(
        _build_candidate_lists(products.rows, _compute_affinities(first_views)),
        ["source", "tier"],
    )
    view_counts = Lookup(first_views.groupBy(VISITOR_KEY).count(), [VISITOR_KEY])
    visitor_sources = union_by_name(
        view_counts.join(first_views.select(VISITOR_KEY, col("page").alias("source"))),
        view_counts.rows,
    )
    tiers = sequence(lit(0), _rank_tier(col("count") + count))
    visitor_tiers = visitor_sources.select(
        VISITOR_KEY, "source", explode(tiers).alias("tier")
    )
    if candidate_lists.is_small:
        # A visitor matches each list entry at most once, so their candidates fit in one task.
        # Repartitioning before the join avoids shuffling them.
        visitor_tiers = visitor_tiers.repartition(VISITOR_KEY)
    score = (coalesce(F.max("affinity"), lit(0)) + F.max("popularity")) / _SCORE_SCALE
    candidates = (
        candidate_lists.join(visitor_tiers)
        .groupBy(VISITOR_KEY, "number")
        .agg(score.alias("score"), F.count("is_viewed").alias("own_views"))
        .where(col("own_views") == 0)
    )
    top_candidates = top_per_group(
        candidates, [VISITOR_KEY], [desc("score"), "number"], count
    )
    return products.join(top_candidates).select(VISITOR_KEY, "rank_no", "page", "score")


def _build_candidate_lists(products: DataFrame, affinities: DataFrame) -> DataFrame:
    """The list of each ``source`` product, itself included, and without a source that of all."""
    score_window = Window.partitionBy("source").orderBy(
        (col("affinity") + col("popularity")).desc(), "number"
    )
    rank = row_number().over(score_window)
    return union_by_name(
        affinities.join(products, "page").withColumn("tier", _rank_tier(rank)),
        products.withColumns(
            {"source": col("page"), "tier": lit(0), "is_viewed": lit(True)}
        ),
        products.withColumn("tier", _rank_tier(col("number"))),
    ).drop("page")


def _rank_tier(rank: Column) -> Column:
    """Bucket ranks into exponentially growing tiers, so joins can skip the tail of each list."""
    return greatest(floor(log2(rank + 0.5)) - 3, lit(0))


def _compute_popularity(first_views: DataFrame) -> DataFrame:
    """Compute each product's ``popularity`` from its share of views, and its rank as ``number``."""
    products = first_views.groupBy("page").agg(
        (-F.count("*")).alias("obscurity"),
        pmod(F.hash("page"), lit(256)).alias("lot"),
    )
    ranked = with_row_number(products, coarse=["obscurity", "lot"], fine=["page"])
    view_share = ratio(-col("obscurity"), scalar_aggregate(first_views, F.count("*")))
    return ranked.select(
        "page",
        "number",
        _to_fixed_point(POPULARITY_WEIGHT * view_share).alias("popularity"),
    )


def _compute_affinities(first_views: DataFrame) -> DataFrame:
    """Compute the smoothed share of views just before or after ``source`` that are of ``page``."""
    previous_page = col("previous.page")
    current_page = col("page")
    symmetric_pairs = array(
        struct(previous_page.alias("source"), current_page.alias("page")),
        struct(current_page.alias("source"), previous_page.alias("page")),
    )
    pair_counts = materialize(
        with_previous(first_views, [VISITOR_KEY], ["moment", "page"])
        .where(all_not_null("previous"))
        .select(inline(symmetric_pairs))
        .groupBy("source", "page")
        .count()
    )
    source_totals = pair_counts.groupBy("source").agg(
        F.sum("count").alias("observations")
    )
    support_weight = ratio("count", col("count") + PRIOR_COOCCURRENCES)
    affinity = _to_fixed_point(
        support_weight * ratio("count", col("observations") + SHRINKAGE)
    )
    return pair_counts.join(source_totals, "source").select(
        "source", "page", affinity.alias("affinity")
    )


def _to_fixed_point(value: Column) -> Column:
    return floor(value * _SCORE_SCALE)


def query_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten product pages to each visitor who viewed a product before the last 14 days."""
    return product_recommendations(dataset.events(spark, data_dir))

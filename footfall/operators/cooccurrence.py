"""Count frequent item pairs exactly, without enumerating the pairs of the largest baskets.

This is an overlap join with prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). With a
minimum support of ``s``:

* items in fewer than ``s`` baskets cannot be in a frequent pair, and are pruned;
* each item defers the ``s - 1`` largest of its large baskets. Two items that share ``s`` baskets
  still co-occur in the smallest of them, so no frequent pair is missed, and the very largest
  baskets, which all their items defer, are never expanded;
* each candidate pair is then checked against the few baskets that its two items deferred.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from footfall.operators.lookups import Lookup
from footfall.operators.relational import scalar_aggregate, union_by_name, top_per_group
from footfall.sources.scratch import materialize

# Baskets with more items are large, and are split into tiles of this size paired in separate tasks.
TILE_SIZE = 64

_PAIR_COLUMNS = ["item_a", "item_b"]


def frequent_pairs(
    df: DataFrame, basket_keys: Sequence[str], min_support: int
) -> DataFrame:
    """Return the pairs of ``item`` values that co-occur in at least ``min_support`` baskets.

    The result has ``item_a < item_b``, the number of baskets with both (``support``) and with each
    (``support_a``, ``support_b``), and the ``lift``. ``df`` must not contain nulls.
    """
    basket_keys = list(basket_keys)
    basket_items = materialize(df.select(*basket_keys, "item").distinct())
    item_counts = basket_items.groupBy("item").count()
    frequent_items = Lookup(item_counts.where(col("count") >= min_support), ["item"])
    basket_sizes = basket_items.groupBy(*basket_keys).agg(count("*").alias("size"))
    large_baskets = Lookup(basket_sizes.where(col("size") > TILE_SIZE), basket_keys)
    eligible_items = large_baskets.join(
        frequent_items.join(basket_items, "left_semi"), "left"
    )
    large_basket_items = materialize(eligible_items.where(col("size").isNotNull()))
    deferred_items = materialize(
        top_per_group(
            large_basket_items, ["item"], [desc("size"), *basket_keys], min_support - 1
        )
    )
    prefix_items = union_by_name(
        eligible_items.where(col("size").isNull()).withColumn("size", lit(TILE_SIZE)),
        large_basket_items.join(deferred_items, [*basket_keys, "item"], "left_anti"),
    )
    candidate_pairs = materialize(_count_pairs(prefix_items, basket_keys))

    basket_count = scalar_aggregate(basket_sizes, count("*"))
    lift = col("support") / col("support_a") * basket_count / col("support_b")
    return (
        union_by_name(
            candidate_pairs,
            _count_deferred_support(
                candidate_pairs, deferred_items, large_basket_items, basket_keys
            ),
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("count").alias("support"))
        .where(col("support") >= min_support)
        .join(frequent_items.rows.toDF("item_a", "support_a"), "item_a")
        .join(frequent_items.rows.toDF("item_b", "support_b"), "item_b")
        .select(*_PAIR_COLUMNS, "support", "support_a", "support_b", lift.alias("lift"))
    )


def _count_pairs(basket_items: DataFrame, basket_keys: list[str]) -> DataFrame:
    """Count pairs tile by tile. Map-side aggregation avoids shuffling the individual pairs."""
    tile_count = ceil(col("size") / TILE_SIZE)
    tiles = basket_items.groupBy(
        *basket_keys,
        tile_count.alias("tiles"),
        pmod(xxhash64("item"), tile_count).alias("tile"),
    ).agg(collect_list("item").alias("items"))

    def replicate_tiles(side: str, other_side: str) -> DataFrame:
        return tiles.where(col("tiles") > 1).select(
            *basket_keys,
            col("items").alias(f"items_{side}"),
            col("tile").alias(f"tile_{side}"),
            explode(sequence(lit(0), col("tiles") - 1)).alias(f"tile_{other_side}"),
        )

    single_tile_pairs = (
        tiles.where(col("tiles") == 1)
        .select("items", "items")
        .toDF("items_a", "items_b")
    )
    multi_tile_pairs = replicate_tiles("a", "b").join(
        replicate_tiles("b", "a").hint("merge"), [*basket_keys, "tile_a", "tile_b"]
    )
    return (
        union_by_name(single_tile_pairs, multi_tile_pairs)
        .select(explode("items_a").alias("item_a"), "items_b")
        .select("item_a", explode("items_b").alias("item_b"))
        .where(col("item_a") < col("item_b"))
        .groupBy(*_PAIR_COLUMNS)
        .count()
    )


def _count_deferred_support(
    pairs: DataFrame,
    deferred_items: DataFrame,
    basket_items: DataFrame,
    basket_keys: list[str],
) -> DataFrame:
    """For each pair, count the baskets that one item deferred and that also contain the other."""
    symmetric_pairs = array(
        struct(col("item_a").alias("item"), col("item_b").alias("partner")),
        struct(col("item_b").alias("item"), col("item_a").alias("partner")),
    )
    return (
        pairs.select(*_PAIR_COLUMNS, inline(symmetric_pairs))
        .join(deferred_items, "item")
        .join(
            basket_items.withColumnRenamed("item", "partner"),
            [*basket_keys, "partner"],
            "left_semi",
        )
        .select(*_PAIR_COLUMNS, *basket_keys)
        .distinct()
        .groupBy(*_PAIR_COLUMNS)
        .count()
    )

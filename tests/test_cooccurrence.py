from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col, floor, lit

from footfall.operators.cooccurrence import TILE_SIZE, frequent_pairs
from tests.builders import make_df, collect_records


@pytest.mark.parametrize("min_support", [1, 2, 5])
def test_frequent_pairs_match_brute_force_for_multi_tile_baskets(spark, min_support):
    rng = Random(min_support)
    items = [f"item{i}" for i in range(3 * TILE_SIZE)]
    sizes = [
        1,
        1,
        2,
        3,
        8,
        8,
        TILE_SIZE,
        TILE_SIZE + 1,
        *[2 * TILE_SIZE] * 5,
        3 * TILE_SIZE,
    ]
    baskets = [rng.sample(items, size) for size in sizes]
    rows = [
        {"basket": n, "item": item}
        for n, basket in enumerate(baskets)
        for item in basket
    ]
    item_counts = Counter(row["item"] for row in rows)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )

    df_with_duplicates = make_df(spark, rows + rows[::3], "basket int, item string")
    actual = collect_records(
        frequent_pairs(df_with_duplicates, ["basket"], min_support)
    )

    assert sorted(
        (row["item_a"], row["item_b"], row["support"]) for row in actual
    ) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_support
    )
    for row in actual:
        a = item_counts[row["item_a"]]
        b = item_counts[row["item_b"]]
        assert (row["support_a"], row["support_b"]) == (a, b)
        assert row["lift"] == pytest.approx(row["support"] * len(baskets) / (a * b))


def test_large_basket_is_counted_without_generating_all_pairs(spark):
    # Generating every pair in the large basket would produce 20 billion rows.
    items_df = spark.range(200_000).select(col("id").alias("item"))
    large_basket_df = items_df.withColumn("basket", lit(-1).cast("long"))
    two_item_df = items_df.withColumn("basket", floor(col("item") / 2))
    pairs_df = frequent_pairs(
        large_basket_df.unionByName(two_item_df), ["basket"], min_support=2
    )
    assert pairs_df.groupBy("support").count().collect() == [(2, 100_000)]

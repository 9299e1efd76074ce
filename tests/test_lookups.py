"""Tests for hot-key joins: correctness against brute force and row distribution across tasks."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, count_if, lit, repeat, spark_partition_id, when

from footfall.operators import lookups
from footfall.operators.lookups import Lookup
from tests.builders import collect_multiset, make_df

JOIN_KEYS = ["name", "number"]


@pytest.fixture(params=["broadcast", "salted"])
def either_way(request):
    if request.param == "salted":
        request.getfixturevalue("no_broadcasts")


def test_all_join_types_match_brute_force(spark, either_way):
    rng = Random(0)
    names = [None, "", "other", *["hot"] * 5]
    numbers = [None, 0, 1, 1, 1]
    left = [(rng.choice(names), rng.choice(numbers), n % 3) for n in range(300)]
    right = [
        ("hot", 1, "a"),
        ("hot", 1, "b"),
        (None, 0, "c"),
        (None, None, "d"),
        ("lone", 1, "e"),
    ]
    left_df = make_df(
        spark,
        [dict(zip([*JOIN_KEYS, "value"], row)) for row in left],
        "name string, number bigint, value int",
    ).repartition(5)
    right_df = make_df(
        spark,
        [dict(zip([*JOIN_KEYS, "label"], row)) for row in right],
        "name string, number int, label string",
    )

    def get_matching_labels(row):
        return [right_row[2] for right_row in right if right_row[:2] == row[:2]]

    expected = {
        "inner": [(*row, label) for row in left for label in get_matching_labels(row)],
        "left": [
            (*row, label)
            for row in left
            for label in get_matching_labels(row) or [None]
        ],
        "left_semi": [row for row in left if get_matching_labels(row)],
        "left_anti": [row for row in left if not get_matching_labels(row)],
    }
    lookup = Lookup(right_df, JOIN_KEYS)
    for how, expected_rows in expected.items():
        assert collect_multiset(lookup.join(left_df, how)) == Counter(
            expected_rows
        ), how
    assert collect_multiset(lookup.narrow(left_df)) >= Counter(expected["left_semi"])


def test_salted_join_distributes_hot_key_across_partitions(spark, no_broadcasts):
    key = when(col("id") % 2 == 0, -1).otherwise(col("id")).alias("key")
    skewed_df = spark.range(400_000, numPartitions=64).select(key)
    joined_df = Lookup(skewed_df.distinct(), ["key"]).join(skewed_df)

    hot_count = count_if(col("key") == -1)
    counts = [
        row[1]
        for row in joined_df.groupBy(spark_partition_id()).agg(hot_count).collect()
    ]

    assert sum(counts) == 200_000
    assert max(counts) < 0.5 * 200_000


def test_prefilter_keeps_all_matches_and_drops_most_non_matches(
    spark, no_broadcasts, monkeypatch
):
    # Match the load factor of the full-size filter with 20 million keys.
    monkeypatch.setattr(lookups, "FILTER_WORDS", 1 << 10)
    filtered_df = Lookup(spark.range(9_800), ["id"]).narrow(spark.range(109_800))
    assert filtered_df.where("id < 9800").count() == 9_800
    assert filtered_df.where("id >= 9800").count() < 10_000


def test_is_small_uses_in_memory_size_not_file_size(spark):
    assert Lookup(spark.range(1000), ["id"]).is_small
    compressible_df = spark.range(1000).withColumn("text", repeat(lit("x"), 100_000))
    assert not Lookup(compressible_df, ["id"]).is_small

"""Test that full-table jobs avoid unnecessary shuffles and keep task sizes bounded."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from footfall.operators.gathering import aggregate_colocated
from footfall.operators.tallies import count_low_cardinality_values
from footfall.plans import refresh
from footfall.plans.incremental import DAILY_BUILDERS, update_marts
from footfall.quality import exports
from footfall.sources import partitions
from tests.builders import (
    timestamp_at,
    collect_multiset,
    event,
    make_df,
    raw_event,
    write_parquet_file,
)
from tests.runs import assert_marts_match_rebuild


@pytest.mark.parametrize("mart", DAILY_BUILDERS, ids=lambda mart: mart.name)
def test_daily_mart_shuffles_once_except_for_hot_keys(spark, monkeypatch, capsys, mart):
    hot_key_events = [
        event(f"v{n % 7}", n % 5, usd=1.5, transaction_id=f"t{n % 3}")
        for n in range(30)
    ]
    other_events = [
        event(None, None, event_date=None),
        event(day=1),
        event(geo_country=""),
    ] * 2
    events = make_df(spark, hot_key_events + other_events)
    expected = collect_multiset(DAILY_BUILDERS[mart](events))

    mart_df = refresh.build_mart(mart, events)
    mart_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert collect_multiset(mart_df) == expected
    monkeypatch.setattr(refresh, "EVENTS_PER_TASK", 3)
    assert collect_multiset(refresh.build_mart(mart, events)) == expected


def test_aggregate_colocated_adds_partitions_and_keeps_hot_key_distributed(spark):
    def count_partition_rows(df):
        return df.groupBy(spark_partition_id()).count().select("count")

    key = when(col("id") % 2 == 0, col("id")).alias("key")
    df = spark.range(4000, numPartitions=20).select(key)
    sizes = [
        size
        for (size,) in aggregate_colocated(
            df, ["key"], count_partition_rows, 100
        ).collect()
    ]
    assert sum(sizes) == 4000 and max(sizes) < 150


def test_replace_dates_does_not_shuffle_ordered_input(spark, curated, monkeypatch):
    days = range(3)
    curated.replace(
        make_df(spark, [event(visitor, day=day) for visitor in "abc" for day in days])
    )
    retained_df = curated.read().where("user_pseudo_id != 'a'")
    expected = collect_multiset(retained_df)

    monkeypatch.setattr(partitions, "ROWS_PER_FILE", 2)
    monkeypatch.setattr(
        type(retained_df), "hint", lambda *_: pytest.fail("the rows were rebalanced")
    )
    curated.replace_dates(
        retained_df,
        [timestamp_at(day=day).date() for day in days],
        make_df(spark, [event("a")]),
    )
    assert collect_multiset(curated.read()) == expected
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_low_cardinality_counts_do_not_shuffle_exploded_rows(spark, capsys):
    events = make_df(
        spark, [event(platform="web", geo_city=city) for city in ("a", "a", None)]
    )
    counts_df = count_low_cardinality_values(
        events, ["user_pseudo_id"], ["platform", "geo_city"], many_keys=True
    )
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out.partition("Generate")[0]
    expected = [
        ("v", "platform", "web", 3),
        ("v", "geo_city", "a", 2),
        ("v", "geo_city", None, 1),
    ]
    assert collect_multiset(counts_df) == dict.fromkeys(expected, 1)


def test_full_mart_rewrite_skips_change_detection(spark, curated, store, monkeypatch):
    history = [event("a"), event("b", day=1), event(None)]
    new_events = [event("a"), event("c")]
    curated.replace(make_df(spark, history))
    refresh.refresh_from_curated(curated, store)
    curated.append(make_df(spark, new_events))

    monkeypatch.delattr(partitions, "touched")
    update_marts(curated, store)
    assert_marts_match_rebuild(store, make_df(spark, history + new_events))


def test_deduplication_keeps_task_sizes_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "RAW_ROWS_PER_TASK", 50)
    unique_events = [raw_event(second=second, usd=0.0) for second in range(600)]
    duplicates = [
        *unique_events[:20],
        *[unique_events[0]] * 500,
        raw_event(second=30, usd=-0.0),
    ]
    write_parquet_file(tmp_path / "raw/a.parquet", unique_events + duplicates)

    (daily_stats,) = exports.drop_repeated_events(
        spark, f"{tmp_path}/raw", f"{tmp_path}/kept"
    ).collect()
    assert (daily_stats.events, daily_stats.kept) == (1121, 600)
    sizes = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("kept/*.parquet")
    ]
    assert max(sizes) < 100

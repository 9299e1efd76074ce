"""Physical plan checks that matter at scale: codegen, shuffles, scans, pushdown and pruning."""

import re

import pytest

from footfall.marts.daily import fact_daily_events, fact_page_performance
from footfall.marts.profile import dim_visitor_profile
from footfall.operators.flatten import flatten
from footfall.operators.sessions import converted_sessions
from footfall.plans.refresh import BUILDERS
from footfall.sources import dataset, partitions
from tests.builders import timestamp_at, event, make_df


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_flatten_runs_in_single_codegen_stage(spark, sample_dir, plan_of):
    plan = plan_of(flatten(dataset.raw_events(spark, sample_dir)))
    assert "Exchange" not in plan
    assert re.search(r"^\* Project", plan, re.MULTILINE)


@pytest.mark.parametrize("build", [*BUILDERS.values(), dim_visitor_profile])
def test_marts_shuffle_only_partial_aggregates(
    spark, sample_dir, no_broadcasts, plan_of, build
):
    plan = plan_of(build(dataset.events(spark, sample_dir)))
    shuffle_inputs = re.findall(r"- Exchange \(\d+\)\n.*?- (\w+)", plan)
    assert shuffle_inputs and set(shuffle_inputs) <= {"HashAggregate", "SortAggregate"}
    assert not re.search(
        "NestedLoop|Cartesian|Window|Python|collect_|ObjectHashAggregate", plan
    )
    assert "page_referrer" not in plan


@pytest.mark.parametrize("build", [fact_daily_events, fact_page_performance])
def test_daily_mart_scans_events_once(spark, sample_dir, plan_of, build):
    assert plan_of(build(dataset.events(spark, sample_dir))).count("ReadSchema") == 1


def test_profile_uses_four_pruned_scans_and_one_date_scan(spark, sample_dir, plan_of):
    plan = plan_of(dim_visitor_profile(dataset.events(spark, sample_dir)))
    scans = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(scans) == 5 and "event_date:date" in scans


def test_unused_profile_scans_are_eliminated(spark, sample_dir, plan_of):
    plan = plan_of(
        dim_visitor_profile(dataset.events(spark, sample_dir)).select("bounce_rate")
    )
    assert plan.count("ReadSchema") == 1


def test_page_view_filter_is_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(fact_page_performance(dataset.events(spark, sample_dir)))
    assert "EqualTo(event_name,page_view)" in plan


def test_unused_session_columns_are_pruned(spark, sample_dir, plan_of):
    plan = plan_of(converted_sessions(dataset.events(spark, sample_dir)))
    assert (
        "struct<user_pseudo_id:string,session_id:bigint,purchase_revenue_usd:double>"
        in plan
    )


def test_date_filter_prunes_partitions(spark, curated, plan_of):
    curated.replace(make_df(spark, [event(), event(day=1), event(event_date=None)]))
    filtered_df = curated.read().where(
        partitions.partition_filter("event_date", [timestamp_at().date(), None])
    )
    assert re.search(r"PartitionFilters: .*2025-01-06.*isnull", plan_of(filtered_df))
    assert filtered_df.count() == 2

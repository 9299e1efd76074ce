"""Helpers for injecting failures into a running job and verifying the mart store afterwards."""

import pytest
from pyspark.sql import DataFrame

from footfall.marts.admission import REJECTED_PROFILES, broken_columns
from footfall.marts.profile import DIM_VISITOR_PROFILE, dim_visitor_profile
from footfall.marts.store import MartStore
from footfall.operators.relational import union_by_name
from footfall.plans.refresh import BUILDERS
from footfall.plans.stages import Reporter, StageReport
from tests.builders import collect_multiset


class Stopped(Exception):
    """Raised to simulate a crash."""


def make_failing_reporter(stage: str) -> Reporter:
    def report(progress: StageReport) -> None:
        if progress.stage == stage:
            raise Stopped(stage)

    return report


def crash_after(
    monkeypatch: pytest.MonkeyPatch, target: object, attr_name: str
) -> None:
    original = getattr(target, attr_name)

    def call_then_crash(*args: object) -> None:
        original(*args)
        raise Stopped(attr_name)

    monkeypatch.setattr(target, attr_name, call_then_crash)


def assert_marts_match_rebuild(store: MartStore, events: DataFrame) -> None:
    """Assert that every stored mart matches a full rebuild from ``events``."""
    for mart, build in BUILDERS.items():
        assert collect_multiset(store.read(mart)) == collect_multiset(
            build(events)
        ), mart.name
    actual_df = union_by_name(
        store.read(DIM_VISITOR_PROFILE), store.read(REJECTED_PROFILES)
    )
    expected_df = dim_visitor_profile(events).withColumn(
        "broken_columns", broken_columns()
    )
    assert collect_multiset(
        actual_df.fillna({"broken_columns": ""})
    ) == collect_multiset(expected_df)

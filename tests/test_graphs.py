"""Compare the graph and Markov chain reports with small in-memory reference implementations."""

import re
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from footfall.operators import graphs
from footfall.operators.chains import expected_visits
from footfall.operators.graphs import STEPS_PER_CHECKPOINT
from footfall.reports.identity import identity_stitching
from footfall.reports.markov import markov_attribution
from footfall.reports.site_graph import click_depth, page_importance
from footfall.sources import dataset
from footfall.sqltext import read_sql
from tests.builders import collect_by_key, event, make_df, collect_records
from tests.comparison import run_sql


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["small", "large"])
def either_size(request, monkeypatch):
    if request.param == "large":
        request.getfixturevalue("no_broadcasts")
        monkeypatch.setattr(graphs, "LINK_BYTES_PER_TASK", 10_000)


def make_click_event(source, target):
    return event(page_referrer=source, page_location=target)


def test_page_importance_matches_dense_pagerank(spark, data_dir, either_size):
    views = [
        [
            url and re.split("[?#]", url)[0]
            for url in (row["page_referrer"], row["page_location"])
        ]
        for row in collect_records(dataset.events(spark, data_dir))
        if row["event_name"] == "page_view" and row["page_location"] is not None
    ]
    index = {page: n for n, page in enumerate({target for _, target in views})}
    clicks = np.zeros((len(index), len(index)))
    for source, target in views:
        if source in index and source != target:
            clicks[index[source], index[target]] += 1
    transition_matrix = 0.85 * clicks / np.maximum(clicks.sum(axis=1, keepdims=True), 1)
    transition_matrix += (1 - transition_matrix.sum(axis=1, keepdims=True)) / len(index)
    pagerank = np.linalg.matrix_power(transition_matrix, 256)[0]

    actual = collect_by_key(page_importance(dataset.events(spark, data_dir)), "page")

    assert actual.keys() == index.keys()
    assert [actual[page]["clicks_in"] for page in index] == list(clicks.sum(axis=0))
    assert [actual[page]["clicks_out"] for page in index] == list(clicks.sum(axis=1))
    assert (
        np.abs([actual[page]["importance"] for page in index] - pagerank).sum() < 1e-9
    )


def test_page_importance_is_uniform_without_edges(spark, either_size):
    views = [
        make_click_event(None, "a"),
        make_click_event("b", "b"),
        make_click_event("outside", "c"),
    ]
    actual = collect_records(page_importance(make_df(spark, views)))
    assert [row["importance"] for row in actual] == pytest.approx([1 / 3] * 3)


def test_click_depth_follows_long_directed_path(spark, either_size):
    pages = [f"p{n}" for n in range(2 * STEPS_PER_CHECKPOINT + 2)]
    views = [
        make_click_event(None, "p0"),
        *[make_click_event(a, b) for a, b in pairwise(pages)],
    ]
    views += [
        make_click_event(None, "upstream"),
        make_click_event("upstream", "p0?x"),
        make_click_event("p5#y", "p1"),
    ]
    actual = collect_by_key(click_depth(make_df(spark, views), "p0"), "page")
    expected = {"upstream": None, **{page: n for n, page in enumerate(pages)}}
    assert {page: row["depth"] for page, row in actual.items()} == expected


def test_click_depth_is_null_when_start_page_has_no_views(spark, either_size):
    assert click_depth(
        make_df(spark, [make_click_event("home", "a")]), "home"
    ).collect() == [("a", None, 1)]


def assert_identities(events_df):
    components = {}
    for row in collect_records(events_df):
        if row["user_pseudo_id"]:
            ids = [("visitor", row["user_pseudo_id"])]
            ids += [("login", row["user_id"])] if row["user_id"] else []
            merged = set(ids).union(*[components.get(member, ()) for member in ids])
            components.update(dict.fromkeys(merged, merged))
    expected = []
    for (node_type, node_id), members in components.items():
        visitors = [
            member_id for member_type, member_id in members if member_type == "visitor"
        ]
        if node_type == "visitor":
            expected.append(
                (node_id, min(visitors), len(visitors), len(members) - len(visitors))
            )
    assert sorted(identity_stitching(events_df).collect()) == sorted(expected)


def test_identities_match_connected_components(spark, data_dir):
    assert_identities(dataset.events(spark, data_dir))


def test_identities_with_salted_joins(spark, odd_dir, no_broadcasts):
    assert_identities(dataset.events(spark, odd_dir))


def test_long_login_chain_resolves_to_one_identity(spark):
    visitors = Random(0).sample([f"v{n}" for n in range(200)], 200)
    links = [
        event(v, user_id=f"v{n}")
        for n, pair in enumerate(pairwise(visitors))
        for v in pair
    ]
    assert_identities(
        make_df(spark, [*links, event("alone", user_id=""), event("", user_id="v1")])
    )


def count_journey_transitions(data_dir):
    query = f"FROM ({read_sql('operators/sessions')}) ORDER BY started_at NULLS LAST, session_id"
    journeys = defaultdict(lambda: [("start",)])
    for session in run_sql(query, data_dir).to_pylist():
        journey = journeys[session["user_pseudo_id"]]
        medium = session["traffic_medium"]
        if journey[-1] != ("win",):
            journey.append("(not set)" if medium is None else medium)
            journey += [("win",)] if session["converted"] else []
    paths = [
        steps if steps[-1] == ("win",) else [*steps, ("loss",)]
        for steps in journeys.values()
    ]
    return Counter(transition for steps in paths for transition in pairwise(steps))


def compute_conversion_probability(transitions, removed_channel=None):
    states = list({state for transition in transitions for state in transition})
    counts = np.array(
        [[transitions[a, b] * (a != removed_channel) for b in states] for a in states]
    )
    transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    probabilities = np.linalg.solve(
        np.eye(len(states)) - transition_matrix, [float(s == ("win",)) for s in states]
    )
    return probabilities[states.index(("start",))]


def test_removal_effects_match_brute_force(spark, data_dir):
    transitions = count_journey_transitions(data_dir)
    channels = {state for _, state in transitions if isinstance(state, str)}
    effects = {
        c: 1
        - compute_conversion_probability(transitions, c)
        / compute_conversion_probability(transitions)
        for c in channels
    }
    conversions = sum(
        count for (_, state), count in transitions.items() if state == ("win",)
    )

    actual = collect_by_key(
        markov_attribution(dataset.events(spark, data_dir)), "channel"
    )

    assert {c: row["removal_effect"] for c, row in actual.items()} == pytest.approx(
        effects
    )
    attribution = {
        c: conversions * effect / sum(effects.values()) for c, effect in effects.items()
    }
    assert {c: row["conversions"] for c, row in actual.items()} == pytest.approx(
        attribution
    )


def test_attribution_is_null_without_conversions(spark):
    events_df = make_df(
        spark, [event(traffic_medium="mail"), event(session=2, usd=-1.0)]
    )
    assert set(markov_attribution(events_df).collect()) == {
        ("mail", None, None),
        ("(not set)", None, None),
    }


def get_expected_visits_from_a(spark, transitions):
    rows = [
        dict(zip(("source", "target", "weight"), transition))
        for transition in transitions
    ]
    transitions_df = make_df(spark, rows, "source string, target string, weight double")
    return dict(
        expected_visits(transitions_df).where("source = 'a'").drop("source").collect()
    )


def test_expected_visits_include_initial_state_and_revisits(spark):
    transitions = [
        ("a", "a", 0.5),
        ("a", "b", 0.25),
        ("b", "a", 0.4),
        ("b", "end", 0.5),
    ]
    assert get_expected_visits_from_a(spark, transitions) == pytest.approx(
        {"a": 2.5, "b": 0.625, "end": 0.3125}
    )


def test_expected_visits_converge_with_low_exit_probability(spark):
    assert get_expected_visits_from_a(spark, [("a", "a", 0.999)]) == pytest.approx(
        {"a": 1000}, rel=1e-9
    )

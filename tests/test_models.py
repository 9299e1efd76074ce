"""Model tests for holdout accuracy, data leakage and edge-case inputs."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from footfall.models.bounces import predict_bounces
from footfall.models.clusters import FEATURE_COLUMNS, visitor_clusters
from footfall.models.forecast import traffic_forecast
from footfall.models.holdout import HOLDOUT_DAYS, with_age
from footfall.models.propensity import purchase_propensity
from footfall.models.recommendations import product_recommendations
from footfall.sources import dataset
from footfall.sqltext import expand_sql
from tests.builders import (
    collect_multiset,
    collect_by_key,
    event,
    make_df,
    collect_records,
)
from tests.comparison import assert_matches_sql, run_sql

EVENT_AGE_CTE = """
WITH aged AS (
    SELECT *, max(event_date) OVER () - event_date AS age
    FROM curated_events WHERE event_date IS NOT NULL
)
"""


def compute_roc_auc(scored_df, label_col):
    scored_pdf = pd.DataFrame(collect_records(scored_df))
    is_positive = scored_pdf[label_col] == 1
    assert scored_pdf.score.between(0, 1).all()
    return (
        scored_pdf.score.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()


def replace_holdout_events(events_df):
    """Give all holdout events the same name, product, medium and revenue; keep history as is."""
    overrides = {
        "event_name": "view_item",
        "page_location": "new",
        "traffic_medium": "b",
        "purchase_revenue_usd": 5.0,
    }
    in_holdout = col("age") < HOLDOUT_DAYS
    override_exprs = {
        column: when(in_holdout, value).otherwise(col(column))
        for column, value in overrides.items()
    }
    return with_age(events_df).withColumns(override_exprs).drop("age")


@pytest.mark.parametrize(
    "model, outcome",
    [
        (purchase_propensity, "bought"),
        (traffic_forecast, "actual_visitors"),
        (product_recommendations, ""),
    ],
)
def test_holdout_does_not_leak_into_predictions(spark, odd_dir, model, outcome):
    events_df = dataset.events(spark, odd_dir)
    predictions = collect_multiset(model(events_df).drop(outcome))
    assert predictions and predictions == collect_multiset(
        model(replace_holdout_events(events_df)).drop(outcome)
    )


def test_buyers_are_ranked_above_other_visitors(spark, large_dir):
    scored_df = purchase_propensity(dataset.events(spark, large_dir))
    assert compute_roc_auc(scored_df, "bought") >= 0.7
    labels_sql = f"""{EVENT_AGE_CTE}
        SELECT user_pseudo_id, count(*) FILTER (age >= 14) AS history_events,
               (count(*) FILTER (age < 14 AND purchase_revenue_usd > 0) > 0)::INTEGER AS bought
        FROM aged WHERE user_pseudo_id IS NOT NULL GROUP BY ALL HAVING history_events > 0"""
    assert_matches_sql(scored_df.drop("score"), labels_sql, large_dir)


def test_two_weeks_of_history_are_enough_to_rank_buyers(spark, large_dir):
    last_four_weeks_df = (
        with_age(dataset.events(spark, large_dir)).where("age < 28").drop("age")
    )
    assert compute_roc_auc(purchase_propensity(last_four_weeks_df), "bought") >= 0.7


def test_propensity_is_zero_when_history_has_no_purchases(spark):
    events = [event("a"), event("b"), event("b", day=20), event("b", day=40, usd=9.0)]
    predictions = purchase_propensity(make_df(spark, events)).collect()
    assert sorted(predictions) == [("a", 1, 0, 0.0), ("b", 2, 1, 0.0)]


def test_bounces_are_ranked_above_other_sessions(spark, large_dir):
    assert (
        compute_roc_auc(predict_bounces(dataset.events(spark, large_dir)), "bounced")
        >= 0.6
    )


def test_bounce_score_depends_only_on_first_page_view(spark):
    training_events = [event(f"ad{n}", traffic_medium="ad") for n in range(20)]
    training_events += [event(f"mail{n}", traffic_medium="mail") for n in range(20)] * 2
    holdout_events = [
        event("leaves", day=30, traffic_medium="ad"),
        event("stays", day=30, traffic_medium="ad"),
        event("stays", day=30, second=1, traffic_medium="mail", usd=4.0),
        event("reader", day=17, traffic_medium="mail"),
        event("stranger", day=30, traffic_medium="unseen", device_category="unseen"),
    ]
    unscored_events = [
        event("early", day=16),
        event("early", day=30),
        event("blind", name="x", day=30),
    ]
    predictions = collect_by_key(
        predict_bounces(
            make_df(spark, training_events + holdout_events + unscored_events)
        ),
        "user_pseudo_id",
    )

    labels = {visitor: row["bounced"] for visitor, row in predictions.items()}
    scores = {visitor: row["score"] for visitor, row in predictions.items()}
    assert labels == {"leaves": 1, "stays": 0, "reader": 1, "stranger": 1}
    assert scores["leaves"] == scores["stays"] > scores["stranger"] > scores["reader"]


def squared_distances(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_kmeans_cost(points, restarts=30):
    rng, costs = np.random.default_rng(0), []
    for _ in range(restarts):
        initial_centroids = rng.choice(np.unique(points, axis=0), 5, replace=False)
        distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
        for _ in range(40):
            distances = squared_distances(points, distances.argmin(axis=1))
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_clusters_converge_near_best_kmeans_cost(spark, request, data):
    events_df = dataset.events(spark, request.getfixturevalue(data))
    visitors_pdf = pd.DataFrame(collect_records(visitor_clusters(events_df)))
    log_features = np.log1p(
        visitors_pdf[list(FEATURE_COLUMNS)].clip(lower=0).to_numpy()
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = visitors_pdf.cluster_id.to_numpy()

    distances = squared_distances(points, labels)
    assert set(labels) == set(range(5))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert distances[np.arange(len(labels)), labels].sum() <= 1.3 * best_kmeans_cost(
        points
    )


@pytest.mark.parametrize("views", [[1, 1], [1, 1, 2, 9], [1, 1, 50, 51, 52, 53]])
def test_small_input_gets_one_cluster_per_distinct_feature_vector(spark, views):
    events = [event(f"v{n}") for n, count in enumerate(views) for _ in range(count)]
    assignments = (
        visitor_clusters(make_df(spark, events))
        .select("pageviews", "cluster_id")
        .collect()
    )
    assert (
        len(set(assignments))
        == len({row.cluster_id for row in assignments})
        == len(set(views))
    )


def get_product_views(data_dir):
    """Return the products each visitor viewed, split into history and holdout periods."""
    views_sql = EVENT_AGE_CTE + expand_sql("""
        SELECT user_pseudo_id AS visitor, ${functions/page} AS page, age FROM aged
        WHERE event_name = 'view_item' AND visitor IS NOT NULL AND page IS NOT NULL""")
    history = defaultdict(set)
    holdout = defaultdict(set)
    for view in run_sql(views_sql, data_dir).to_pylist():
        (holdout if view["age"] < 14 else history)[view["visitor"]].add(view["page"])
    return history, holdout


def get_recommendations(spark, data_dir):
    recommendations = defaultdict(list)
    for row in sorted(
        product_recommendations(dataset.events(spark, data_dir)).collect()
    ):
        recommendations[row.user_pseudo_id].append(row)
    return recommendations


def test_recommends_up_to_ten_unviewed_products_ranked_by_score(spark, odd_dir):
    history, _ = get_product_views(odd_dir)
    products = set().union(*history.values())
    recommendations = get_recommendations(spark, odd_dir)
    assert recommendations.keys() <= history.keys()
    for visitor, viewed in history.items():
        pages = {row.page for row in recommendations[visitor]}
        scores = [row.score for row in recommendations[visitor]]
        assert pages <= products - viewed and len(pages) == min(
            10, len(products - viewed)
        )
        assert [row.rank_no for row in recommendations[visitor]] == list(
            range(1, len(pages) + 1)
        )
        assert scores == sorted(scores, reverse=True)


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    history, holdout = get_product_views(large_dir)
    viewer_counts = Counter(page for pages in history.values() for page in pages)
    popularity_ranking = sorted(
        viewer_counts, key=lambda page: (-viewer_counts[page], page)
    )
    recommendations = get_recommendations(spark, large_dir)
    model_hits = 0
    baseline_hits = 0
    for visitor in history.keys() & holdout.keys():
        baseline_pages = [
            page for page in popularity_ranking if page not in history[visitor]
        ][:10]
        baseline_hits += any(page in holdout[visitor] for page in baseline_pages)
        model_hits += any(
            row.page in holdout[visitor] for row in recommendations[visitor]
        )
    assert model_hits > 1.2 * baseline_hits > 0


def test_recommendations_match_brute_force_scoring(spark):
    rng = np.random.default_rng(0)
    probabilities = 1 / np.arange(1, 121) / (1 / np.arange(1, 121)).sum()
    view_sequences = [
        rng.choice(120, size, False, probabilities)
        for size in [1, 2, 5, 6, 30, 115] * 12
    ]
    events = [
        event(
            f"v{visitor}",
            name="view_item",
            second=second,
            page_location=f"{product:03d}",
        )
        for visitor, sequence in enumerate(view_sequences)
        for second, product in enumerate(sequence.tolist())
    ]
    cooccurrences = np.zeros((120, 120))
    for sequence in view_sequences:
        cooccurrences[sequence[:-1], sequence[1:]] += 1
        cooccurrences[sequence[1:], sequence[:-1]] += 1
    affinities = (
        cooccurrences**2
        / (cooccurrences + 1)
        / (cooccurrences.sum(axis=1, keepdims=True) + 20)
    )
    viewer_counts = np.bincount(np.concatenate(view_sequences))

    recommendations = sorted(
        product_recommendations(make_df(spark, [*events, event(day=20)])).collect()
    )
    for visitor, sequence in enumerate(view_sequences):
        expected_scores = np.delete(
            affinities[sequence].max(axis=0) + viewer_counts / viewer_counts.sum() / 2,
            sequence,
        )
        actual_scores = [
            row.score for row in recommendations if row.user_pseudo_id == f"v{visitor}"
        ]
        assert actual_scores == pytest.approx(
            sorted(expected_scores, reverse=True)[:10]
        )


def test_long_inactive_medium_gets_small_positive_forecast(spark):
    events = [event(f"v{n}", day=day) for day in range(150) for n in range(3)]
    forecast_df = traffic_forecast(
        make_df(spark, [*events, event(traffic_medium="old")])
    )
    inactive_forecast = [
        row.forecast_visitors
        for row in forecast_df.collect()
        if row.traffic_medium == "old"
    ]
    assert len(inactive_forecast) == 14 and all(
        0 < visitors < 0.01 for visitors in inactive_forecast
    )


def test_forecast_beats_mean_baseline(spark, large_dir):
    forecast = traffic_forecast(dataset.events(spark, large_dir)).collect()
    baseline_sql = f"""{EVENT_AGE_CTE}
        SELECT traffic_medium, count(DISTINCT user_pseudo_id || event_date) / 28 AS mean
        FROM aged WHERE age BETWEEN 14 AND 41 GROUP BY ALL"""
    baseline = {
        row["traffic_medium"]: row["mean"]
        for row in run_sql(baseline_sql, large_dir).to_pylist()
    }
    model_error = sum(
        abs(row.actual_visitors - row.forecast_visitors) for row in forecast
    )
    baseline_error = sum(
        abs(row.actual_visitors - baseline[row.traffic_medium]) for row in forecast
    )
    assert len(forecast) == 14 * len(baseline)
    assert model_error <= 0.85 * baseline_error


def test_forecast_follows_weekly_seasonality_and_ignores_spikes(spark):
    weekly_pattern = [4, 3, 3, 3, 2, 0, 1]
    events = [
        event(f"v{n}", day=day)
        for day in range(56)
        for n in range(weekly_pattern[day % 7])
    ]
    events += [event(f"campaign{n}", day=38) for n in range(50)]
    events += [event(day=55, traffic_medium="only in the holdout")]
    forecast = sorted(traffic_forecast(make_df(spark, events)).collect())
    assert [row.actual_visitors for row in forecast] == weekly_pattern * 2
    assert [row.forecast_visitors for row in forecast] == weekly_pattern * 2

"""Tests that compare each model with a simple baseline on held-out data and check for leakage."""

import math
import random
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import islice, pairwise
from statistics import fmean

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from footfall.functions.times import DAY, HOUR, MINUTE, WEEK
from footfall.jobs.reporting import REPORT_DIR_KEY
from footfall.models.automation import compute_automation_scores
from footfall.models.churn import predict_churn
from footfall.models.forecast import forecast_traffic
from footfall.models.next_action import predict_next_actions
from footfall.models.recommendations import Recommender
from footfall.models.segments import compute_action_shares, assign_segments
from footfall.operators.timeline import SESSION_GAP
from footfall.plans import learning
from footfall.plans.learning import CUTOFF
from footfall.session import settings
from footfall.workspace import store
from tests.awkward_data import write_tables
from tests.helpers import (
    assert_rows_equal,
    at,
    event,
    make_df,
    read_lake_rows,
    get_physical_plan,
    collect_rows,
)


@pytest.fixture(params=["sample_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def report(spark, tmp_path) -> Iterator[Callable[[], list[dict]]]:
    """Yield a function that reads the report written by the job under test."""
    with settings(spark, {REPORT_DIR_KEY: str(tmp_path / "reports")}):
        yield lambda: pq.read_table(tmp_path / "reports").to_pylist()


def roc_area(scores: Sequence[float], labels: Sequence[bool]) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return float(
        np.mean(np.sign(np.subtract.outer(scores[labels], scores[~labels])) + 1) / 2
    )


def test_churn_model_beats_constant_baseline(spark, data_dir, report):
    last_seen_by_user, retained_users = {}, set()
    for time, user in sorted(
        row[:2] for row in read_lake_rows(data_dir) if None not in row[:2]
    ):
        if CUTOFF - 2 * WEEK <= time < CUTOFF:
            last_seen_by_user[user] = time
        elif CUTOFF <= time < CUTOFF + WEEK:
            retained_users.add(user)
    rows = collect_rows(learning.churn_prediction(spark, data_dir))
    assert_rows_equal(
        [row[:3] for row in rows],
        [(u, time, u not in retained_users) for u, time in last_seen_by_user.items()],
    )

    _, last_seen, churned, probabilities = zip(*rows, strict=True)
    auc = roc_area(probabilities, churned)
    assert auc >= roc_area([-time.timestamp() for time in last_seen], churned) - 0.05
    assert np.mean((np.array(probabilities) - churned) ** 2) < np.var(churned)
    reported_auc = {row["predictor"]: row["roc_area"] for row in report()}
    assert reported_auc["model"] == pytest.approx(auc, abs=1e-3)


def test_segments_have_low_variance_and_match_nearest_centroid(spark, data_dir, report):
    user_actions = [
        (row[1], row[3])
        for row in read_lake_rows(data_dir)
        if None not in (row[1], row[3])
    ]
    counts = pd.Series(Counter(user_actions)).unstack(fill_value=0)
    counts = counts[counts.sum(axis=1) >= 10]
    rows = sorted(collect_rows(learning.user_segments(spark, data_dir)))
    assert [row[:2] for row in rows] == list(counts.sum(axis=1).items())

    shares = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    labels = np.array(rows)[:, 2]
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [shares[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert ((shares - centroids[labels]) ** 2).sum() <= 0.65 * shares.var(
        axis=0
    ).sum() * len(shares)
    assert {row["segment"]: row["users"] for row in report()} == Counter(
        labels.tolist()
    )


def test_next_action_accuracy_matches_most_frequent_transition_baseline(
    spark, data_dir, report
):
    events = [
        (user, time, action) for time, user, _, action, *_ in read_lake_rows(data_dir)
    ]
    transitions = [
        (first, second)
        for first, second in pairwise(sorted(row for row in events if None not in row))
        if first[0] == second[0] and second[1] - first[1] <= SESSION_GAP
    ]
    train_counts = Counter(
        (first[2], second[2]) for first, second in transitions if second[1] < CUTOFF
    )
    most_frequent_next = dict(
        sorted(train_counts, key=lambda pair: (-train_counts[pair], pair), reverse=True)
    )
    held_out = [
        (*first, second[2]) for first, second in transitions if first[1] >= CUTOFF
    ]

    rows = collect_rows(learning.next_action_prediction(spark, data_dir))
    assert Counter(row[:4] for row in rows) == Counter(held_out)
    model_accuracy = fmean(actual == predicted for *_, actual, predicted in rows)
    baseline_accuracy = fmean(
        most_frequent_next.get(action) == actual for *_, action, actual in held_out
    )
    assert model_accuracy >= baseline_accuracy - 0.02
    assert list(report()[0].values()) == pytest.approx(
        [len(rows), model_accuracy, baseline_accuracy]
    )


def test_recommendations_exclude_visited_and_beat_popularity_baseline(
    spark, data_dir, report
):
    train_visits = defaultdict(set)
    test_visits = defaultdict(set)
    recommendations = defaultdict(dict)
    for time, user, _, _, category, _ in read_lake_rows(data_dir):
        if None not in (time, user, category):
            (train_visits if time < CUTOFF else test_visits)[user].add(category)
    for user, rank, category in collect_rows(
        learning.category_recommendations(spark, data_dir)
    ):
        recommendations[user][category] = rank
    user_counts = Counter(
        category for visited in train_visits.values() for category in visited
    )
    popular = sorted(
        user_counts, key=lambda category: (-user_counts[category], category)
    )

    hits = []
    for user, visited in train_visits.items():
        baseline = list(
            islice((category for category in popular if category not in visited), 10)
        )
        assert sorted(recommendations[user].values()) == list(
            range(1, len(baseline) + 1)
        )
        assert all(
            name in user_counts and name not in visited
            for name in recommendations[user]
        )
        if relevant := {
            name for name in test_visits[user] - visited if name in user_counts
        }:
            hits.append(
                (
                    not relevant.isdisjoint(recommendations[user]),
                    not relevant.isdisjoint(baseline),
                )
            )
    hit_rate, baseline = np.mean(hits, axis=0)
    assert hit_rate > baseline if len(hits) >= 1000 else hit_rate >= 0.75 * baseline
    assert list(report()[0].values()) == pytest.approx([len(hits), hit_rate, baseline])


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, report):
    events = [
        (app, time)
        for time, _, app, *_ in read_lake_rows(data_dir)
        if None not in (time, app)
    ]
    counts = Counter(
        (app, time.replace(minute=0, second=0, microsecond=0)) for app, time in events
    )
    apps = {app for app, time in counts if time < CUTOFF}
    grid = [(app, CUTOFF + hour * HOUR) for app in apps for hour in range(168)]
    rows = collect_rows(learning.traffic_forecast(spark, data_dir))
    assert_rows_equal([row[:3] for row in rows], [(*key, counts[key]) for key in grid])
    assert all(0 <= row[3] < math.inf for row in rows)

    model_rmse = fmean((forecast - actual) ** 2 for *_, actual, forecast in rows) ** 0.5
    baseline_rmse = (
        fmean((counts[app, hour - WEEK] - actual) ** 2 for app, hour, actual, _ in rows)
        ** 0.5
    )
    assert model_rmse < baseline_rmse
    assert list(report()[0].values())[1:] == pytest.approx([model_rmse, baseline_rmse])


@pytest.mark.parametrize(
    ("query", "outcome"),
    [
        (learning.churn_prediction, ["churned"]),
        (learning.category_recommendations, []),
        (learning.traffic_forecast, ["actual_events"]),
    ],
)
def test_post_cutoff_events_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, query, outcome
):
    train_rows = [
        row for row in read_lake_rows(awkward_dir) if row[0] and row[0] < CUTOFF
    ]
    expected = collect_rows(
        query(spark, write_tables(tmp_path, {"event_lake": train_rows})).drop(*outcome)
    )
    assert expected
    assert_rows_equal(query(spark, awkward_dir).drop(*outcome), expected)


@pytest.mark.usefixtures("small_tasks")
def test_predicts_known_action_for_each_duplicate_of_unseen_action(spark):
    rows = [
        event(CUTOFF - MINUTE, action="known"),
        *[event(CUTOFF, action="new")] * 25_001,
    ]
    predictions_df = predict_next_actions(make_df(spark, rows), CUTOFF)
    assert Counter(collect_rows(predictions_df)) == {
        (1, CUTOFF, "new", "new", "known", None): 25_000
    }


def test_automation_scores_flag_scripts_and_shared_ids(spark):
    rng = random.Random(0)
    human_events = [
        event(at(rng.uniform(0, 15) + 600 * session), user)
        for user in range(200)
        for session in range(rng.randint(1, 5))
        for _ in range(rng.randint(1, 15))
    ]
    script_events = [event(at(step / 120), user=-1) for step in range(600)]
    shared_id_events = [
        event(at(step * 20), user=-2, app=f"app-{step % 12}") for step in range(3000)
    ]
    labels_df = compute_automation_scores(
        make_df(spark, human_events + script_events + shared_id_events)
    ).select("user_id", "kind")
    assert_rows_equal(
        labels_df.where("kind != 'person'"), [(-1, "script"), (-2, "shared")]
    )


def test_segments_separate_users_by_rare_actions(spark):
    common_actions = [f"common-{i}" for i in range(50)] * 2
    rows = [
        event(user=user, action=action)
        for user in range(40)
        for action in [*common_actions, *(f"rare-{user % 4}-{i}" for i in range(80))]
    ]
    assignments = collect_rows(
        assign_segments(compute_action_shares(make_df(spark, rows)))
    )
    assert len({(user % 4, segment) for user, _, segment in assignments}) == 4
    assert {segment for *_, segment in assignments} == {0, 1, 2, 3}


def test_forecast_uses_old_history_but_ignores_outlier_timestamps(spark):
    last_week = [CUTOFF - day * DAY for day in range(1, 8)]
    history_by_app = {
        "plain": [],
        "busier": [CUTOFF - 9 * WEEK] * 3,
        "stray": [CUTOFF - 2800 * WEEK] * 3,
    }
    rows = [
        event(time, app=app)
        for app, timestamps in history_by_app.items()
        for time in last_week + timestamps
    ]
    forecasts = collect_rows(forecast_traffic(make_df(spark, rows), CUTOFF))
    first_hour = {
        app: forecast for app, hour, _, forecast, _ in forecasts if hour == CUTOFF
    }
    assert first_hour["busier"] > 1.05 and [
        first_hour["plain"],
        first_hour["stray"],
    ] == pytest.approx([1, 1])


def test_churn_model_trains_on_full_history(spark):
    rows = [event(CUTOFF - 30 * WEEK, user) for user in range(49)] + [
        event(CUTOFF - DAY, 99)
    ]
    assert collect_rows(predict_churn(make_df(spark, rows), CUTOFF)) == [
        (99, CUTOFF - DAY, True, 0.99)
    ]


def test_recommender_infers_preferences_from_least_visited_categories(spark):
    common_categories = [f"common-{i}" for i in range(40)]
    topic_categories = {
        name: [f"{name}-{i}" for i in range(6)] for name in ("cooking", "sport")
    }
    visits = {
        user: common_categories
        + topic_categories["sport" if user % 2 else "cooking"] * 2
        for user in range(200)
    }
    visits |= {
        -1: common_categories * 2 + topic_categories["sport"][:5],
        -2: common_categories * 2 + topic_categories["cooking"][:5],
    }
    rows = [
        event(CUTOFF - DAY, user, category=name)
        for user in visits
        for name in visits[user]
    ]
    recommendations_df = Recommender(make_df(spark, rows), CUTOFF, count=1).recommend()
    assert_rows_equal(
        recommendations_df.where("user_id < 0"),
        [(-1, 1, "sport-5"), (-2, 1, "cooking-5")],
    )


def test_recommender_does_not_broadcast_user_or_category_tables(spark, monkeypatch):
    def record_plan_and_store(df):
        plans.append(get_physical_plan(df))
        return store(df)

    plans = []
    monkeypatch.setattr("footfall.models.recommendations.store", record_plan_and_store)
    rows = [
        event(CUTOFF - DAY, user, category=f"shelf-{user % 3}") for user in range(9)
    ]
    model = Recommender(
        make_df(spark, [*rows, event(category="shelf-0")]), CUTOFF, tastes=2, steps=1
    )
    metrics_df = record_plan_and_store(
        model.quality(record_plan_and_store(model.recommend()))
    )
    assert collect_rows(metrics_df) == [(1, 1.0, 1.0)]
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", "".join(plans))) <= {"stretch"}

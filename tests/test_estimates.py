"""Tests that approximate and nondeterministic queries stay within their stated error bounds."""

import math
import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from footfall.functions.times import DAY
from footfall.operators.audience import sample_by_user
from footfall.operators.requests import get_accepted_events, check_requests
from footfall.operators.sketches import build_daily_user_sketches, estimate_active_users
from footfall.plans import audience, collection, maintenance, monitoring
from footfall.sources import synthetic
from footfall.sources.tables import read_table
from tests.helpers import (
    NOON,
    assert_rows_equal,
    event,
    make_df,
    read_lake_rows,
    collect_rows,
    run_sql,
)


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_active_users_within_five_percent(spark, data_dir):
    users_by_group = defaultdict(list)
    for time, user, app, *_ in read_lake_rows(data_dir):
        if None not in (time, user, app):
            day = time.date()
            for period in (
                ("day", day),
                ("week", day - day.weekday() * DAY),
                ("all", None),
            ):
                users_by_group[app, *period].append(user)

    estimates = collect_rows(audience.approx_active_users(spark, data_dir))
    assert_rows_equal(
        [row[:4] for row in estimates],
        [(*key, len(ids)) for key, ids in users_by_group.items()],
    )
    for *key, _, estimate in estimates:
        exact = len(set(users_by_group[*key]))
        assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_high_cardinality_sketches_stay_small_and_ignore_duplicates(spark):
    rows = [event(NOON + user % 3 * DAY, user) for user in range(90_000)]
    sketches_df, duplicated_sketches_df = (
        build_daily_user_sketches(make_df(spark, data))
        for data in (rows, rows[::-1] * 2)
    )
    estimates = [
        collect_rows(estimate_active_users(df).drop("events"))
        for df in (sketches_df, duplicated_sketches_df)
    ]
    assert_rows_equal(*estimates)
    assert max(row[-1] for row in estimates[0]) == pytest.approx(90_000, rel=0.05)
    assert max(len(row[-1]) for row in collect_rows(sketches_df)) < 40_000


def test_quantile_rank_error_within_half_percent(spark, data_dir):
    values_by_group = defaultdict(list)
    for time, _, _, action, _, value in read_lake_rows(data_dir):
        if value is not None:
            values_by_group[time and time.date(), action].append(value)

    estimates = collect_rows(monitoring.approx_value_quantiles(spark, data_dir))
    expected = [
        (*key, pct, len(values))
        for key, values in values_by_group.items()
        for pct in (50, 90, 99)
    ]
    assert_rows_equal([row[:4] for row in estimates], expected)
    for day, action, pct, count, estimate in estimates:
        values = sorted(values_by_group[day, action])
        min_rank = max(
            bisect_left(values, estimate) + 1, math.floor(count * (pct - 0.5) / 100)
        )
        assert min_rank <= min(
            bisect_right(values, estimate), math.ceil(count * (pct + 0.5) / 100)
        )


def test_sample_keeps_all_events_for_ten_percent_of_users(spark, data_dir):
    rows = read_lake_rows(data_dir)
    sample = collect_rows(audience.sample_users(spark, data_dir))
    users = {row[1] for row in rows} - {None}
    sampled_users = {row[1] for row in sample}
    assert sampled_users <= users and abs(
        len(sampled_users) - len(users) / 10
    ) <= 1.5 * math.sqrt(len(users))
    assert Counter(sample) == Counter(row for row in rows if row[1] in sampled_users)

    other_events_df = make_df(spark, [event(user=user) for user in users])
    assert {
        row[1] for row in collect_rows(sample_by_user(other_events_df))
    } == sampled_users


def test_spelling_variants_map_to_most_frequent_spelling(spark, data_dir):
    def normalize(action: str) -> str:
        return re.sub(
            "[ -]", "_", unicodedata.normalize("NFKC", action).lower().strip(" \t\r\n")
        )

    counts = Counter(row[3] for row in read_lake_rows(data_dir) if row[3] is not None)
    by_ascending_count = sorted(
        counts, key=lambda action: (-counts[action], action), reverse=True
    )
    canonical = {normalize(action): action for action in by_ascending_count}
    expected = [
        (action, n, normalize(action), canonical[normalize(action)])
        for action, n in counts.items()
    ]
    assert_rows_equal(monitoring.action_spelling_variants(spark, data_dir), expected)


def test_compaction_report_matches_feed_totals(spark, awkward_dir):
    report_df = maintenance.compact_lake(spark, awkward_dir)
    sql = "FROM event_feed SELECT event_time::DATE, count(*), sum(event_value)::INT8, 1 GROUP BY 1"
    assert_rows_equal(
        report_df.drop("files_before"), collect_rows(run_sql(sql, awkward_dir))
    )
    assert not report_df.filter("files_before > 1").isEmpty()


def test_synthetic_requests_are_valid_uniform_and_deterministic(spark, sample_dir):
    requests_df = collection.load_test_requests(spark, sample_dir)
    events = collect_rows(
        get_accepted_events(check_requests(requests_df, collection.DEMO_TOKEN))
    )
    assert len(events) == read_table(spark, sample_dir, "track_requests").count()
    choices = [
        range(1, synthetic.USERS + 1),
        synthetic.APP_NAMES,
        synthetic.EVENT_ACTIONS,
    ]
    choices += [synthetic.EVENT_CATEGORIES, synthetic.EVENT_VALUES]
    for col_index, values in enumerate(choices, start=1):
        expected_counts = dict.fromkeys(values, len(events) / len(values))
        assert dict(Counter(row[col_index] for row in events)) == pytest.approx(
            expected_counts, rel=0.15
        )

    regenerated_df = synthetic.generate_requests(
        requests_df.repartition(3), collection.DEMO_TOKEN
    )
    assert_rows_equal(regenerated_df, collect_rows(requests_df))

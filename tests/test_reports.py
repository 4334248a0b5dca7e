"""Boundary-case tests for reports, using small inputs and hand-computed expected results."""

from datetime import date

import pytest

from footfall.functions.times import DAY, WEEK
from footfall.plans import audience, collection, enrichment, journeys, monitoring
from tests.awkward_data import write_tables
from tests.helpers import NOON, assert_rows_equal, at, event

MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)
MIDNIGHT = at(720)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that writes rows to one input table and runs a query on it."""

    def run_query(query, rows, table="event_lake"):
        return query(spark, write_tables(tmp_path, {table: rows}))

    return run_query


def make_action_events(user_id: int, actions: str, *timestamps) -> list[tuple]:
    timestamps = timestamps or [at(minute) for minute in range(len(actions.split()))]
    return [
        event(time, user_id, action=action)
        for time, action in zip(timestamps, actions.split(), strict=True)
    ]


def test_funnel_requires_increasing_timestamps_within_one_day_of_any_view(report):
    steps = "item_view cart_add checkout order_paid"
    rows = make_action_events(1, steps, NOON, at(1), at(2), NOON + DAY)
    rows += make_action_events(2, steps, NOON, at(1), at(2), at(1440, 1))
    rows += make_action_events(3, steps, NOON, NOON, at(2), at(3))
    rows += make_action_events(
        4, "item_view item_view cart_add", NOON - WEEK, NOON, at(1)
    )
    rows += make_action_events(5, "cart_add checkout")
    step_counts = enumerate(zip(steps.split(), (4, 3, 2, 1), strict=True), start=1)
    expected = [
        ("shop", step_number, step, users, users / 4)
        for step_number, (step, users) in step_counts
    ]
    assert_rows_equal(report(journeys.conversion_funnel, rows * 2), expected)


def test_paths_collapse_repeats_overlap_and_stay_within_session(report):
    rows = make_action_events(1, "a a b a b a b")
    rows += make_action_events(2, "b a b a", NOON, at(30), at(60), at(90))
    rows += make_action_events(3, "a b a b", NOON, at(1), at(2), at(32, 1))
    expected = [(1, "a", "b", "a", "b", 2, 1), (2, "b", "a", "b", "a", 2, 2)]
    assert_rows_equal(report(journeys.top_action_paths, rows), expected)


def test_transitions_break_ties_by_action_and_count_session_exits(report):
    rows = make_action_events(1, "b a a b", NOON, NOON, at(30), at(60, 1))
    expected = [("a", "b", 1, 0.5, 0.0), ("b", "a", 1, 0.5, 1800.0)]
    expected += [("a", None, 1, 0.5, None), ("b", None, 1, 0.5, None)]
    assert_rows_equal(report(journeys.action_transitions, rows), expected)


def test_last_touch_attribution_window_is_exactly_one_week(report):
    rows = [event(action="promo_open", category=name) for name in ("b", "a", None)]
    payments = [
        (NOON, 5),
        (NOON + WEEK, -2),
        (at(10_080, 1), 7),
        (at(0, -1), None),
        (None, 1),
    ]
    rows += [event(time, action="order_paid", value=value) for time, value in payments]
    assert_rows_equal(
        report(journeys.last_touch_attribution, rows), [("a", 2, 1, 3), (None, 3, 1, 8)]
    )


def test_concurrency_window_expires_at_five_minutes_and_spans_midnight(report):
    rows = [event(NOON, 1), event(at(5), 2), event(at(6), 2), event(at(11, -1), 3)]
    rows += [event(at(718), 4), event(at(719), 5), event(at(800), 6)]
    expected = [("shop", MONDAY, 2, at(11, -1)), ("shop", TUESDAY, 2, MIDNIGHT)]
    assert_rows_equal(report(journeys.peak_concurrent_users, rows), expected)


def test_sessions_split_on_gaps_over_30_minutes_and_group_by_start_date(report):
    rows = [
        event(at(700), action=None),
        *make_action_events(1, "b a c", at(730), at(730), at(760, 1)),
    ]
    rows += [event(user=2, action=None), event(None), event(user=None)]
    expected_sessions = [
        (1, 1, at(700), at(730), 3, "a", "b"),
        (1, 2, at(760, 1), at(760, 1), 1, "c", "c"),
    ]
    expected_sessions += [(2, 1, NOON, NOON, 1, None, None)]
    assert_rows_equal(report(journeys.user_sessions, rows), expected_sessions)
    expected_metrics = [(MONDAY, 2, 2, 0.5, 2.0, 900.0), (TUESDAY, 1, 1, 1.0, 1.0, 0.0)]
    assert_rows_equal(report(journeys.daily_session_metrics, rows), expected_metrics)


def test_value_stats_have_exact_median_and_no_overflow(report):
    max_int = 2**31 - 1
    values = {
        "even": [-1, 1, 2, 10, None],
        "huge": [max_int, max_int],
        "one": [4],
        None: [None],
    }
    rows = [
        event(action=action, value=value)
        for action in values
        for value in values[action]
    ]
    expected = [
        ("shop", "even", 5, 4, 12, -1, 10, 3.0, (70 / 3) ** 0.5, 1.5),
        (
            "shop",
            "huge",
            2,
            2,
            2 * max_int,
            max_int,
            max_int,
            float(max_int),
            0.0,
            float(max_int),
        ),
        ("shop", "one", 1, 1, 4, 4, 4, 4.0, None, 4.0),
        ("shop", None, 1, 0, *[None] * 6),
    ]
    assert_rows_equal(report(audience.event_value_stats, rows), expected)


def test_delay_percentiles_are_not_interpolated(report):
    delays = [-1, *range(98), 10_800_000_000, 43_200_000_001]
    rows = [(NOON, *event(at(micros=-delay))) for delay in delays]
    rows += [(NOON, *event(None)), (MIDNIGHT, *event(None))]
    expected_monday = (MONDAY, 102, 1, 1, 1, 1, 49, 10_800_000_000, 43_200_000_001)
    delay_df = report(monitoring.arrival_delay_report, rows, "event_feed")
    assert_rows_equal(
        delay_df, [expected_monday, (TUESDAY, 1, 1, 0, 0, 0, None, None, None)]
    )


def test_offset_audit_counts_gaps_and_duplicates_across_partitions(report):
    rows = [
        (0, 5, at(1), b"a"),
        (0, 6, NOON, b"b"),
        (0, 9, NOON, None),
        (0, 11, NOON, None),
    ]
    rows += [
        (1, 3, NOON, b"a"),
        (1, 4, NOON, b"b"),
        (1, 5, NOON, b"b"),
        (2, 0, NOON, b""),
    ]
    expected = [(0, 4, 5, 11, 3, 2, 1), (1, 3, 3, 5, 0, 0, 2), (2, 1, 0, 0, 0, 0, 0)]
    assert_rows_equal(
        report(monitoring.topic_offset_audit, rows, "event_topic"), expected
    )


def test_rollup_distinguishes_nulls_from_subtotals(report):
    rows = [
        event(value=2),
        event(value=2),
        event(action=None),
        event(user=None, app=None),
    ]
    expected = [(0, None, None, None, 4, 1, 4), (1, MONDAY, None, None, 4, 1, 4)]
    expected += [
        (2, MONDAY, "shop", None, 3, 1, 4),
        (2, MONDAY, None, None, 1, 0, None),
    ]
    expected += [
        (3, MONDAY, "shop", "tap", 2, 1, 4),
        (3, MONDAY, "shop", None, 1, 1, None),
    ]
    expected += [(3, MONDAY, None, "tap", 1, 0, None)]
    assert_rows_equal(report(audience.activity_rollup, rows), expected)


def test_rolling_windows_cover_7_and_28_days(report):
    active_users_by_day = {0: (1, 1), 6: (2, 2), 7: (2, 3), 27: (1, 4), 28: (2, 4)}
    rows = [event(NOON + day * DAY, user=day) for day in active_users_by_day]
    expected = [
        (MONDAY + day * DAY, 1, *users, 1 / users[1])
        for day, users in active_users_by_day.items()
    ]
    assert_rows_equal(report(audience.rolling_active_users, rows), expected)


def test_weekly_reports_start_on_monday_and_handle_inactive_weeks(report):
    sunday = at(-720, -1)
    previous_monday = MONDAY - WEEK
    rows = [
        event(sunday, 1),
        event(at(-720), 1),
        event(sunday, 2),
        event(NOON + WEEK, 2),
    ]
    expected_retention = [
        (previous_monday, 0, 2, 2, 1.0),
        (previous_monday, 1, 2, 1, 0.5),
        (previous_monday, 2, 2, 1, 0.5),
    ]
    assert_rows_equal(report(audience.weekly_retention, rows), expected_retention)
    expected_growth = [
        ("shop", previous_monday, 2, 2, 0, 0, 0),
        ("shop", MONDAY, 1, 0, 1, 0, 1),
    ]
    expected_growth += [("shop", MONDAY + WEEK, 1, 0, 0, 1, 1)]
    assert_rows_equal(report(audience.user_growth_accounting, rows), expected_growth)


def test_clock_skew_is_flagged_above_one_minute(report):
    timestamps = [
        '"2024-01-15 12:01:00"',
        '"2024-01-15 12:01:00.000001"',
        '"2024-01-15 11:58"',
        "null",
    ]
    body = '{"user_id": 1, "app_name": "shop", "event_category": "garden", "event_time": %s}'
    rows = [(1, NOON, collection.DEMO_TOKEN, body % time) for time in timestamps]
    rows += [(2, NOON, "", body % 0)]
    skew_df = report(collection.client_clock_skew, rows, "track_requests")
    assert_rows_equal(skew_df, [("shop", 4, 3, 1, 1, 120_000_000)])


def test_counted_events_include_all_history_until_three_hours_one_second_ahead(report):
    valid_events = [event(NOON - WEEK), event(at(180, 999_999))]
    rows = [*valid_events, event(at(180, 1_000_000)), event(None)]
    expected = [
        (*valid_events[0], MONDAY - WEEK, -168.0),
        (*valid_events[1], MONDAY, 3.0),
    ]
    assert_rows_equal(
        report(lambda *args: enrichment.counted_events(*args, NOON), rows), expected
    )

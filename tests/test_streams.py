"""Test streaming output after each batch, replaying it to simulate a failure before commit."""

from functools import partial

import pytest

from footfall.actions import CHECKOUT, PAYMENT
from footfall.functions.times import WEEK
from footfall.operators.enrichment import BROADCAST_BYTES, StoredMetrics
from footfall.operators.periods import Period
from footfall.schemas import ENRICHED_FEED, FEED, QUARANTINE, REQUEST
from footfall.sources.lake import read_events
from footfall.sources.tables import read_folder, stream_folder
from footfall.sources.topics import FolderTopic
from footfall.streaming import (
    alerts,
    checkouts,
    deduplicate,
    metrics,
    sessions,
    windows,
)
from footfall.streaming.collect import start_collect
from footfall.streaming.running import AVAILABLE_NOW, await_queries
from tests.helpers import (
    NOON,
    assert_rows_equal,
    at,
    append_parquet_file,
    event,
    remove_last_commit,
    make_df,
    collect_rows,
)

# Dummy token for tests.
TOKEN = "test-token"


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that feeds events to a job, replays the batch and returns the target path."""

    def run(job, events, arrival=None, **options) -> str:
        rows = [(arrival or row[0], *row) for row in events]
        source = stream_folder(
            spark, append_parquet_file(tmp_path / "in", rows, FEED), FEED
        )
        paths = {name: str(tmp_path / name) for name in ("target", "checkpoint")}
        await_queries(job(source, trigger=AVAILABLE_NOW, **paths, **options))
        remove_last_commit(tmp_path / "checkpoint")
        await_queries(job(source, trigger=AVAILABLE_NOW, **paths, **options))
        return paths["target"]

    return run


def test_profile_updates_top_action(spark, feed):
    table = metrics.profile_table(
        spark, feed(metrics.start_profiles, [event(), event(user=2)])
    )
    assert_rows_equal(table.read(), [(1, 1, "tap", NOON), (2, 1, "tap", NOON)])
    feed(
        metrics.start_profiles,
        [event(None, action="swipe"), event(user=None)],
        arrival=NOON,
    )
    assert_rows_equal(table.read(), [(1, 1, "swipe", NOON), (2, 1, "tap", NOON)])


def test_very_late_event_updates_its_sliding_windows(spark, feed):
    feed(metrics.start_sliding_counts, [event(), event(NOON + 52 * WEEK, user=2)])
    table = metrics.sliding_count_table(
        spark, feed(metrics.start_sliding_counts, [event(at(-1))])
    )
    counts = table.read().filter("user_id = 1").select("window_start", "u_count")
    assert_rows_equal(counts, [(at(-180), 1), (at(-120), 2), (at(-60), 2), (NOON, 1)])


def test_late_event_merges_sessions_across_midnight(spark, feed):
    initial_events = [event(at(690)), event(at(750)), event(at(780, 1))]
    table = sessions.session_table(spark, feed(sessions.start_sessions, initial_events))
    assert table.read().count() == 3
    feed(sessions.start_sessions, [event(at(720)), event(at(680))])
    assert_rows_equal(
        table.read(), [(1, at(680), at(750), 4), (1, at(780, 1), at(780, 1), 1)]
    )


def test_payment_completes_checkout_regardless_of_arrival_order(spark, feed):
    job = checkouts.start_abandoned_checkouts
    checkout_events = [event(user=user, action=CHECKOUT) for user in (1, 2, 3)]
    table = checkouts.abandoned_table(
        spark, feed(job, [*checkout_events[:2], event(user=3, action=PAYMENT)])
    )
    assert_rows_equal(table.read(), [(1, "shop", NOON), (2, "shop", NOON)])
    feed(
        job,
        [
            event(at(30), 1, action=PAYMENT),
            event(at(30, 1), 2, action=PAYMENT),
            *checkout_events[1:],
        ],
    )
    assert_rows_equal(table.read(), [(2, "shop", NOON)])


def test_rate_alert_fires_at_limit_and_updates_counts(spark, feed):
    job = partial(alerts.start_rate_alerts, limit=3)
    table = alerts.alert_table(spark, feed(job, [event(), event(), event(at(1))]))
    assert table.read().isEmpty()
    feed(job, [event(category=None)])
    assert collect_rows(table.read()) == [(1, NOON, 3, 1)]
    feed(job, [event(at(1, -1), category="toys")])
    assert collect_rows(table.read()) == [(1, NOON, 4, 2)]


def test_duplicates_are_dropped_regardless_of_lateness(spark, feed):
    initial_events = [event(), (None,) * 6]
    feed(deduplicate.start_deduplication, initial_events * 2, arrival=NOON)
    lake = feed(
        deduplicate.start_deduplication,
        [*initial_events, event(user=2)],
        arrival=NOON + 52 * WEEK,
    )
    assert_rows_equal(read_events(spark, lake), [*initial_events, event(user=2)])


def test_window_is_emitted_once_after_it_closes(spark, feed, tmp_path):
    untimely_path = str(tmp_path / "untimely")
    checkpoint = str(tmp_path / "checkpoint")
    job = partial(windows.start_app_windows, untimely=untimely_path)
    target = feed(
        job, [event(value=2), event(value=3), event(NOON + WEEK)], arrival=NOON
    )
    feed(job, [event(at(299), user=2), event(at(179), user=2)], arrival=at(239))
    assert windows.read_closed_windows(spark, target).isEmpty()

    feed(job, [event(at(301), user=3), event()], arrival=at(301))
    assert collect_rows(windows.read_closed_windows(spark, target)) == [
        (NOON, "shop", 3, 2, 5)
    ]
    assert collect_rows(windows.read_open_windows(spark, checkpoint)) == [
        (at(180), "shop", 2, 2, None)
    ]
    assert read_folder(spark, untimely_path, FEED).count() == 2


@pytest.mark.parametrize("broadcast_bytes", [0, BROADCAST_BYTES])
def test_enrichment_uses_only_historical_metrics(spark, feed, broadcast_bytes):
    history = StoredMetrics(
        make_df(spark, [event()] * 2), Period.cumulative(NOON), broadcast_bytes
    )
    target = feed(
        metrics.start_enrichment, [event(action="a"), event(user=2)], metrics=history
    )
    enriched = read_folder(spark, target, ENRICHED_FEED).select(
        "user_id", "u_count", "u_mp_ea"
    )
    assert_rows_equal(enriched, [(1, 2, "tap"), (2, None, None)])


def test_collect_writes_each_request_exactly_once(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    quarantine = str(tmp_path / "quarantine")
    body = '{"user_id": 1, "app_name": "a", "event_category": "b"}'
    checkpoint = tmp_path / "state"
    for _ in range(3):
        requests = [(1, NOON, TOKEN, body), (2, NOON, None, body)]
        source = append_parquet_file(tmp_path / "in", requests, REQUEST)
        await_queries(
            start_collect(
                spark, source, topic, quarantine, TOKEN, str(checkpoint), AVAILABLE_NOW
            )
        )
        remove_last_commit(checkpoint)
    assert (
        topic.read(spark).count()
        == read_folder(spark, quarantine, QUARANTINE).count()
        == 3
    )

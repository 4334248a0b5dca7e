"""Small input tables with many edge cases. All data, including tokens, is synthetic.

Timestamps fall on coarse intervals or one microsecond off, so ties and boundary values are common.
The data is skewed: one user has a third of the events, and one event is heavily duplicated.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from footfall.schemas import EVENT_COLUMNS
from footfall.sources.tables import TABLE_SCHEMAS
from tests.helpers import arrow_table

USERS = [7] * 6 + [-(2**31), -1, 0, 1, 2, 3, 65_536, 65_537, 200_000, 2**31 - 1, None]
APPS = ["shop"] * 6 + ["Shop", "clips", "", None]
ACTIONS = ["item_view", "cart_add", "checkout", "order_paid", "promo_open"] * 4
ACTIONS += [
    "tap",
    "Tap ",
    "ｔａｐ",
    "👍",
    "",
    "null",
    "start",
    "goal",
    '"a"\\\n',
    None,
    None,
]
CATEGORIES = ["garden"] * 4 + ["kitchen"] * 3 + ["é", "é", "￮", "😀", "", "~x", None]
VALUES = [-(2**31), -5, 0, 1, 2, 3, 100, 2**31 - 1, None, None]

# Intentionally malformed payloads.
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "7",
    "{'user_id': 1}",
    '{"user_id": 1',
    "{} {}",
]
EDGE_CASE_FIELDS = [
    (
        "event_time",
        ["2024-02-30 10:00:00", "2024-01-23T01:00:00+05:30", 1705897834, "soon", 1.5],
    ),
    ("user_id", ["7", "-0007", " 7", "+7", 7.5, 7.0, True, 2**31, [7], {"id": 7}]),
    ("app_name", [404, False, {"a": ["b"]}, "{}", "[1]"]),
    ("event_action", [["tap"], 1.25]),
    ("event_category", [{}, "~"]),
    ("event_value", ["-15", "n/a", "", 12.75, -(2**31) - 1]),
    ("User_ID", [1]),
    ("end", ["", None]),
]


def _utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def _random_jitter(rng: random.Random) -> timedelta:
    return timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))


def _events(
    rng: random.Random, start_times: list[datetime], num_visits: int
) -> list[tuple]:
    events = []
    for _ in range(num_visits):
        user, app = rng.choice(USERS), rng.choice(APPS)
        time = rng.choice(start_times) + timedelta(minutes=30 * rng.randint(-6, 6))
        story_id = rng.randint(1, 6)
        is_story_visit = rng.random() < 0.2
        for page in range(rng.randint(1, 12)):
            category = (
                f"story-{story_id}/{page}" if is_story_visit else rng.choice(CATEGORIES)
            )
            event_time = time + _random_jitter(rng) if rng.random() < 0.97 else None
            events.append(
                (
                    event_time,
                    user,
                    app,
                    rng.choice(ACTIONS),
                    category,
                    rng.choice(VALUES),
                )
            )
            time += timedelta(seconds=rng.choice([0, 1, 60, 300, 300, 1500, 1800]))
    duplicate_event = (start_times[-1], 7, "shop", "tap", "garden", 1)
    events += (
        rng.choices(events, k=num_visits // 4)
        + [duplicate_event] * 40
        + [(None,) * 6] * 3
    )
    events.append((start_times[-1], 11, "shop", None, "garden", None))
    events.append((None, 12, "shop", "tap", None, None))
    rng.shuffle(events)
    return events


def _random_payload(rng: random.Random, event: tuple) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(MALFORMED_PAYLOADS)
    fields = dict(zip(EVENT_COLUMNS, event, strict=True))
    fields["event_time"] = event[0] and str(event[0].replace(tzinfo=None))
    if rng.random() < 0.3:
        key, values = rng.choice(EDGE_CASE_FIELDS)
        fields[key] = rng.choice(values)
    if rng.random() < 0.1:
        del fields[rng.choice(EVENT_COLUMNS)]
    return json.dumps(fields, ensure_ascii=rng.random() < 0.5)


def tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    days = [
        _utc(2023, 12, 15) + timedelta(days=day) for day in (*range(5), *range(13, 32))
    ]
    edge_times = [
        _utc(1970, 1, 1),
        _utc(2024, 3, 10, 6),
        _utc(2024, 1, 15, 12),
        _utc(2024, 1, 15, 12),
    ]
    lake = _events(rng, days + edge_times, 400)
    lake += [
        (None, 2, None, "account_delete", None, None),
        (_utc(2020, 2, 2), 2, "a", "b", "c", 1),
    ]

    delays = [timedelta(hours=hours) for hours in (0, 0, 0, 0, -1, 1, 3, 30)]
    feed = [
        (
            (event[0] or _utc(2024, 1, 17)) + rng.choice(delays) + _random_jitter(rng),
            *event,
        )
        for event in _events(rng, [_utc(2024, 1, 16, 12), _utc(2024, 1, 17)], 120)
    ]
    feed += [(_utc(2024, 1, 18), *event) for event in rng.sample(lake, 40)]
    for user in (3, 99):
        feed.append((_utc(2024, 1, 18), None, user, None, "account_delete", None, None))

    topic, offsets = [], {0: 60, 1: 2**40, 5: -70}
    for event in _events(rng, [_utc(2024, 1, 25), _utc(2024, 1, 26)], 100):
        partition = rng.choice(list(offsets))
        payload = _random_payload(rng, event)
        offsets[partition] += rng.choice([1] * 12 + [2, 64, 130])
        logged_at = _utc(2024, 1, 24) + timedelta(
            hours=(len(topic) // 10 + rng.randint(0, 5))
        )
        logged_at = min(logged_at, _utc(2024, 1, 25)) if partition == 5 else logged_at
        topic.append(
            (partition, offsets[partition], logged_at, payload and payload.encode())
        )
    topic.append((9, 0, _utc(2024, 1, 27), b'{"user_id": 1, "app_name": "\xff"}'))

    bodies = [
        _random_payload(rng, event) for event in _events(rng, [_utc(2024, 2, 1)], 60)
    ]
    bodies += rng.choices(bodies, k=100) + bodies[:1] * 200
    requests = [
        (
            request_id,
            _utc(2024, 2, 2, 15, 0, 1)
            + timedelta(seconds=10 * rng.randint(-90, 90))
            + _random_jitter(rng),
            rng.choice(["demo-token"] * 12 + ["Demo-Token", "", None]),
            body,
        )
        for request_id, body in zip(
            rng.sample(range(-99, 9999), len(bodies)), bodies, strict=True
        )
    ]

    run_args = [
        None,
        "",
        "0",
        "1705320000",
        "170532000000",
        "2024-01-15 12:00:00",
        "2024-01-15",
    ]
    run_args += [
        "2024-01-15T17:30:00+05:30",
        "2024-01-14T00:00:00.000001Z",
        "2024-02-30 00:00:00",
    ]
    runs = [(run_id, _utc(2024, 1, 10, 1), arg) for run_id, arg in enumerate(run_args)]
    return {
        "event_lake": lake,
        "event_feed": feed,
        "event_topic": topic,
        "track_requests": requests,
        "enrich_runs": runs,
    }


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all five input tables. Tables missing from `rows_by_table` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(rows_by_table.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)

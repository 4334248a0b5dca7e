"""Test that range partitioning preserves results and splits skewed groups across tasks."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from footfall.functions.frames import drop_null_rows
from footfall.operators.stretches import RangePartitioner, rank_by_count
from footfall.operators.timeline import SESSION_GAP, get_user_steps
from tests.helpers import assert_rows_equal, at, event, make_df, collect_rows

pytestmark = pytest.mark.usefixtures("small_tasks")

SCHEMA = "name string, place int, amount long"


def skewed_rows(count: int = 6000) -> list[tuple]:
    """Generate rows with two hot keys (one null), and ties and nulls in the sort column."""
    rng = random.Random(0)
    group_keys = ["hot", None] * 20 + [f"cold-{i}" for i in range(20)]
    sort_keys = [None, *range(400)] + [200] * 100
    return [
        (
            rng.choice(group_keys),
            rng.choice(sort_keys),
            rng.choice([None, *range(-50, 50)]),
        )
        for _ in range(count)
    ]


def burst_and_duplicate_events() -> list[tuple]:
    """Generate events where a third share a user and timestamp, and a third are exact duplicates."""
    burst = [event(user=1, action=f"action-{i}") for i in range(2000)]
    uniform_events = [event(at(i), user=i % 50) for i in range(2000)]
    return burst + [event(at(7), user=2)] * 2000 + uniform_events


@pytest.mark.parametrize("aggregate", [F.sum, F.min, F.max])
def test_running_aggregates_match_native_window(spark, aggregate):
    df = make_df(spark, skewed_rows(), SCHEMA)
    partitioner = RangePartitioner(df, ["name"], ["place"])
    window_agg = aggregate("amount").over(Window.partitionBy("name").orderBy("place"))
    result = partitioner.running(partitioner.place(df), {"amount": aggregate}).drop(
        "stretch"
    )
    assert partitioner.has_cuts
    assert_rows_equal(result, collect_rows(df.withColumn("amount", window_agg)))


def test_only_skewed_groups_are_split(spark):
    df = make_df(spark, skewed_rows(), SCHEMA)
    partitioned_df = RangePartitioner(df, ["name"], ["place"]).place(df)
    assert_rows_equal(
        drop_null_rows(partitioned_df, "stretch").select("name").distinct(),
        [("hot",), (None,)],
    )


def test_bursts_and_duplicates_do_not_skew_window_partitions(spark):
    rows = burst_and_duplicate_events()
    partition_sizes = (
        get_user_steps(make_df(spark, rows), "event_action")
        .groupBy("user_id", "stretch")
        .count()
    )
    assert max(size for *_, size in collect_rows(partition_sizes)) < len(rows) / 8


def test_previous_step_carries_across_range_boundaries(spark):
    rows = sorted(
        (user, time, action)
        for time, user, _, action, *_ in burst_and_duplicate_events()
    )
    expected = Counter()
    for prev_row, row in pairwise([(None,) * 3, *rows]):
        same_session = prev_row[0] == row[0] and row[1] - prev_row[1] <= SESSION_GAP
        expected[*row, prev_row[2] if same_session else None] += 1

    actual = Counter()
    steps = get_user_steps(make_df(spark, burst_and_duplicate_events()), "event_action")
    for *row, prev_action, event_count in collect_rows(
        steps.select("user_id", "event_time", "event_action", "previous", "copies")
    ):
        actual[*row, prev_action] += 1
        actual[*row, row[2]] += event_count - 1
    assert actual == expected


def test_rank_by_count_assigns_consecutive_ranks_within_large_tie(spark):
    rows = [(i, 1 if i % 3 else i % 7) for i in range(3000)]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    expected, cumulative = [], 0
    for rank, row in enumerate(sorted_rows, start=1):
        cumulative += row[1]
        expected.append((*row, rank, cumulative))
    assert_rows_equal(
        rank_by_count(make_df(spark, rows, "id int, size long"), "size", "id"), expected
    )

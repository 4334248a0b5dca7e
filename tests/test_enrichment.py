"""Tests for per-user metrics, enrichment join strategies and snapshot publishing."""

import random
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from footfall.jobs.enrich import inspect, publish_snapshot
from footfall.operators.enrichment import BROADCAST_BYTES, enrich
from footfall.operators.metrics import rank_user_actions
from footfall.operators.periods import DEFAULT_SPAN, Period, filter_events_in_period
from footfall.operators.point_in_time import enrich_as_of_event
from footfall.operators.quality import compare_with_lake
from footfall.schemas import SNAPSHOT
from footfall.session import settings
from footfall.sources import files
from footfall.sources.lake import folder_name, read_events, read_lake, write_lake
from footfall.sources.snapshot import read_snapshot, write_snapshot
from tests.helpers import (
    NOON,
    assert_rows_equal,
    at,
    data_files,
    append_parquet_file,
    event,
    make_df,
    get_physical_plan,
    collect_rows,
)

# (time, user, action, expected cumulative count, expected trailing count, expected top action)
CASES = [
    (at(-7920), 1, "scroll", 4, 2, "scroll"),
    (at(-180, -1), 1, "scroll", 4, 2, "scroll"),
    (at(-180), 1, "view", 4, 2, "scroll"),
    (NOON, 1, None, 4, 2, "scroll"),
    (at(180, 999_999), 2, "scroll", 1, None, "click"),
    (at(180, 1_000_000), 2, "click", 1, None, "click"),
    (at(-60), 3, None, 3, 3, "view"),
    (at(-59), 3, None, 3, 3, "view"),
    (at(-58), 3, "view", 3, 3, "view"),
    (at(-60), 4, None, 1, 1, None),
    (None, 5, "scroll", None, None, "scroll"),
    (at(-60), None, "scroll", None, None, None),
    (at(-120), 6, "", 2, 2, ""),
    (at(-120), 6, "", 2, 2, ""),
]
EVENTS = [event(time, user, action=action) for time, user, action, *_ in CASES]
EXPECTED_CUMULATIVE = [
    (*row, case[3], case[5]) for row, case in zip(EVENTS, CASES, strict=True)
]
EXPECTED_TRAILING = [
    (*row, case[4], case[5]) for row, case in zip(EVENTS, CASES, strict=True)
]


@pytest.fixture
def lake(spark, tmp_path) -> str:
    write_lake(make_df(spark, EVENTS), str(tmp_path / "lake"))
    return str(tmp_path / "lake")


@pytest.mark.parametrize("broadcast_bytes", [0, BROADCAST_BYTES])
def test_cumulative_and_trailing_counts_at_period_boundaries(spark, broadcast_bytes):
    events_df = make_df(spark, EVENTS)
    assert_rows_equal(
        enrich(events_df, Period.cumulative(NOON), broadcast_bytes), EXPECTED_CUMULATIVE
    )
    assert_rows_equal(
        enrich(events_df, Period.trailing(NOON), broadcast_bytes), EXPECTED_TRAILING
    )


def test_small_metrics_join_without_shuffle(spark, lake):
    plan = get_physical_plan(enrich(read_events(spark, lake), Period.cumulative(NOON)))
    assert plan.count("Join") == 1 and "hashpartitioning" not in plan


def test_medium_metrics_use_shuffled_hash_join(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        enriched_df = enrich(
            make_df(spark, EVENTS), Period.cumulative(NOON), broadcast_bytes=200
        )
        assert_rows_equal(enriched_df, EXPECTED_CUMULATIVE)
    assert "ShuffledHashJoin" in get_physical_plan(enriched_df)


def test_large_metrics_join_spreads_skewed_key_across_partitions(spark):
    rows = [event(user=7)] * 3000 + [event(user=user) for user in range(100, 3100)]
    events_df = make_df(spark, rows).repartition(16)
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf | {"spark.sql.shuffle.partitions": "16"}):
        enriched_df = enrich(events_df, Period.cumulative(NOON), broadcast_bytes=0)
        result_rows = collect_rows(
            enriched_df.select("user_id", "u_count", F.spark_partition_id())
        )
    assert {count for user, count, _ in result_rows if user == 7} == {3000}
    assert (
        max(Counter(partition_id for *_, partition_id in result_rows).values())
        < len(rows) / 4
    )


def test_publish_overwrites_snapshot_with_requested_file_count(spark, lake, tmp_path):
    target = str(tmp_path / "snapshot")
    publish_snapshot(spark, lake, target, Period.trailing(NOON), file_count=3)
    assert len(data_files(target)) == 3
    publish_snapshot(
        spark, lake, target, Period.cumulative(NOON), file_count=1, cache=True
    )

    (data_file,) = data_files(target)
    first_column = pq.read_metadata(data_file).row_group(0).column(0)
    assert (first_column.compression, first_column.physical_type) == ("SNAPPY", "INT64")
    assert_rows_equal(collect_rows(pq.read_table(data_file)), EXPECTED_CUMULATIVE)


@pytest.mark.parametrize("target", ["lake", "lake/inside", ".", "lake/../lake"])
def test_rejects_target_overlapping_source(spark, lake, tmp_path, target):
    with pytest.raises(ValueError, match="overlap"):
        publish_snapshot(spark, lake, f"{tmp_path}/{target}")
    assert_rows_equal(read_events(spark, lake), EVENTS)


def test_rejects_target_containing_non_snapshot_data(spark, lake, tmp_path):
    with pytest.raises(ValueError, match="not a snapshot"):
        publish_snapshot(spark, lake, append_parquet_file(tmp_path / "other", EVENTS))


def test_corrupt_lake_raises_and_preserves_previous_snapshot(spark, lake, tmp_path):
    target = str(tmp_path / "snapshot")
    publish_snapshot(spark, lake, target, Period.cumulative(NOON))
    # A deliberately corrupt file.
    Path(lake, folder_name(NOON.date()), "broken.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="broken.parquet"):
        publish_snapshot(spark, lake, target)
    assert_rows_equal(read_snapshot(spark, target), EXPECTED_CUMULATIVE)


def test_failed_write_never_exposes_partial_snapshot(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "snapshot")
    original_df = make_df(spark, EXPECTED_CUMULATIVE, SNAPSHOT)
    failing_df = original_df.repartition(2).withColumn(
        "u_count", F.expr("raise_error(app_name)").cast("long")
    )
    with pytest.raises(Exception, match="shop"):
        write_snapshot(failing_df, target)
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, target)

    write_snapshot(original_df, target)
    with pytest.raises(Exception, match="shop"):
        write_snapshot(failing_df, target)
    assert_rows_equal(read_snapshot(spark, target), EXPECTED_CUMULATIVE)
    assert list(tmp_path.iterdir()) == [Path(target)]

    def fail_on_target_write(df, path, *args):
        original_write(failing_df if path == target else df, path, *args)

    original_write = files.write_parquet
    monkeypatch.setattr(files, "write_parquet", fail_on_target_write)
    with pytest.raises(Exception, match="shop"):
        write_snapshot(make_df(spark, EXPECTED_CUMULATIVE[:1], SNAPSHOT), target)
    assert_rows_equal(read_snapshot(spark, target), EXPECTED_CUMULATIVE[:1])


def test_inspect_reports_columns_and_previews_latest_rows(spark, tmp_path):
    inspection = inspect(
        spark, append_parquet_file(tmp_path, EVENTS), preview_rows=2, newest=True
    )
    assert collect_rows(inspection.columns)[-1] == (
        6,
        "event_value",
        "integer",
        True,
        len(EVENTS),
    )
    assert collect_rows(inspection.preview) == [EVENTS[5], EVENTS[4]]


@pytest.mark.parametrize(
    ("published", "is_current"),
    [
        ([event(app=None), event(), event()], True),
        ([event(), event(), event(app="tap", action=None)], False),
        ([event(), event(app=None), event(app=None)], False),
    ],
)
def test_audit_detects_content_mismatch_with_equal_row_counts(
    spark, published, is_current
):
    lake_df = make_df(spark, [event(), event(), event(app=None)])
    audit_df = compare_with_lake(make_df(spark, published), lake_df)
    assert collect_rows(audit_df) == [(NOON.date(), 3, 3, is_current)]


def test_period_filter_uses_partition_pruning_and_predicate_pushdown(spark, lake):
    write_lake(make_df(spark, [event(at(-721)), event(at(-720))]), lake)
    # A deliberately corrupt file in a partition that must be pruned.
    Path(lake, folder_name(date(2024, 1, 10)), "broken.parquet").write_text(
        "not Parquet"
    )
    recent_df = filter_events_in_period(
        read_lake(spark, lake), Period.trailing(at(-660))
    )
    assert_rows_equal(recent_df.drop("event_date"), [event(at(-721)), event(at(-720))])
    assert (
        "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time"
        in get_physical_plan(recent_df)
    )


def test_rank_user_actions_limits_to_top_n(spark):
    ranks_df = rank_user_actions(make_df(spark, EVENTS[:6]), top=1)
    assert_rows_equal(ranks_df, [(1, "scroll", 2, 1), (2, "click", 1, 1)])


@pytest.mark.usefixtures("small_tasks")
def test_point_in_time_metrics_as_burst_enters_and_leaves_window(spark):
    rng = random.Random(0)
    timestamps = [at(micros=i) for i in range(200)] + [at(180, i) for i in range(200)]
    timestamps += [at(90)] * 200 + [None] * 100
    rows = [
        event(time, action=rng.choice(["a", "b", "c", None])) for time in timestamps
    ]

    def compute_metrics_as_of(time: datetime | None) -> tuple:
        history = [row for row in rows if time and row[0] and row[0] <= time]
        action_counts = Counter(row[3] for row in history if row[3])
        top_action = min(
            action_counts,
            key=lambda action: (-action_counts[action], action),
            default=None,
        )
        return sum(time - row[0] <= DEFAULT_SPAN for row in history) or None, top_action

    assert_rows_equal(
        enrich_as_of_event(make_df(spark, rows)),
        [(*row, *compute_metrics_as_of(row[0])) for row in rows],
    )

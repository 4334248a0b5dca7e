"""Tests that maintenance jobs modify only affected data, are idempotent and recover from crashes."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from footfall.functions.times import DAY
from footfall.jobs.maintenance import (
    MAX_BROADCAST_EVENTS,
    compact,
    deduplicate,
    erase_users,
    merge_events,
)
from footfall.jobs.profiles import ProfileStore
from footfall.jobs.retention import Archive
from footfall.operators.messages import decode_messages
from footfall.schemas import DEDUPLICATED_LAKE, EVENT
from footfall.sources import files
from footfall.sources.files import ManagedFolder
from footfall.sources.lake import (
    append_once,
    collect_event_dates,
    folder_name,
    list_leftover_staging_dirs,
    read_events,
    read_lake,
    write_lake,
)
from footfall.sources.tables import stream_folder
from footfall.streaming.deduplicate import start_deduplication
from footfall.streaming.running import AVAILABLE_NOW, await_queries
from footfall.workspace import scratch_folder, scratch_scope
from tests.helpers import (
    NOON,
    assert_rows_equal,
    at,
    data_files,
    append_parquet_file,
    event,
    make_df,
    collect_rows,
    rows_scanned,
)

OLD, YESTERDAY = NOON - 40 * DAY, NOON - DAY
EVENTS = [event(at(minute), user=minute % 3) for minute in range(7)]
EVENTS += [
    event(YESTERDAY, 5),
    event(OLD, 1),
    event(OLD, 1),
    event(None, 1),
    (None,) * 6,
]


class SimulatedCrash(Exception):
    pass


@contextmanager
def stop_at_write(number: int, after: bool = False) -> Iterator[None]:
    """Simulate a crash just before or after the enclosed job's Nth Parquet write (1-based)."""
    original_write, calls = files.write_parquet, []

    def failing_write(*args, **kwargs) -> None:
        calls.append(args)
        if len(calls) != number or after:
            original_write(*args, **kwargs)
        if len(calls) == number:
            raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "write_parquet", failing_write)
        yield


@pytest.fixture
def lake(spark, tmp_path) -> str:
    """Write EVENTS to a lake of many small files and return its path."""
    path = tmp_path / "lake"
    path.mkdir()
    for row in EVENTS:
        append_parquet_file(path / folder_name(row[0] and row[0].date()), [row])
    return str(path)


def partition_files(lake: str, event_time: datetime) -> set[Path]:
    return data_files(Path(lake, folder_name(event_time.date())))


def test_compaction_minimizes_file_count_and_is_idempotent(spark, lake):
    unaffected_files = partition_files(lake, YESTERDAY)
    assert set(compact(spark, lake, rows_per_file=3)) == {
        "2024-01-15",
        "2023-12-06",
        None,
    }
    assert sorted(
        pq.read_metadata(file).num_rows for file in partition_files(lake, NOON)
    ) == [1, 3, 3]
    assert partition_files(lake, YESTERDAY) == unaffected_files
    assert_rows_equal(read_events(spark, lake), EVENTS)

    compacted_files = data_files(lake)
    assert compact(spark, lake, rows_per_file=3) == []
    assert data_files(lake) == compacted_files


@pytest.mark.parametrize(("write", "after"), [(2, True), (3, False), (3, True)])
def test_compaction_crash_causes_no_data_loss_or_duplicates(spark, lake, write, after):
    with stop_at_write(write, after):
        compact(spark, lake)
    assert_rows_equal(read_events(spark, lake), EVENTS)
    compact(spark, lake)
    assert_rows_equal(read_events(spark, lake), EVENTS)
    assert len(partition_files(lake, NOON)) == 1


def test_partially_overwritten_partition_is_read_from_staging(spark, lake):
    with stop_at_write(3):
        compact(spark, lake)
    partition_files(lake, NOON).pop().unlink()
    assert_rows_equal(read_events(spark, lake), EVENTS)
    write_lake(make_df(spark, [event(user=9)]), lake)
    assert_rows_equal(
        spark.read.parquet(lake).drop("event_date"), [*EVENTS, event(user=9)]
    )


@pytest.mark.parametrize("broadcast_events", [0, MAX_BROADCAST_EVENTS])
def test_merge_inserts_only_new_events(spark, lake, broadcast_events):
    initial_files = data_files(lake)
    new_events = [event(OLD, 2), event(None, 1, action=None)]
    batch_df = make_df(spark, new_events * 2 + EVENTS)
    merge_events(batch_df, lake, broadcast_events)
    merged_files = data_files(lake)
    assert initial_files < merged_files and len(merged_files - initial_files) == 2
    merge_events(batch_df, lake, broadcast_events)
    assert data_files(lake) == merged_files
    assert_rows_equal(read_events(spark, lake), EVENTS + new_events)


def test_erasure_removes_user_rows_from_all_files(spark, lake):
    unaffected_files = partition_files(lake, YESTERDAY)
    users_df = make_df(spark, [(1,), (1,), (None,)], "user_id int")
    assert set(erase_users(users_df, lake)) == {"2024-01-15", "2023-12-06", None}
    stored_rows = [
        row
        for file in data_files(lake)
        for row in collect_rows(pq.ParquetFile(file).read())
    ]
    assert_rows_equal(stored_rows, [row for row in EVENTS if row[1] != 1])
    assert partition_files(lake, YESTERDAY) == unaffected_files
    assert erase_users(users_df, lake) == []


def test_erasure_removes_user_rows_from_leftover_staging_dirs(spark, lake):
    with stop_at_write(3):
        compact(spark, lake)
    erase_users(make_df(spark, [(1,)], "user_id int"), lake)
    assert_rows_equal(read_events(spark, lake), [row for row in EVENTS if row[1] != 1])
    assert data_files(list_leftover_staging_dirs(spark, lake)[0])
    for file in data_files(lake):
        assert 1 not in pq.ParquetFile(file).read()["user_id"].to_pylist()


def test_erasure_fails_if_incomplete_staging_dir_may_contain_user(spark, lake):
    attempt_dir = Path(lake, "_rewrites/killed/rows/_temporary")
    attempt_dir.mkdir(parents=True)
    append_parquet_file(attempt_dir, [event()])
    with pytest.raises(RuntimeError, match="killed"):
        erase_users(make_df(spark, [(1,)], "user_id int"), lake)
    assert_rows_equal(read_events(spark, lake), [row for row in EVENTS if row[1] != 1])


def test_maintenance_handles_years_0_and_10000(spark, tmp_path):
    # Deliberately unrealistic timestamps.
    timestamps = ["0001-01-01T00:00:00+01:00", "9999-12-31T23:30:00-01:00"]
    lake = str(tmp_path / "lake")
    expected_dates = {"0000-12-31", "+10000-01-01"}
    for user in (1, 2, 2):
        values = [
            (f'{{"event_time": "{time}", "user_id": {user}}}'.encode(),)
            for time in timestamps
        ]
        merge_events(decode_messages(make_df(spark, values, "value binary")), lake)
    assert set(compact(spark, lake)) == expected_dates
    assert (
        set(erase_users(make_df(spark, [(1,)], "user_id int"), lake)) == expected_dates
    )
    archive = Archive(spark, str(tmp_path / "archive"), lake)
    assert archive.add_expired(NOON.date()) == ["0000-12-31"]
    assert collect_rows(archive.lifetime_totals()) == [(2, None, 1, 1)]

    paths = [str(tmp_path / name) for name in ("distinct", "checkpoint")]
    await_queries(
        start_deduplication(stream_folder(spark, lake, EVENT), *paths, AVAILABLE_NOW)
    )
    assert set(collect_event_dates(read_lake(spark, paths[0]))) == expected_dates


def test_rewrites_between_archive_runs_do_not_double_count(spark, lake, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"), lake)
    archive.add_expired(NOON.date())
    write_lake(make_df(spark, [event(OLD, 1), event(OLD, 9)]), lake)
    assert "2023-12-06" in compact(spark, lake)
    assert collect_rows(archive.lifetime_totals().filter("user_id = 1")) == [
        (1, "tap", 2, 4)
    ]
    assert erase_users(make_df(spark, [(9,)], "user_id int"), lake) == ["2023-12-06"]
    archive.add_expired(NOON.date())
    assert collect_rows(archive.lifetime_totals().filter("user_id = 1")) == [
        (1, "tap", 3, 3)
    ]


def test_partially_moved_batch_is_appended_exactly_once(spark, lake, monkeypatch):
    original_move = files.move

    def failing_move(spark, source: str, target: str) -> None:
        if folder_name("2024-01-15") in target:
            raise SimulatedCrash
        original_move(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "move", failing_move)
        append_once(make_df(spark, EVENTS), lake, "monday")
    assert_rows_equal(read_events(spark, lake), EVENTS * 2)
    append_once(make_df(spark, EVENTS), lake, "monday")
    assert_rows_equal(spark.read.parquet(lake).drop("event_date"), EVENTS * 2)


def test_small_batch_scan_does_not_grow_with_history(spark, tmp_path):
    def count_scanned_rows(num_users: int) -> int:
        user_ids = F.explode(F.sequence(F.lit(1), F.lit(num_users)))
        history_df = make_df(spark, [event()]).withColumn("user_id", user_ids)
        profiles = ProfileStore(spark, str(tmp_path / str(num_users)))
        profiles.apply("history", history_df)
        batch_users_df = make_df(spark, [(7,), (15_000,)], "user_id int")
        return rows_scanned(profiles.recompute(batch_users_df, are_few=True))

    assert 0 < count_scanned_rows(300_000) <= 1.2 * count_scanned_rows(30_000)


def test_rewrites_preserve_extra_columns(spark, lake, tmp_path):
    deduplicated_lake = str(tmp_path / "distinct")
    deduplicate(spark, lake, deduplicated_lake)
    expected = [
        row
        for row in collect_rows(read_lake(spark, deduplicated_lake, DEDUPLICATED_LAKE))
        if row[1] != 2
    ]
    assert erase_users(make_df(spark, [(2,)], "user_id int"), deduplicated_lake)
    assert compact(spark, deduplicated_lake, rows_per_file=1)
    assert_rows_equal(read_lake(spark, deduplicated_lake, DEDUPLICATED_LAKE), expected)


def test_expired_events_are_archived_exactly_once(spark, lake, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"), lake)

    def get_user_totals() -> list[tuple]:
        return collect_rows(archive.lifetime_totals().filter("user_id = 1"))

    with stop_at_write(2):
        archive.add_expired(NOON.date())
    for _ in range(2):
        assert archive.add_expired(NOON.date()) == ["2023-12-06"]
        assert get_user_totals() == [(1, "tap", 2, 3)]

    write_lake(make_df(spark, [event(OLD, 1)]), lake)
    archive.add_expired(NOON.date())
    for file in partition_files(lake, OLD):
        file.unlink()
    assert get_user_totals() == [(1, "tap", 3, 3)]


def test_profile_batch_is_applied_once_across_retries_and_crashes(spark, tmp_path):
    first_df = make_df(spark, [event()])
    second_df = make_df(spark, [event(OLD, action="view")] * 2)
    assert ProfileStore(spark, str(tmp_path)).apply("first", first_df)
    with stop_at_write(2, after=True):
        ProfileStore(spark, str(tmp_path)).apply("second", second_df)

    profiles = ProfileStore(spark, str(tmp_path))
    assert collect_rows(profiles.read()) == [(1, 1, "tap", NOON, NOON)]
    assert profiles.apply("second", second_df) and not profiles.apply(
        "second", second_df
    )
    assert collect_rows(profiles.read()) == [(1, 3, "view", OLD, NOON)]


def test_managed_folder_rejects_existing_dir_and_path_traversal(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))
    with pytest.raises(ValueError, match="outside"):
        ManagedFolder(spark, str(tmp_path / "own")).remove("..")


def test_scratch_folder_uses_checkpoint_dir_and_is_removed_on_scope_exit(spark):
    outer = Path(scratch_folder(spark, "outer").root)
    with scratch_scope():
        inner = Path(scratch_folder(spark, "inner").root)
        assert (
            inner.parent == Path(spark.conf.get("spark.checkpoint.dir"))
            and inner.exists()
        )
    assert outer.exists() and not inner.exists()

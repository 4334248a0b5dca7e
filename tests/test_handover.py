"""Tests that committed landing rows reach the main lake exactly once, even if either lake changes."""

import json
import shutil
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from footfall.jobs.maintenance import compact, erase_users
from footfall.plans.maintenance import hand_over_landing_lake
from footfall.schemas import MESSAGE
from footfall.sources.lake import read_events, read_lake_all_columns, write_lake
from footfall.sources.topics import FolderTopic
from footfall.streaming.handover import handed_over_files, start_handover
from footfall.streaming.ingest import start_ingest
from footfall.streaming.running import AVAILABLE_NOW, await_queries
from tests.awkward_data import write_tables
from tests.helpers import (
    NOON,
    assert_rows_equal,
    at,
    data_files,
    append_parquet_file,
    event,
    remove_last_commit,
    make_df,
    stage_totals,
)


class HandoverHarness:
    """Manage a landing lake and a main lake, seeding the latter with one event for user 0."""

    def __init__(self, spark: SparkSession, base_dir: Path):
        self.spark, self.folder = spark, base_dir
        self.landing = str(base_dir / "landing")
        self.main = str(base_dir / "main")
        write_lake(make_df(spark, [event(user=0)]), self.main)

    def ingest(self, *users: int, keep_positions: bool = False) -> None:
        payloads = [
            json.dumps({"event_time": NOON.isoformat(), "user_id": user})
            for user in users
        ]
        messages = [
            (0, offset, NOON, payload.encode())
            for offset, payload in enumerate(payloads)
        ]
        topic = FolderTopic(
            append_parquet_file(self.folder / "topic", messages, MESSAGE)
        )
        args = (
            self.spark,
            topic,
            self.landing,
            str(self.folder / "progress"),
            AVAILABLE_NOW,
        )
        await_queries(start_ingest(*args, keep_positions=keep_positions))

    def hand_over(self) -> list[int]:
        """Run the handover and return the sorted user IDs of all rows in the main lake."""
        await_queries(start_handover(self.spark, self.landing, self.main))
        return sorted(
            row.user_id for row in read_events(self.spark, self.main).collect()
        )

    def clearable(self) -> set[Path]:
        file_rows = handed_over_files(self.spark, self.landing, self.main).collect()
        return {Path(row.path.removeprefix("file:")) for row in file_rows}


@pytest.fixture
def lakes(spark, tmp_path) -> HandoverHarness:
    return HandoverHarness(spark, tmp_path)


def test_ingestion_resumes_after_handed_over_files_are_deleted(lakes):
    lakes.ingest(1, 1)
    assert lakes.clearable() == set()
    assert lakes.hand_over() == [0, 1, 1]
    first_batch_files = data_files(lakes.landing)
    lakes.ingest(2)
    assert lakes.clearable() == first_batch_files
    for file in first_batch_files:
        file.unlink()
    lakes.ingest(1)
    assert lakes.hand_over() == [0, 1, 1, 1, 2]
    assert lakes.clearable() == data_files(lakes.landing)


def test_handover_skips_uncommitted_files(lakes):
    lakes.ingest()
    partition_dir = Path(lakes.landing, "event_date=2024-01-15")
    partition_dir.mkdir()
    # A deliberately truncated file.
    (partition_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert lakes.hand_over() == [0]
    shutil.copy(*data_files(lakes.main), partition_dir / "part-1.parquet")
    lakes.ingest(1)
    assert lakes.hand_over() == [0, 1]
    assert len(lakes.clearable()) == 1


def test_handover_replay_does_not_restore_erased_rows(spark, lakes):
    lakes.ingest(1, 2)
    lakes.hand_over()
    remove_last_commit(Path(lakes.main))
    assert lakes.clearable() == set()
    erase_users(make_df(spark, [(2,)], "user_id int"), lakes.main)
    assert lakes.hand_over() == lakes.hand_over() == [0, 1]


def test_compaction_preserves_offsets_across_mixed_schemas(spark, lakes):
    lakes.ingest(1, 1, keep_positions=True)
    lakes.hand_over()
    assert compact(spark, lakes.main)
    offsets_df = read_lake_all_columns(spark, lakes.main).select(
        "user_id", "msg_offset"
    )
    assert_rows_equal(offsets_df, [(0, None), (1, 0), (1, 1)])


def test_handover_shuffles_history_only_once(spark, tmp_path):
    history = [event(at(micros=i)) for i in range(2000)]
    late_payload = json.dumps({"event_time": NOON.isoformat(), "user_id": 1}).encode()
    data_dir = write_tables(
        tmp_path, {"event_lake": history, "event_topic": [(0, 0, NOON, late_payload)]}
    )

    def run_handover() -> None:
        assert hand_over_landing_lake(spark, data_dir).count() == len(history) + 1

    assert sum(stage_totals(spark, run_handover, "shuffleWriteRecords")) < 1.5 * len(
        history
    )


def test_compaction_writes_at_most_one_file_per_task(spark, tmp_path):
    rows = [event(at(minutes=30 * i)) for i in range(120)] + [event(None)] * 25
    write_lake(make_df(spark, rows), str(tmp_path))
    compact(spark, str(tmp_path), rows_per_file=10)
    task_ids = [file.name.split("-")[1] for file in data_files(tmp_path)]
    assert len(task_ids) == len(set(task_ids)) == 3 + 5 + 5 + 3
    assert_rows_equal(read_events(spark, str(tmp_path)), rows)

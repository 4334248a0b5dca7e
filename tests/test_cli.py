"""End-to-end tests for the CLI."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from footfall.actions import ACCOUNT_DELETION
from footfall.cli import build_parser, main
from footfall.cli.options import TOKEN_ENV_VAR, topic_from_args
from footfall.functions.times import DAY
from footfall.operators.messages import decode_messages
from footfall.plans import discover_queries
from footfall.schemas import FEED, MESSAGE
from footfall.sources.snapshot import read_snapshot
from footfall.sources.topics import FolderTopic, KafkaTopic
from tests.helpers import (
    NOON,
    assert_rows_equal,
    at,
    data_files,
    append_parquet_file,
    event,
    remove_last_commit,
    collect_rows,
)


@pytest.fixture
def footfall(spark, tmp_path, monkeypatch, capsys):
    """Return a CLI runner that expands @ to the temp directory and returns captured stdout."""
    # Dummy token.
    monkeypatch.setenv(TOKEN_ENV_VAR, "test-token")

    def run(command: str) -> str:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark)
        return capsys.readouterr().out

    return run


def test_pipeline_processes_synthetic_requests_end_to_end(spark, footfall, tmp_path):
    footfall("generate --target @requests --requests 10000 --start 2024-01-15T11:00:00")
    footfall("collect --source @requests --topic-dir @topic --quarantine @refused")
    footfall("ingest --topic-dir @topic --target @lake --checkpoint @state --once")
    footfall(
        "enrich --source @lake --target @snapshot --files 1"
        " --count trailing --span 1 --processing-time 1705320000"
    )
    output = footfall("inspect --snapshot @snapshot")
    assert output.count("product_") == 50 and output.count("|10000 ") == 8

    snapshot_df = read_snapshot(spark, str(tmp_path / "snapshot"))
    counts = dict(collect_rows(snapshot_df.select("user_id", "u_count")))
    assert len(counts) == 6 and sum(counts.values()) == 10_000

    footfall("flow --source @requests --target @flow")
    assert_rows_equal(
        read_snapshot(spark, str(tmp_path / "flow/snapshot")), collect_rows(snapshot_df)
    )

    footfall(
        "collect-stream --source @requests --topic-dir @live --quarantine @live-refused"
        " --checkpoint @collecting --once"
    )
    footfall(
        "operate --topic-dir @live --lake @landing --snapshot @out --checkpoint @run --once"
    )
    assert_rows_equal(
        read_snapshot(spark, str(tmp_path / "out")), collect_rows(snapshot_df)
    )


def test_audit_reports_stale_date_after_merging_repaired_message(footfall, tmp_path):
    # Deliberately malformed messages.
    payloads = [
        b'{"user_id": "7", "app_name": "shop", "event_category": "garden"}',
        b"{}",
    ]
    messages = [
        (0, offset, NOON - DAY, payload) for offset, payload in enumerate(payloads)
    ]
    append_parquet_file(tmp_path / "topic", messages, MESSAGE)
    append_parquet_file(tmp_path / "delivery", [event()])
    footfall("merge --source @delivery --lake @lake")
    footfall("enrich --source @lake --target @snapshot")

    footfall("dead-letters --topic-dir @topic --target @letters")
    footfall("repair --source @letters --output @repaired")
    footfall("merge --source @repaired --lake @lake")
    footfall("audit --snapshot @snapshot --lake @lake --output @stale")
    assert collect_rows(pq.read_table(tmp_path / "stale")) == [
        ((NOON - DAY).date(), 1, 0, False)
    ]


def test_lake_maintenance_commands(spark, footfall, tmp_path):
    retained_rows = [event(), event(at(1)), event(NOON - 40 * DAY)]
    for i, row in enumerate([*retained_rows, event(user=2, action=ACCOUNT_DELETION)]):
        append_parquet_file(tmp_path / f"delivery-{i}", [row, retained_rows[0]])
        footfall(f"merge --source @delivery-{i} --lake @lake")
    footfall("erase --lake @lake")
    footfall("compact --lake @lake")
    footfall("deduplicate --source @lake --target @distinct")
    footfall("republish --source @distinct --topic-dir @topic")
    footfall("dead-letters --topic-dir @topic --target @letters")

    assert_rows_equal(
        decode_messages(FolderTopic(str(tmp_path / "topic")).read(spark)), retained_rows
    )
    assert len(data_files(tmp_path / "lake")) == 2
    assert pq.read_table(tmp_path / "letters").num_rows == 0
    assert (
        footfall("recent --lake @lake --processing-time 1705320000").count("garden")
        == 1
    )
    expired = footfall("expire --lake @lake --archive @archive --today 2024-01-16")
    assert expired.split() == [f"{tmp_path}/lake/event_date=2023-12-06"]


def test_handover_and_compaction_preserve_ingested_duplicates(
    spark, footfall, tmp_path
):
    payload = (
        b'{"event_time": "2024-01-15 12:00:00", "user_id": 1, "event_action": "tap"}'
    )
    for _ in range(2):
        append_parquet_file(
            tmp_path / "topic",
            [(0, 0, NOON, payload)] * 2 + [(0, 1, NOON, None)],
            MESSAGE,
        )
        footfall(
            "ingest --topic-dir @topic --target @landing --checkpoint @ingested --once"
        )
        footfall("hand-over --source @landing --lake @lake")
        footfall("compact --lake @lake")
        remove_last_commit(tmp_path / "lake")
    footfall("enrich --source @lake --target @snapshot")
    assert len(data_files(tmp_path / "lake")) == 2
    counts_df = read_snapshot(spark, str(tmp_path / "snapshot")).select(
        "user_id", "u_count"
    )
    assert_rows_equal(counts_df, [(1, 4)] * 4 + [(None, None)] * 2)


def test_operate_with_main_lake_keeps_history_after_landing_cleanup(
    spark, footfall, tmp_path
):
    payload = b'{"event_time": "2024-01-15 12:00:00", "user_id": 1}'
    for run in range(2):
        append_parquet_file(tmp_path / "topic", [(0, run, NOON, payload)], MESSAGE)
        footfall(
            "operate --topic-dir @topic --lake @landing --main-lake @lake --snapshot @snapshot"
            " --checkpoint @progress --once"
        )
        footfall(f"handed-over --source @landing --lake @lake --output @listed-{run}")
        [(path,)] = collect_rows(pq.read_table(tmp_path / f"listed-{run}"))
        Path(path.removeprefix("file:")).unlink()
    assert_rows_equal(
        read_snapshot(spark, str(tmp_path / "snapshot")).select("u_count"), [(2,)] * 2
    )


def test_incremental_commands_update_tables_from_feed(footfall, tmp_path):
    append_parquet_file(tmp_path / "feed", [(NOON, *event(action="swipe"))], FEED)
    footfall("stream profiles --source @feed --target @live --checkpoint @a --once")
    footfall("upsert-profiles --source @feed --target @daily --delivery monday")
    footfall(
        "stream-enrich --source @feed --lake @feed --target @enriched --checkpoint @b --once"
    )
    footfall(
        "stream-windows --source @feed --target @apps --untimely @late --checkpoint @c --once"
    )
    assert "swipe" in footfall("export profiles --source @live")
    assert "swipe" in footfall("export upserted-profiles --source @daily")
    assert pq.read_table(tmp_path / "enriched")["u_mp_ea"].to_pylist() == ["swipe"]


def test_named_query_writes_result_and_report(footfall, awkward_dir, tmp_path):
    footfall(
        f"query backfill_trailing_counts --data-dir {awkward_dir} --output @out --reports @side"
    )
    rejected_timestamps = pq.read_table(tmp_path / "side/refused-runs")[
        "processing_tmstmp"
    ].to_pylist()
    assert sorted(rejected_timestamps) == [
        "",
        "170532000000",
        "2024-01-15",
        "2024-02-30 00:00:00",
    ]
    assert pq.read_table(tmp_path / "out").num_rows


def test_named_query_accepts_parameters_and_date_partitioned_lake(footfall, tmp_path):
    append_parquet_file(
        tmp_path / "delivery", [event(NOON + DAY), event(at(-90) + DAY), event()]
    )
    footfall("merge --source @delivery --lake @data/event_lake.parquet")
    footfall(
        "query lake_recent_events --data-dir @data --output @out"
        " --set processing_time=2024-01-16T12:00 --set span=1"
    )
    assert [row[:6] for row in collect_rows(pq.read_table(tmp_path / "out"))] == [
        event(NOON + DAY)
    ]
    with pytest.raises(ValueError, match="takes"):
        footfall("query lake_recent_events --data-dir @data --set spam=1")


def test_catalog_lists_every_named_query():
    catalog = (Path(__file__).parents[1] / "QUERIES.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", catalog, re.MULTILINE)) == set(
        discover_queries()
    )


def test_rejects_invalid_processing_time(footfall):
    with pytest.raises(SystemExit, match="2"):
        footfall("enrich --source @lake --target @snapshot --processing-time yesterday")


def test_kafka_ingest_defaults_to_earliest_offsets_and_one_minute_trigger():
    # Dummy broker address; no connection is made.
    command = "ingest --brokers broker.invalid:9092 --kafka-option a=b=c --target x --checkpoint y"
    args = build_parser().parse_args(command.split())
    assert topic_from_args(args) == KafkaTopic(
        "broker.invalid:9092", "events", {"a": "b=c"}
    )
    assert (args.trigger, args.start) == ("1 minute", "earliest")

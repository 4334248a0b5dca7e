"""Tests for incremental upsert and aggregate tables."""

import pytest
from pyspark.sql import functions as F

from footfall.sources import files
from footfall.sources.incremental import AggregateTable, UpsertTable
from tests.helpers import assert_rows_equal, make_df, collect_rows

SCHEMA = "name string, amount long"


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table, expected = (
        UpsertTable(spark, str(tmp_path), SCHEMA, ["name"], fold_after=2),
        {},
    )
    for batch_id, (name, removed) in enumerate(
        [(None, 0), ("a", 0), ("b", 0), ("a", 1), ("b", 0)]
    ):
        change_df = make_df(
            spark, [(name, batch_id, bool(removed))], f"{SCHEMA}, removed boolean"
        )
        table.write(change_df, batch_id)
        expected = {key: value for key, value in expected.items() if key != name}
        expected |= {} if removed else {name: batch_id}
        assert_rows_equal(table.read(), expected.items())
    assert len(list(tmp_path.iterdir())) == 3


def test_partial_compaction_skips_older_history_and_retains_tombstones(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["name"], fold_after=2)
    for batch_id in range(6):
        table.write(make_df(spark, [(f"name-{batch_id}", batch_id)], SCHEMA), batch_id)
    table.write(
        make_df(spark, [("name-0", None, True)], f"{SCHEMA}, removed boolean"), 6
    )
    assert spark.read.parquet(str(max(tmp_path.iterdir()))).count() == 2
    assert_rows_equal(
        table.read(), [(f"name-{batch_id}", batch_id) for batch_id in range(1, 6)]
    )


def test_batch_replay_is_idempotent(spark, tmp_path):
    table = AggregateTable(
        spark, str(tmp_path), SCHEMA, ["name"], {"amount": F.sum}, fold_after=2
    )
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.write(make_df(spark, [("a", 1)], SCHEMA), batch_id)
    assert collect_rows(table.read()) == [("a", 4)]
    assert collect_rows(table.read(before=3)) == [("a", 3)]


def test_read_skips_uncommitted_batch(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["name"])
    for batch_id in range(2):
        table.write(make_df(spark, [("a", batch_id)], SCHEMA), batch_id)
    max(tmp_path.glob(f"*/{files.SUCCESS_MARKER}")).unlink()
    assert collect_rows(table.read()) == [("a", 0)]


def test_rejects_write_from_new_checkpoint(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["name"])
    empty_df = make_df(spark, [], SCHEMA)
    table.write(empty_df, 1)
    with pytest.raises(ValueError, match="another checkpoint"):
        table.write(empty_df, 0)

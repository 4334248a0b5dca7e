"""Tests that snapshot exports round-trip through both Spark and non-Spark readers."""

import csv
import gzip
import json
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from footfall.cli import main
from footfall.jobs import export
from footfall.jobs.export import FORMATS, read_export, write_export
from footfall.plans.enrichment import export_snapshot
from footfall.schemas import SNAPSHOT
from footfall.sources.snapshot import read_snapshot, write_snapshot
from tests.helpers import assert_rows_equal, at, make_df, read_lake_rows

# Synthetic strings: every short combination of CSV/JSON special characters, plus null markers.
TEXTS = [
    "".join(chars)
    for length in range(4)
    for chars in product('a,"\\\n\r \0', repeat=length)
]
TEXTS += ["null", "NULL", "\\N", "#", "﻿a", "\t", "\xe9", "é", "😀 ", '"x' * 20_000]
ROWS = [(at(micros=1), -(2**31), text, None, text, 0, 2**40, text) for text in TEXTS]
ROWS += [ROWS[0], (None,) * 8, (None,) * 8]


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("published") / "snapshot")
    write_snapshot(make_df(spark, ROWS, SNAPSHOT), path, file_count=1)
    return path


def get_single_file(directory: Path) -> Path:
    (file,) = directory.glob("part-*")
    return file


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_round_trips_strings_and_overwrites_previous_export(
    spark, snapshot, tmp_path, file_format
):
    for compression in ("none", "gzip"):
        row_count = write_export(
            spark, snapshot, file_format, str(tmp_path), compression, 200
        )
        assert row_count == len(ROWS) and len(list(tmp_path.glob("part-*"))) == 3
        assert_rows_equal(read_export(spark, str(tmp_path), file_format), ROWS)


def test_stdlib_readers_return_same_values(spark, snapshot, tmp_path):
    for fmt in FORMATS:
        command = f"export-snapshot --snapshot {snapshot} --format {fmt} --target {tmp_path / fmt}"
        main(command.split(), spark)
    expected = [(row[0] and "2024-01-15T12:00:00.000001Z", *row[1:]) for row in ROWS]

    json_records = [
        json.loads(line)
        for line in get_single_file(tmp_path / "json").read_bytes().splitlines()
    ]
    assert all(list(record) == SNAPSHOT.names for record in json_records)
    assert_rows_equal([tuple(record.values()) for record in json_records], expected)

    with get_single_file(tmp_path / "csv").open(encoding="utf-8", newline="") as file:
        header, *csv_records = csv.reader(file)
    assert header == SNAPSHOT.names
    expected_csv = [
        tuple("" if value is None else str(value) for value in row) for row in expected
    ]
    assert_rows_equal(map(tuple, csv_records), expected_csv)


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_round_trips_extreme_timestamps(spark, tmp_path, file_format):
    # Timestamps in the years 0, 1582, 1969 and 10000.
    micros = [-62135600400000000, -12219724800000001, -1, 253402302600000000]
    timestamp_col = F.explode(
        F.array(*(F.timestamp_micros(F.lit(value)) for value in micros))
    )
    snapshot = str(tmp_path / "snapshot")
    target = str(tmp_path / "export")
    write_snapshot(
        make_df(spark, ROWS[:1], SNAPSHOT).withColumn("event_time", timestamp_col),
        snapshot,
    )
    write_export(spark, snapshot, file_format, target)
    assert_rows_equal(
        read_export(spark, target, file_format).select(F.unix_micros("event_time")),
        zip(micros),
    )


def test_export_does_not_overwrite_other_data(spark, snapshot, tmp_path):
    table_path = str(tmp_path / "table")
    write_snapshot(read_snapshot(spark, snapshot), table_path)
    for destination, expected_error in (
        (table_path, "not an export"),
        (snapshot, "overlap"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            write_export(spark, snapshot, "csv", destination)
        assert read_snapshot(spark, destination).count() == len(ROWS)


def test_export_raises_on_row_count_mismatch(spark, snapshot, tmp_path, monkeypatch):
    monkeypatch.setattr(
        export, "read_export", lambda *args: read_export(*args).limit(5)
    )
    with pytest.raises(RuntimeError, match="has 5 rows"):
        write_export(spark, snapshot, "json", str(tmp_path))


def test_export_snapshot_compression_ratio_exceeds_five(spark, sample_dir):
    exported_df = export_snapshot(spark, sample_dir)
    compressed = [
        Path(file.removeprefix("file:")).read_bytes()
        for file in exported_df.inputFiles()
    ]
    assert 5 * sum(map(len, compressed)) < sum(
        len(gzip.decompress(content)) for content in compressed
    )
    assert exported_df.count() == len(FORMATS) * len(read_lake_rows(sample_dir))

"""Tests for writing, reading and assembling WARC records, with synthetic requests and corruption."""

import gzip
import zlib
from base64 import b32encode
from hashlib import sha1

from footfall.llm.warc_captures import (
    assemble_captures,
    build_capture_records,
    resolve_revisits,
    unmatched_records,
)
from footfall.llm.warc_files import read_records, write_records
from footfall.session import settings
from footfall.workspace import store
from tests.helpers import assert_rows_equal, make_df, collect_rows

CAPTURE_SCHEMA = """sequence long, target_uri string, date string, request_head string,
    response_head string, payload binary, metadata map<string, string>, original string"""


def capture(
    sequence: int | None, payload: bytes | None, uri: str | None = "http://a.test/"
) -> tuple:
    http_heads = ("GET / HTTP/1.1\r\nHost: a.test", "HTTP/1.1 200 OK")
    return (
        sequence,
        uri,
        "2024-01-15T12:00:00Z",
        *http_heads,
        payload,
        {"number": str(sequence)},
        "clash",
    )


def make_warc_record(
    record_type: str, record_id: str, *concurrent_ids: str, block: bytes = b""
) -> bytes:
    link_headers = "".join(
        f"warc-concurrent-to:\r\n <{other_id}>\r\n" for other_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{link_headers}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def round_trip(spark, tmp_path, rows, **options):
    warc_dir = str(tmp_path / "warc")
    write_records(
        build_capture_records(
            make_df(spark, rows, CAPTURE_SCHEMA).repartition(2), **options
        ),
        warc_dir,
    )
    return store(read_records(spark, warc_dir))


def test_payloads_round_trip_with_request_and_metadata(spark, tmp_path):
    payloads = [
        b"",
        bytes(range(256)),
        b"\r\n\r\nWARC/1.",
        make_warc_record("response", "inner") * 2,
    ]
    payloads += ["é😀".encode() * 2_900_000]
    records_df = round_trip(
        spark, tmp_path, [capture(*row) for row in enumerate(payloads)]
    )
    assert unmatched_records(records_df).isEmpty()
    captures = assemble_captures(records_df).collect()
    assert len(captures) == len(payloads)
    for row in captures:
        [request], [metadata] = row.requests, row.metadata
        payload = payloads[int(dict(metadata.fields)["number"])]
        digest = b32encode(sha1(payload).digest()).decode()
        assert request.http_head == "GET / HTTP/1.1\r\nHost: a.test"
        assert row.response.is_intact and row.response.payload == payload
        assert row.response.payload_digest == f"sha1:{digest}"
        assert row.response.payload_sha1 == digest

    gzip_members = []
    for file in (tmp_path / "warc").glob("part-*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            gzip_members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert [member[:10] for member in gzip_members if member] == [
        b"WARC/1.1\r\n"
    ] * 3 * len(payloads)


def test_duplicate_payloads_become_revisits_of_latest_capture(spark, tmp_path):
    rows = [capture(sequence, b"same") for sequence in [None, *range(200)]]
    rows += [
        capture(300, None, None),
        capture(301, b"", "http://a.test/\r\nWARC-Type: forged"),
    ]
    rows += [capture(400, b"twice")] * 2 + [(None,) * 8]
    records_df = round_trip(spark, tmp_path, rows, min_revisit_bytes=1)
    resolved_df = resolve_revisits(assemble_captures(records_df)).selectExpr(
        "flatten(metadata.fields).value",
        "response.record_type",
        "response.payload",
        "flatten(original.metadata.fields).value",
        "original.payload_bytes",
    )
    responses = [(["199"], b"same"), (["300"], b""), (["301"], b""), ([], b"")]
    responses += [(["400"], b"twice")] * 2
    expected = [
        ([str(sequence)], "revisit", b"", ["199"], 4)
        for sequence in [None, *range(199)]
    ]
    expected += [
        (metadata, "response", payload, None, None) for metadata, payload in responses
    ]
    assert_rows_equal(resolved_df, expected)


def test_links_resolve_in_both_directions_and_across_files(spark, tmp_path):
    first = [
        make_warc_record("warcinfo", "i"),
        make_warc_record("request", "q1"),
        make_warc_record("response", "r2"),
    ]
    first += [
        make_warc_record("metadata", "m", "r1", "r2", block=b"via: a\r\nvia: b:c\r\n")
    ] * 2
    second = [
        make_warc_record("response", "r1", "q1", "gone"),
        make_warc_record("request", "q2", "r2"),
    ]
    second += [
        make_warc_record("resource", "r3"),
        make_warc_record("request", "q4", "gone"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(first))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(second)))
    records_df = store(read_records(spark, str(tmp_path)))
    name_collision_df = records_df.selectExpr(
        "*", "1 AS capture_id", "2 AS requests", "3 AS matched"
    )
    captures_df = assemble_captures(name_collision_df).selectExpr(
        "capture_id", "requests.record_id", "flatten(metadata.fields).value"
    )
    via = ["a", "b:c"]
    assert_rows_equal(
        captures_df,
        [("<r1>", ["<q1>"], via), ("<r2>", ["<q2>"], via), ("<r3>", [], [])],
    )
    assert_rows_equal(
        unmatched_records(name_collision_df).select("record_id"), [("<i>",), ("<q4>",)]
    )


def test_reader_flags_corrupt_records_and_continues(spark, tmp_path):
    invalid_length = make_warc_record("response", "a", block=b"abc").replace(
        b"Length: 3", b"Length: ?"
    )
    truncated = make_warc_record("response", "c", block=b"x" * 100)[:-50]
    (tmp_path / "a.warc").write_bytes(
        invalid_length + make_warc_record("response", "b") + truncated
    )
    records_df = read_records(spark, str(tmp_path), payload_types=set())
    expected = [("<a>", False, None), ("<b>", True, None), ("<c>", False, None)]
    assert_rows_equal(records_df.select("record_id", "is_intact", "payload"), expected)


def test_uncompressed_file_is_not_split_inside_payload(spark, tmp_path):
    nested = make_warc_record("response", "inner") * 500
    for name in "ab":
        (tmp_path / f"{name}.warc").write_bytes(
            make_warc_record("resource", name, block=nested) * 3
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        records_df = read_records(spark, str(tmp_path)).select(
            "record_id", "payload", "is_intact"
        )
        assert_rows_equal(
            records_df, [("<a>", nested, True), ("<b>", nested, True)] * 3
        )


def test_records_linked_only_to_warcinfo_are_unmatched(spark, tmp_path):
    metadata_records = [
        make_warc_record("metadata", f"m{i}", "crawl") for i in range(2000)
    ]
    other_records = [
        make_warc_record("warcinfo", "crawl"),
        make_warc_record("response", "r", "m7"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(b"".join(metadata_records + other_records))
    )
    records_df = store(read_records(spark, str(tmp_path)))
    assert collect_rows(assemble_captures(records_df).select("metadata.record_id")) == [
        (["<m7>"],)
    ]
    assert unmatched_records(records_df).count() == 2000


def test_empty_table_produces_empty_archive(spark, tmp_path):
    assert (
        collect_rows(
            resolve_revisits(assemble_captures(round_trip(spark, tmp_path, [])))
        )
        == []
    )

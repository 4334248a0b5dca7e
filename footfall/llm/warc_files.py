"""Read and write WARC files (ISO 28500) as DataFrames of records.

I/O goes through Spark's text source and sink, which preserve raw bytes. As a result, any file
system that Spark supports can be used, failed tasks leave no partial output, and every file is
streamed record by record.
"""

import re
import zlib
from base64 import b32encode
from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import sha1
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm.batches import BATCH_BYTES, Columns, apply_text_kernel
from footfall.session import settings
from footfall.sources import files
from footfall.workspace import ship_package, store

# Maps column names to WARC header fields. `concurrent_to` is an array, as its field may repeat.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_CONCURRENT_TO = "WARC-Concurrent-To"

RECORD = ", ".join(f"{column} string" for column in HEADER_FIELDS) + (
    ", concurrent_to array<string>, http_head string, payload binary, payload_bytes long"
    ", payload_sha1 string, is_intact boolean, file string"
)

_RECORD_MARKER = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")
_GZIP = 31
_EMPTY_MEMBER = zlib.compress(b"", wbits=_GZIP)

# Payloads may contain record markers, so files must be read from the start and can't be split.
_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


def _compress_record(
    warc_header: bytes, http_head: bytes, payload: bytes, level: int
) -> bytes:
    """Compress a record as its own gzip member, omitting the final zero byte.

    The text sink restores that byte as the row separator. A gzip member ends with the most
    significant byte of its uncompressed length; if that isn't zero, an empty member is appended.
    """
    length_field = b"Content-Length: %d" % (len(http_head) + len(payload))
    record = b"".join(
        [warc_header, length_field, _BLANK_LINE, http_head, payload, _BLANK_LINE]
    )
    member = zlib.compress(record, level, _GZIP)
    return (member + _EMPTY_MEMBER if member[-1] else member)[:-1]


def write_records(
    records: DataFrame, output_dir: str, compression_level: int = 1
) -> None:
    """Write one `.warc.gz` file per task to a new directory.

    Each record has the `HEADER_FIELDS`, `concurrent_to`, and a content block made of `http_head`
    (without its trailing blank line) and `payload`. Null fields are omitted, and line breaks in
    field values are percent-encoded to prevent header injection.
    """

    def format_field(name: str, value: Column) -> Column:
        escaped = F.replace(
            F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        )
        return F.concat(F.lit(f"{name}: "), escaped, F.lit("\r\n"))

    def compress_batch(
        payloads: pa.Array, warc_headers: pa.Array, http_heads: pa.Array
    ) -> Columns:
        rows = zip(
            warc_headers.to_pylist(),
            http_heads.to_pylist(),
            payloads.to_pylist(),
            strict=True,
        )
        return {"member": [_compress_record(*row, compression_level) for row in rows]}

    fields = [
        format_field(name, F.col(column)) for column, name in HEADER_FIELDS.items()
    ]
    links = F.transform(
        "concurrent_to", lambda record_id: format_field(_CONCURRENT_TO, record_id)
    )
    warc_header = F.concat_ws("", F.lit("WARC/1.1\r\n"), *fields, links)
    parts = [
        F.col("payload"),
        warc_header,
        F.concat("http_head", F.lit(_BLANK_LINE.decode())),
    ]
    inputs = [F.coalesce(part.cast("binary"), F.lit(b"")) for part in parts]
    members = apply_text_kernel(records, compress_batch, inputs, "member binary")[
        "member"
    ]
    records.select(members.cast("string")).write.text(
        output_dir, compression="none", lineSep="\0"
    )
    spark = records.sparkSession
    for name in files.list_names(spark, output_dir):
        if name.endswith(".txt"):
            archive_name = name.removesuffix(".txt") + ".warc.gz"
            files.move(
                spark,
                files.join(output_dir, name),
                files.join(output_dir, archive_name),
            )


def _parse_header(raw_header: bytes) -> dict[str, list[str]]:
    """Parse a WARC header into lists of values keyed by lowercase field name."""
    values = defaultdict(list)
    for line in _FOLDED_LINE_PATTERN.sub(
        " ", raw_header.decode(errors="replace")
    ).split("\r\n")[1:]:
        name, _, value = line.partition(":")
        values[name.lower()].append(value.strip(" \t"))
    return values


def _build_record(header: dict[str, list[str]], block: bytes) -> dict:
    record = {
        column: header.get(name.lower(), [None])[0]
        for column, name in HEADER_FIELDS.items()
    }
    if (record["content_type"] or "").lower().startswith("application/http"):
        http_head, _, block = block.partition(_BLANK_LINE)
        record["http_head"] = http_head.decode(errors="replace")
    return record | {
        "concurrent_to": header.get(_CONCURRENT_TO.lower(), []),
        "payload": block,
        "payload_bytes": len(block),
        "payload_sha1": b32encode(sha1(block).digest()).decode(),
    }


def _parse_records(chunks: Iterable[bytes]) -> Iterator[dict]:
    """Parse a file's records from byte chunks split on the record marker.

    A content block may also contain the marker, so parts are rejoined up to the Content-Length.
    """
    parts = (part for chunk in chunks for part in chunk.split(_RECORD_MARKER))
    for part in parts:
        if not part.strip():
            continue
        raw_header, _, rest = part.partition(_BLANK_LINE)
        header = _parse_header(raw_header)
        block = bytearray(rest)
        declared_length = header.get("content-length", [""])[0]
        if not re.fullmatch(r"[0-9]{1,18}", declared_length):
            yield _build_record(header, rest) | {"is_intact": False}
            continue
        length = int(declared_length)
        while len(block) < length and (next_part := next(parts, None)) is not None:
            block += _RECORD_MARKER + next_part
        is_intact = len(block) >= length and not block[length:].strip()
        yield _build_record(header, bytes(block[:length])) | {"is_intact": is_intact}


def read_records(
    spark: SparkSession, input_dir: str, payload_types: set[str] | None = None
) -> DataFrame:
    """Read the `.warc.gz` and `.warc` files under a directory, with one `RECORD` row per record.

    `payload_bytes` and `payload_sha1` (base32) are computed from the payload, while
    `payload_digest` comes from the header. If `payload_types` is set, only records of those types
    keep their payload. Records that are truncated or have no valid length are returned with
    `is_intact` false, but a corrupt gzip stream raises an error. Uncompressed files are read
    eagerly into a scratch table.
    """
    ship_package(spark)
    schema = to_arrow_schema(StructType.fromDDL(RECORD))

    def read_chunks(pattern: str) -> DataFrame:
        reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
        lines = reader.text(input_dir, lineSep=_RECORD_MARKER.decode())
        return lines.select("_metadata.file_path", F.col("value").cast("binary"))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        buffer, buffer_bytes = [], 0
        for path, chunks in groupby(rows, key=itemgetter(0)):
            for record in _parse_records(chunk for _, chunk in chunks):
                if (
                    payload_types is not None
                    and record["record_type"] not in payload_types
                ):
                    record["payload"] = None
                buffer.append(record | {"file": path})
                if (
                    buffer_bytes := buffer_bytes + record["payload_bytes"] + len(path)
                ) >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    records = read_chunks("*.warc.gz").mapInArrow(parse_batches, RECORD)
    uncompressed = read_chunks("*.warc")
    if not uncompressed.inputFiles():
        return records
    with settings(spark, _ONE_TASK_PER_FILE):
        return records.union(store(uncompressed.mapInArrow(parse_batches, RECORD)))

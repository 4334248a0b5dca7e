"""Web captures as WARC transactions: a response with its associated request and metadata."""

from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import temp_column_name
from footfall.workspace import store, store_for_join

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RESPONSE_TYPES = ("response", "revisit", "resource")
_CONCURRENT_TYPES = ("request", "metadata")


def _hex_to_base32(hex_digest: Column) -> Column:
    """Convert a 40-digit hex SHA-1 digest to RFC 4648 base32, 40 bits at a time."""
    groups = [
        F.conv(F.substring(hex_digest, start, 10), 16, 32) for start in range(1, 41, 10)
    ]
    base32hex = F.concat(*(F.lpad(group, 8, "0") for group in groups))
    return F.translate(
        base32hex, digits + ascii_uppercase[:22], ascii_uppercase + "234567"
    )


def _record_id(capture_hash: Column, role: str) -> Column:
    """Build a name-based UUID, so that record ids are stable across task retries."""
    digest = F.md5(F.concat(capture_hash, F.lit(role)))
    pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _find_original_captures(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the `original` (highest-sequence) capture for each duplicated payload."""
    candidates = captures.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "payload_key"
    )
    latest = F.max(F.struct("sequence", "capture")).alias("original")
    groups = candidates.agg(latest, F.count("*").alias("copies"))
    return store_for_join(groups.filter(F.col("copies") > 1).drop("copies"))


def build_capture_records(captures: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Convert each row of `captures` into WARC records for `write_records`.

    A capture has a `sequence` number, a `target_uri`, an ISO 8601 `date`, the HTTP `request_head`
    and `response_head`, a `payload` (null is treated as empty) and a `metadata` map. If the request
    head or metadata is null, the corresponding record is omitted.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the capture with the
    highest sequence number (nulls sort lowest) and any ties become response records, and the rest
    become revisit records that refer to it. Exact duplicate rows produce duplicate records.

    Payloads are shuffled only if the table of duplicate digests is too large to broadcast.
    """
    capture_cols = [
        "sequence",
        "target_uri",
        "date",
        "request_head",
        "response_head",
        "metadata",
    ]
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    keyed = captures.select(*capture_cols, payload.alias("payload"))
    keyed = keyed.withColumn("payload_key", F.unhex(F.sha2("payload", 256)))
    hashed = keyed.withColumn(
        "capture", F.md5(F.to_json(F.struct(*capture_cols, "payload_key")))
    )
    joined = hashed.join(
        _find_original_captures(hashed, min_revisit_bytes), "payload_key", "left"
    )

    capture_hash = F.col("capture")
    original = F.col("original")
    is_revisit = original.isNotNull() & ~original["sequence"].eqNullSafe(
        F.col("sequence")
    )
    joined = joined.withColumns(
        {"sha1": F.sha1("payload"), "id": _record_id(capture_hash, "response")}
    )
    metadata_lines = F.transform(
        F.map_entries("metadata"),
        lambda entry: F.concat(
            F.regexp_replace(
                F.concat(entry["key"], F.lit(": "), entry["value"]), "[\r\n]", " "
            ),
            F.lit("\r\n"),
        ),
    )
    response_fields = {
        "record_type": F.when(is_revisit, "revisit").otherwise("response"),
        "record_id": F.col("id"),
        "concurrent_to": F.array().cast("array<string>"),
        "content_type": F.when(
            F.isnotnull("response_head"), "application/http; msgtype=response"
        ),
        "http_head": F.col("response_head"),
        "payload": F.when(is_revisit, None).otherwise(F.col("payload")),
        "payload_digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        "refers_to": F.when(is_revisit, _record_id(original["capture"], "response")),
        "profile": F.when(is_revisit, REVISIT_PROFILE),
    }

    def build_record(fields: dict[str, Column]) -> Column:
        return F.struct(
            *(fields.get(name, F.lit(None)).alias(name) for name in response_fields)
        )

    def build_concurrent_record(
        record_type: str, content_type: str, **block: Column
    ) -> Column:
        header = {
            "record_type": F.lit(record_type),
            "content_type": F.lit(content_type),
        }
        links = {
            "record_id": _record_id(capture_hash, record_type),
            "concurrent_to": F.array("id"),
        }
        return F.when(
            F.isnotnull(*block.values()), build_record(header | links | block)
        )

    records = F.array(
        build_concurrent_record(
            "request",
            "application/http; msgtype=request",
            http_head=F.col("request_head"),
        ),
        build_record(response_fields),
        build_concurrent_record(
            "metadata",
            "application/warc-fields",
            payload=F.array_join(metadata_lines, "").cast("binary"),
        ),
    )
    return joined.select("target_uri", "date", F.inline(records)).filter(
        F.isnotnull("record_type")
    )


def _parse_metadata_fields(payload: Column) -> Column:
    """Parse the `name: value` lines of a metadata record, preserving order. Names may repeat."""
    lines = F.regexp_extract_all(
        F.make_valid_utf8(payload.cast("string")), F.lit(r"[^\r\n]+"), 0
    )
    pairs = F.transform(lines, lambda line: F.split(line, ":", 2))
    return F.transform(
        F.filter(pairs, lambda pair: F.size(pair) == 2),
        lambda pair: F.struct(
            F.trim(pair[0]).alias("name"), F.trim(pair[1]).alias("value")
        ),
    )


def _get_concurrent_links(records: DataFrame) -> DataFrame:
    """Return candidate (`capture_id`, `record_id`) pairs from WARC-Concurrent-To, in either direction."""
    is_response = F.col("record_type").isin(*_RESPONSE_TYPES)
    source_id = F.col("own")
    target_id = F.col("other")
    links = records.select(
        "record_type",
        F.col("record_id").alias("own"),
        F.explode("concurrent_to").alias("other"),
    )
    return links.select(
        F.when(is_response, source_id).otherwise(target_id).alias("capture_id"),
        F.when(is_response, target_id).otherwise(source_id).alias("record_id"),
    ).distinct()


def _filter_to_known_captures(links: DataFrame, records: DataFrame) -> DataFrame:
    """Keep the rows of `links` whose `capture_id` matches a response in `records`."""
    responses = records.filter(F.col("record_type").isin(*_RESPONSE_TYPES))
    return links.join(
        responses.select("record_id").toDF("capture_id"), "capture_id", "semi"
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Build one nested row for each response, revisit or resource record from `read_records`.

    Each row has `capture_id` (that record's id), `target_uri`, `date`, the record as `response`,
    and the arrays `requests` and `metadata`, ordered by record id. The arrays hold the concurrent
    records: those linked to the response by WARC-Concurrent-To, in either direction and from any
    file. Duplicate responses produce duplicate rows, while concurrent records are deduplicated. A
    response with no id or no concurrent records gets empty arrays. Use `unmatched_records` for the
    records that belong to no capture.

    `records` is scanned several times, so materialize it first. Only the concurrent records of
    known captures are aggregated. Responses and records that reference anything else are excluded,
    however many share the same key.
    """
    record_type = F.col("record_type")
    concurrent = records.select(
        "record_id", record_type, "date", "http_head", "payload"
    )
    concurrent = concurrent.filter(record_type.isin(*_CONCURRENT_TYPES)).join(
        _get_concurrent_links(records), "record_id"
    )
    concurrent = _filter_to_known_captures(concurrent, records)
    nested_cols = {
        "requests": ("request", F.struct("record_id", "date", "http_head", "payload")),
        "metadata": (
            "metadata",
            F.struct(
                "record_id", _parse_metadata_fields(F.col("payload")).alias("fields")
            ),
        ),
    }
    aggregated = concurrent.groupBy("capture_id").agg(
        *(
            F.sort_array(
                F.collect_set(F.when(record_type == expected_type, value))
            ).alias(name)
            for name, (expected_type, value) in nested_cols.items()
        )
    )
    top_level_cols = ["record_id", "target_uri", "date"]
    response = F.struct(*records.drop(*top_level_cols, "concurrent_to").columns).alias(
        "response"
    )
    responses = records.filter(record_type.isin(*_RESPONSE_TYPES)).select(
        *top_level_cols, response
    )
    captures = responses.withColumnRenamed("record_id", "capture_id").join(
        store(aggregated), "capture_id", "left"
    )
    return captures.withColumns(
        {name: F.coalesce(name, F.array()) for name in nested_cols}
    )


def unmatched_records(records: DataFrame) -> DataFrame:
    """Return records that belong to no capture, such as `warcinfo` or an unanswered request."""
    is_response = F.coalesce(F.col("record_type").isin(*_RESPONSE_TYPES), F.lit(False))
    join_key = temp_column_name()
    matched_ids = (
        _filter_to_known_captures(_get_concurrent_links(records), records)
        .select("record_id")
        .toDF(join_key)
    )
    is_matched = (F.col("record_id") == F.col(join_key)) & F.col("record_type").isin(
        *_CONCURRENT_TYPES
    )
    return records.filter(~is_response).join(matched_ids, is_matched, "anti")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add `original` to assembled captures, with the location, size and SHA-1 of a revisit's payload.

    It is null for non-revisits, and for revisits whose original isn't in `captures`.
    """
    captures = store(captures)
    referenced_ids = (
        captures.select(F.col("response.refers_to").alias("capture_id"))
        .dropna()
        .distinct()
    )
    payload_cols = ("response.file", "response.payload_bytes", "response.payload_sha1")
    original_struct = F.struct(
        "capture_id", "target_uri", "date", "metadata", *payload_cols
    )
    originals = (
        captures.join(referenced_ids, "capture_id")
        .groupBy("capture_id")
        .agg(F.min(original_struct))
    )
    join_key = temp_column_name()
    originals = store(originals.toDF(join_key, "original"))
    join_condition = F.col("response.refers_to") == F.col(join_key)
    return (
        captures.drop("original").join(originals, join_condition, "left").drop(join_key)
    )

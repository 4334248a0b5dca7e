"""Tests for JSON validation, decoding and encoding. Payloads are synthetic, many deliberately invalid."""

import json
import random
import re
from collections import Counter
from datetime import UTC, datetime

import pytest

from footfall.functions.times import resolve_time
from footfall.operators.delivery import profile_payload_fields
from footfall.operators.messages import decode_messages, encode_events
from footfall.operators.requests import get_accepted_events, check_requests
from footfall.schemas import EVENT_COLUMNS, REQUEST
from tests.helpers import NOON, assert_rows_equal, at, event, make_df, collect_rows

# Dummy token for tests.
TOKEN = "test-token"

VALID_FIELDS = '"user_id": 1, "app_name": "shop", "event_category": "garden"'
VALUES = [
    "null",
    "0",
    "-0",
    "7",
    "-2147483648",
    "2147483648",
    "1.5",
    "true",
    '"7"',
    '"-07"',
    '""',
]
VALUES += ['"null"', '"a b"', '"é😀"', r'"é\n"', r'"\"q\\"', '"}"', '"�"', "[1]"]
VALUES += ['{"user_id":"2"}', '"2024-01-15 12:00:00"', '"2024-01-15T17:30:00.5+05:30"']
NUMBERS = [
    "1.10",
    "12345678.9",
    "0.0001",
    "3.14159265358979323846",
    "1e999",
    "-0",
    "-2.50E+3",
]
VALUES += NUMBERS
REJECTION_CASES = {
    f"{{{VALID_FIELDS}, 5: 5}}": "malformed",
    f'{{{VALID_FIELDS}, "more": 1.}}': "malformed",
    f'{{{VALID_FIELDS}, "more": [1.5 2]}}': "malformed",
    f"{{{VALID_FIELDS}}}": None,
    f' {{\n\t{VALID_FIELDS} , "more": {{"a": [1]}} }}\r\n': None,
    f'{{{VALID_FIELDS}, "user_id": "7", "app_name": 5, "event_action": false, "event_time": -1}}': None,
    f'{{"user_id": null, {VALID_FIELDS}}}': None,
    f'{{{VALID_FIELDS}, "user\\u005fid": null}}': "missing:user_id",
    '{"User_ID": 1, "app_name": "shop", "event_category": "garden"}': "missing:user_id",
    '{"user_id": 1, "event_value": "x"}': "missing:app_name",
    f'{{{VALID_FIELDS}, "user_id": 1.0}}': "invalid:user_id",
    f'{{{VALID_FIELDS}, "user_id": 1e2}}': "invalid:user_id",
    f'{{{VALID_FIELDS}, "user_id": " 1"}}': "invalid:user_id",
    f'{{{VALID_FIELDS}, "user_id": "1\\n"}}': "invalid:user_id",
    f'{{{VALID_FIELDS}, "event_value": 3000000000}}': "invalid:event_value",
    f'{{{VALID_FIELDS}, "event_action": []}}': "invalid:event_action",
    '{"event_time": "2024-02-30 00:00:00"}': "invalid:event_time",
    f'{{{VALID_FIELDS}, "event_time": "2024-01-15"}}': "invalid:event_time",
    f'{{{VALID_FIELDS}, "event_time": "1705320000"}}': "invalid:event_time",
    f"{{{VALID_FIELDS}}} trailing": "malformed",
    f'{{{VALID_FIELDS}}},{{"end":""}}]': "malformed",
    f"{{{VALID_FIELDS},}}": "malformed",
    f'{{{VALID_FIELDS}, "event_value": NaN}}': "malformed",
    f'{{{VALID_FIELDS}, "event_value": 01}}': "malformed",
    f'{{{VALID_FIELDS}, "event_action": "a\tb"}}': "malformed",
    f"[{{{VALID_FIELDS}}}]": "malformed",
    "{'user_id': 1}": "malformed",
    "": "malformed",
    None: "malformed",
}


class RawJsonNumber(str):
    """A JSON number preserved as its original text."""


def random_payloads(count: int) -> list[str]:
    """Generate JSON objects with duplicate and unknown keys, mutating one character in about a third."""
    rng, payloads = random.Random(0), []
    for _ in range(count):
        keys = rng.choices([*EVENT_COLUMNS, "more", "end"], k=rng.randint(0, 6))
        colon, comma = rng.choice([(":", ","), (": ", ", "), (" : ", ",\n")])
        payload = (
            "{"
            + comma.join(f'"{key}"{colon}{rng.choice(VALUES)}' for key in keys)
            + "}"
        )
        if rng.random() < 0.33:
            index = rng.randrange(len(payload) + 1)
            payload = (
                payload[:index]
                + rng.choice('"{}],:\\\x1f ')
                + payload[index + rng.randint(0, 1) :]
            )
        payloads.append(payload)
    return payloads


def parse_json_object(payload: str) -> dict:
    try:
        parsed = json.loads(payload, parse_int=RawJsonNumber, parse_float=RawJsonNumber)
    except ValueError:
        return {}
    return parsed if isinstance(parsed, dict) else {}


def reference_decode(payload: str) -> tuple:
    fields = parse_json_object(payload)

    def decode_field(name: str) -> object:
        value = fields.get(name)
        is_integer = isinstance(value, RawJsonNumber) and re.fullmatch(
            "-?[0-9]+", value
        )
        if name == "event_time":
            if is_integer:
                return datetime.fromtimestamp(int(value), UTC)
            try:
                return (
                    resolve_time(value) if type(value) is str and ":" in value else None
                )
            except ValueError:
                return None
        if name in ("user_id", "event_value"):
            return int(value) if is_integer and -(2**31) <= int(value) < 2**31 else None
        if value is None or isinstance(value, str):
            return value and str(value)
        return json.dumps(
            json.loads(payload)[name], ensure_ascii=False, separators=(",", ":")
        )

    return tuple(map(decode_field, EVENT_COLUMNS))


def make_requests_df(spark, bodies, token=TOKEN):
    rows = [(request_id, NOON, token, body) for request_id, body in enumerate(bodies)]
    return make_df(spark, rows, REQUEST)


def test_validation_reports_rejection_reasons(spark):
    checked_df = check_requests(make_requests_df(spark, REJECTION_CASES), TOKEN)
    assert dict(collect_rows(checked_df.select("body", "reason"))) == REJECTION_CASES


@pytest.mark.parametrize("token", [None, "", TOKEN.upper()])
def test_token_is_validated_after_body(spark, token):
    checked_df = check_requests(
        make_requests_df(spark, [f"{{{VALID_FIELDS}}}", "{}"], token), TOKEN
    )
    assert_rows_equal(
        checked_df.select("request_id", "reason"),
        [(0, "bad_token"), (1, "missing:user_id")],
    )


def test_accepted_event_has_typed_fields_and_server_timestamp(spark):
    body = f'{{{VALID_FIELDS}, "event_time": 5, "event_value": "-07", "event_action": true, "more": 1}}'
    events_df = get_accepted_events(
        check_requests(make_requests_df(spark, [body]), TOKEN)
    )
    assert collect_rows(events_df) == [event(action="true", value=-7)]


def test_decoding_matches_strict_parser(spark):
    payloads = random_payloads(6000)
    messages_df = make_df(
        spark,
        [(payload, payload.encode()) for payload in payloads],
        "text string, value binary",
    )
    expected = [(payload, *reference_decode(payload)) for payload in payloads]
    assert_rows_equal(decode_messages(messages_df, keep=["text"]), expected)


def test_numbers_in_string_fields_preserve_original_format(spark):
    bodies = [f'{{{VALID_FIELDS}, "event_action": {number}}}' for number in NUMBERS]
    accepted_df = get_accepted_events(
        check_requests(make_requests_df(spark, bodies), TOKEN)
    )
    assert_rows_equal(accepted_df, [event(action=number) for number in NUMBERS])

    bodies += [
        '{"event_action": {"1.10": [1.10, -0, "#1", 1e999 ]}}',
        '{"event_action": "#1,\\n"}',
    ]
    decoded_df = decode_messages(
        make_df(spark, [(body.encode(),) for body in bodies], "value binary")
    )
    expected_actions = [*NUMBERS, '{"1.10":[1.10,-0,"#1",1e999]}', "#1,\n"]
    assert_rows_equal(decoded_df.select("event_action"), zip(expected_actions))
    profile_df = profile_payload_fields(make_requests_df(spark, ['{"a": 1e999}']))
    assert collect_rows(profile_df.select("json_type")) == [("number",)]


def test_invalid_utf8_decodes_to_null_row(spark):
    messages_df = make_df(
        spark, [(b'{"user_id": 1, "app_name": "\xff"}',), (None,)], "value binary"
    )
    assert collect_rows(decode_messages(messages_df)) == [(None,) * 6] * 2


def test_field_profile_matches_strict_parser(spark):
    type_names = {
        RawJsonNumber: "number",
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    payloads = random_payloads(3000)
    expected_counts = Counter(
        (key, type_names.get(type(value), "null"))
        for payload in payloads
        for key, value in parse_json_object(payload).items()
    )
    profile_df = profile_payload_fields(make_requests_df(spark, payloads)).select(
        "field_name", "json_type", "requests"
    )
    assert_rows_equal(
        profile_df, [(*field, count) for field, count in expected_counts.items()]
    )


def test_encode_decode_round_trip_is_lossless(spark):
    labels = [
        "",
        "null",
        None,
        '"a"\\\n\x00\x1f',
        "é é 😀� ",
        "x" * 20_000,
        '\\"' * 9_000,
    ]
    timestamps = [at(micros=1), None, datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)]
    rows = [
        event(time, -(2**31), label, label, label)
        for time in timestamps
        for label in labels
    ]
    assert_rows_equal(decode_messages(encode_events(make_df(spark, rows))), rows)


def test_encoded_message_has_all_six_keys_in_order(spark):
    assert collect_rows(encode_events(make_df(spark, [event(action=None)])))[0][0] == (
        b'{"event_time":"2024-01-15 12:00:00.000000","user_id":1,"app_name":"shop",'
        b'"event_action":null,"event_category":"garden","event_value":null}'
    )

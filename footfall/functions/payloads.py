"""Strict JSON object parsing without Python UDFs.

`from_json` alone is too lenient for validation: it ignores text after the first object, a string
column can't distinguish `7` from `"7"`, and `1.10` becomes `1.1`. Members are therefore first
extracted as *raw values*: a string keeps its opening quote, any other value is its JSON text with
numbers preserved verbatim, and a JSON null or missing key is null.

Nearly all payloads are *plain*: flat objects of integers, nulls and strings without escapes. These
take a single-regex fast path. Only the rest incur the preprocessing that makes `from_json` strict.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.frames import with_column_no_pushdown
from footfall.functions.times import from_epoch_seconds, matches_fully, parse_iso_time

_QUOTE = '"'
_NUMBER_TAG = "#"
_END_KEY = "end"
_SEPARATOR = "\x1f"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

_INTEGER = "-?[0-9]+"
_STRING_REST = r'((?:[^"\\]++|\\.)*+"?)'
_NUMBER_VALUE = (
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,\]}])"
)
_TEXT_BEFORE_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
# Enumerate the characters, because Java matches a class containing a range several times slower.
_PLAIN_ASCII = "".join(
    rf"\x{code:02x}" for code in range(32, 128) if chr(code) not in '"\\'
)
# The regex engine sees invalid UTF-8 bytes as U+FFFD.
_PLAIN_TEXT = rf"(?:[{_PLAIN_ASCII}]+|[^\x00-\x7f\x{{fffd}}])*+"
_PLAIN_RAW = rf'"{_PLAIN_TEXT}(?=")|(?:null|0|-?[1-9][0-9]*+)(?!")'


def _parse_with_sentinel(text: Column, object_schema: str) -> Column:
    """Parse `text` as the first element of an array whose second element is a sentinel.

    Every string, including keys, is prefixed with a quote. The sentinel's key has no prefix, so a
    payload cannot spoof it. Numbers become tagged strings so the parser preserves them verbatim.
    The corrupt-record field `fault` is set when the parser recovers from an error.
    """
    quoted = F.regexp_replace(F.try_validate_utf8(text), f'"{_STRING_REST}', r'"\\"$1')
    tagged = F.regexp_replace(
        quoted, _TEXT_BEFORE_NUMBER + _NUMBER_VALUE, f'$1"{_NUMBER_TAG}$2"'
    )
    envelope = F.concat(F.lit('{"items":['), tagged, F.lit(f',{{"{_END_KEY}":""}}]}}'))
    return F.from_json(
        envelope, f"items array<{object_schema}>, fault string", _STRICT_JSON_OPTIONS
    )


def _unwrap_if_complete(envelope_col: str) -> Column:
    items = F.col(envelope_col)["items"]
    corrupt_record = F.col(envelope_col)["fault"]
    is_complete = (
        corrupt_record.isNull()
        & (F.size(items) == 2)
        & F.get(items, 1)[_END_KEY].isNotNull()
    )
    return F.when(is_complete, F.get(items, 0))


def _strip_number_tag(value: Column) -> Column:
    return F.ltrim(value, F.lit(_NUMBER_TAG))


def _extract_plain_values(text: Column, keys: Sequence[str]) -> Column:
    """Return an array of each key's last value, followed by "}" if `text` is a plain payload."""
    keys_pattern = "|".join(f'{re.escape(key)}": ?({_PLAIN_RAW})' for key in keys)
    member_pattern = f'"(?:{keys_pattern}|{_PLAIN_TEXT}": ?(?:{_PLAIN_RAW}))"?+'
    payload_pattern = rf'\{{(?:{member_pattern}(?:, ?(?=")|(?=\}})))*+(\}})\z'
    replacement = _SEPARATOR.join(f"${index + 1}" for index in range(len(keys) + 1))
    return F.split(
        F.regexp_replace(text, rf"\A(?:{payload_pattern}|(?s:.*))", replacement),
        _SEPARATOR,
    )


def with_payload(df: DataFrame, text: Column, keys: Sequence[str]) -> DataFrame:
    """Add `payload`, a struct of raw values for `keys`, or null unless `text` is one JSON object.

    Keys are case-sensitive. For duplicate keys, the last value is used.
    """
    is_plain = F.get("plain", len(keys)) == "}"
    field_names = [_QUOTE + key for key in keys] + [_END_KEY]
    object_schema = f"struct<{', '.join(f'`{name}`: string' for name in field_names)}>"
    parsed_df = df.withColumn("plain", _extract_plain_values(text, keys))
    parsed_df = parsed_df.withColumn(
        "framed", _parse_with_sentinel(F.when(~is_plain, text), object_schema)
    )

    def get_plain_value(index: int) -> Column:
        value = F.get("plain", index)
        return F.when(~value.isin("", "null"), value)

    parsed = _unwrap_if_complete("framed")
    plain_struct = F.struct(
        *(get_plain_value(index).alias(key) for index, key in enumerate(keys))
    )
    parsed_struct = F.struct(
        *(_strip_number_tag(parsed[_QUOTE + key]).alias(key) for key in keys)
    )
    payload = F.when(is_plain, plain_struct).when(parsed.isNotNull(), parsed_struct)
    return parsed_df.withColumn("payload", payload).drop("plain", "framed")


def raw_value(key: str) -> Column:
    return F.col("payload")[key]


def raw_member(raw: Column, key: str) -> Column:
    """Return the last raw value of `key` in `raw`, or null if `raw` is not an object."""
    field_name = _QUOTE + key
    members = F.from_json(
        F.when(raw.startswith("{"), raw), StructType().add(field_name, "string")
    )
    return _strip_number_tag(members[field_name])


def outline(text: Column) -> Column:
    """Normalize JSON text by emptying plain string values and truncating integers to one digit.

    This preserves validity, keys and types while greatly reducing cardinality. Everything from
    the first non-plain member onward is left unchanged.
    """
    key_pattern = rf'([{{,] ?"{_PLAIN_TEXT}": ?)'
    value_pattern = rf'(?:("){_PLAIN_TEXT}"|(-?[1-9])[0-9]*+|(0|null))'
    return F.regexp_replace(
        F.try_validate_utf8(text), rf"\G{key_pattern}{value_pattern}", "$1$2$2$3$4"
    )


def explode_members(df: DataFrame, text: Column) -> DataFrame:
    """Explode each JSON object to one row per distinct top-level `key` and its last `raw` value."""
    envelope = _parse_with_sentinel(text, "map<string, string>")
    parsed_df = with_column_no_pushdown(df, "framed", envelope).withColumn(
        "members", _unwrap_if_complete("framed")
    )
    keys = F.map_keys("members")
    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    members_df = parsed_df.withColumn(
        "from_end", F.when(has_duplicates, F.reverse(keys))
    ).select(
        *df.columns, "from_end", F.posexplode("members").alias("place", "key", "raw")
    )
    last_position = F.size("from_end") - F.array_position("from_end", F.col("key"))
    deduplicated_df = members_df.filter(
        F.col("from_end").isNull() | (F.col("place") == last_position)
    )
    key = _unquote(F.col("key"))
    raw = _strip_number_tag(F.col("raw"))
    return deduplicated_df.select(*df.columns, key.alias("key"), raw.alias("raw"))


def _unquote(raw: Column) -> Column:
    return F.when(raw.startswith(_QUOTE), F.substr(raw, F.lit(2)))


def json_type(raw: Column) -> Column:
    return (
        F.when(raw.isNull(), "null")
        .when(raw.startswith(_QUOTE), "string")
        .when(raw.startswith("{"), "object")
        .when(raw.startswith("["), "array")
        .when(raw.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def is_integer(raw: Column) -> Column:
    """Check whether the value is an unquoted integer of any size."""
    return matches_fully(raw, _INTEGER)


def as_text(raw: Column) -> Column:
    """Return strings unchanged and other values as compact JSON text."""
    tagged_pattern = rf'(")\\"{_STRING_REST}|"{_NUMBER_TAG}([^"]*+)"'
    return F.coalesce(_unquote(raw), F.regexp_replace(raw, tagged_pattern, "$1$2$3"))


def as_scalar_text(raw: Column) -> Column:
    """Return strings unchanged, numbers and booleans as JSON text, and null for nested values."""
    return F.coalesce(
        _unquote(raw), F.when(~raw.startswith("{") & ~raw.startswith("["), raw)
    )


def as_label(raw: Column) -> Column:
    """Return strings unchanged, numbers as their original text, and null for other values."""
    return F.coalesce(_unquote(raw), F.when(json_type(raw) == "number", raw))


def as_boolean(raw: Column) -> Column:
    """Parse an unquoted true or false, returning null for any other value."""
    return F.when(raw.isin("true", "false"), raw == "true")


def as_strings(raw: Column) -> Column:
    """Parse a possibly empty array of strings, returning null for any other value."""
    elements = F.from_json(F.when(raw.startswith("["), raw), "array<string>")
    strings = F.transform(elements, _unquote)
    return F.when(F.forall(strings, F.isnotnull), strings)


def as_int(raw: Column) -> Column:
    """Parse an unquoted signed 32-bit integer with no fractional part; otherwise return null."""
    # Failed casts are much slower than successful ones, so exclude common invalid inputs first.
    return F.when(~raw.startswith(_QUOTE) & ~raw.contains("."), raw.try_cast("int"))


def as_digits(raw: Column) -> Column:
    """Parse an integer like `as_int`, but also accept quoted integers."""
    unquoted = F.when(matches_fully(raw, _QUOTE + _INTEGER), F.substr(raw, F.lit(2)))
    return as_int(F.when(raw.startswith(_QUOTE), unquoted).otherwise(raw))


def as_time(raw: Column) -> Column:
    """Parse an ISO 8601 string or unquoted epoch seconds, returning null for any other value."""
    epoch_timestamp = from_epoch_seconds(raw.try_cast("long"))
    return F.when(
        raw.startswith(_QUOTE), parse_iso_time(F.substr(raw, F.lit(2)))
    ).otherwise(epoch_timestamp)

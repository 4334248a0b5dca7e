"""Schema evolution tests: added columns leave existing files unchanged and survive maintenance."""

import pytest

from footfall.cli import main
from footfall.functions.times import DAY
from footfall.jobs.evolution import append_requests
from footfall.jobs.maintenance import compact, erase_users
from footfall.operators.added_fields import AddedField
from footfall.operators.requests import get_accepted_events, check_requests
from footfall.plans.maintenance import CLIENT_FIELDS
from footfall.schemas import REQUEST
from footfall.sources.lake import read_events, read_lake_all_columns, write_lake
from tests.helpers import (
    NOON,
    assert_rows_equal,
    data_files,
    append_parquet_file,
    event,
    make_df,
)

# Dummy token.
TOKEN = "test-token"
FIELDS = [AddedField.parse(declaration) for declaration in CLIENT_FIELDS.split()]
HISTORY = [event(), event(), event(user=2), event(NOON + DAY), event(None)]

# Synthetic JSON body fragments, mapped to the expected non-null values of the added columns.
JSON_FIELD_CASES = {
    '"sdk": " 3.0 "': {"sdk": " 3.0 "},
    '"sdk": ""': {"sdk": ""},
    '"sdk": "#\\"\\u00e9"': {"sdk": '#"é'},
    '"sdk": 2': {"sdk": "2"},
    '"sdk": 1.10': {"sdk": "1.10"},
    '"sdk": -1E+999': {"sdk": "-1E+999"},
    '"sdk": true, "consent": "true", "flags": "[]", "screen": "{}"': {},
    '"sdk": [1], "consent": 1, "flags": {}, "screen": [{"w": 1}]': {},
    '"SDK": "1", "Consent": true, "screen": {"W": 1}, "w": 1, "other": {"sdk": 1}': {},
    '"sdk": "1", "sdk": null, "consent": true, "consent": false': {"consent": False},
    '"flags": []': {"flags": []},
    '"flags": [ "b", "", "b", "1", "\\"#]" ]': {"flags": ["b", "", "b", "1", '"#]']},
    '"flags": ["a", 1]': {},
    '"flags": ["a", null]': {},
    '"flags": [["a"]]': {},
    '"screen": {"w": -2147483648, "h": 2147483648}': {"screen_w": -(2**31)},
    '"screen": {"w": 1.0, "h": 1e2}': {},
    '"screen": {"w": "1", "h": true}': {},
    '"screen": {"w": 1, "w": 2, "h": 3, "h": null}': {"screen_w": 2},
    '"screen": {"w": 1}, "screen": {"h": 2}': {"screen_h": 2},
}


def request(members: str, user: int = 1, token: str = TOKEN) -> tuple:
    required_fields = (
        '"app_name": "shop", "event_action": "tap", "event_category": "garden"'
    )
    return (user, NOON, token, f'{{"user_id": {user}, {required_fields}, {members}}}')


@pytest.fixture
def lake(spark, tmp_path) -> str:
    write_lake(make_df(spark, HISTORY), str(tmp_path / "lake"))
    return str(tmp_path / "lake")


def test_added_fields_ignore_type_mismatches_without_rejecting_requests(spark):
    requests_df = make_df(
        spark, map(request, JSON_FIELD_CASES, range(len(JSON_FIELD_CASES))), REQUEST
    )
    events_df = get_accepted_events(check_requests(requests_df, TOKEN, FIELDS)).orderBy(
        "user_id"
    )
    rows = events_df.select([field.name for field in FIELDS]).toArrow().to_pylist()
    non_null_fields = [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ]
    assert non_null_fields == list(JSON_FIELD_CASES.values())


def test_added_columns_leave_existing_files_unchanged_and_survive_maintenance(
    spark, lake, tmp_path
):
    original_contents = {file: file.read_bytes() for file in data_files(lake)}
    extra_fields = '"sdk": 2, "flags": ["dark"], "screen": {"w": 390}'
    log_path = append_parquet_file(
        tmp_path / "log",
        [request(extra_fields), request(extra_fields, token="")],
        REQUEST,
    )
    append_requests(spark, log_path, lake, TOKEN, FIELDS)
    assert all(
        file.read_bytes() == content for file, content in original_contents.items()
    )
    assert_rows_equal(read_events(spark, lake), [*HISTORY, event()])

    expected = [
        (*event(), "2", None, ["dark"], 390, None),
        *(row + (None,) * 5 for row in HISTORY),
    ]
    assert_rows_equal(read_lake_all_columns(spark, lake).drop("event_date"), expected)
    assert (
        compact(spark, lake)
        == erase_users(make_df(spark, [(2,)], "user_id int"), lake)
        != []
    )
    assert_rows_equal(
        read_lake_all_columns(spark, lake).drop("event_date"),
        [row for row in expected if row[1] != 2],
    )


def test_extend_adds_columns_incrementally_and_rejects_schema_conflicts(
    spark, lake, tmp_path
):
    log_path = append_parquet_file(
        tmp_path / "log", [request('"sdk": 2, "a": {"b": {"c": true}}')], REQUEST
    )

    def extend(field: str) -> None:
        main(
            f"extend --source {log_path} --lake {lake} --token {TOKEN} --fields {field}".split(),
            spark,
        )

    extend("sdk:int")
    extend("deep:boolean=a.b.c")
    for conflicting_field in ("sdk:string", "SDK:int"):
        with pytest.raises(ValueError, match="has sdk:int"):
            extend(conflicting_field)
    expected = [(2, None), (None, True), *[(None, None)] * len(HISTORY)]
    assert_rows_equal(
        read_lake_all_columns(spark, lake).select("sdk", "deep"), expected
    )


@pytest.mark.parametrize(
    "declaration", ["sdk", "sdk:map", "User_id:int", "event_date:string"]
)
def test_rejects_invalid_field_declaration(declaration):
    with pytest.raises(ValueError):
        AddedField.parse(declaration)

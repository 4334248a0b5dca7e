"""Test that each named query with reference SQL matches DuckDB's columns, types and rows."""

import re
from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.plans import discover_queries
from tests.helpers import assert_rows_equal, get_physical_plan, collect_rows, run_sql

QUERIES = discover_queries()


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    if tables == "awkward_dir":
        request.getfixturevalue("small_tasks")
    expected = run_sql(get_reference_sql(name), data_dir)
    result = QUERIES[name](spark, data_dir)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows_equal(result, collect_rows(expected))
    assert expected.num_rows or tables == "empty_dir"
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []

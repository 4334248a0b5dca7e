"""Tests for benchmark contamination detection against a brute-force n-gram reference."""

import random
from collections import defaultdict
from pathlib import Path

import duckdb
import pytest

from footfall.llm import queries, queries_sql
from footfall.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import assert_rows_equal, make_df, get_physical_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, plain_words

ITEM_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def reference_contamination(
    rows: list[tuple], items: list[tuple], window: int = 13
) -> list[tuple]:
    ngram_index, results = defaultdict(set), []
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            ngram_index[tuple(words[start : start + window])].add(item_id)
    for doc_id, text in rows:
        words = plain_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if ngram_item_ids := ngram_index.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ngram_item_ids
        item_ids = sorted(map(str, matched_ids - {None}))
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (doc_id, len(words), len(hit_positions), item_ids, is_contaminated)
        )
    return results


@pytest.mark.parametrize(
    ("window", "max_index_bytes"), [(13, 1 << 20), (6, 400), (1, 1 << 20)]
)
def test_finds_all_matches_with_small_vocabulary(spark, window, max_index_bytes):
    rng = random.Random(window)

    def make_text(num_words: int) -> str:
        return "".join(rng.choices(["a ", "B,", "b\n", "é-", "É ", "7_"], k=num_words))

    items = [(i % 20, make_text(size)) for i, size in enumerate([2, *range(4, 26)])]
    rows = [
        (
            i,
            make_text(rng.randrange(400))
            + rng.choice(items)[1][i % 7 :]
            + make_text(i % 3),
        )
        for i in range(150)
    ]
    rule = ContaminationRule(window, max_index_bytes=max_index_bytes)
    result_df = find_contamination(
        documents(spark, rows), make_df(spark, items, ITEM_SCHEMA), rule
    )
    assert_rows_equal(
        result_df.select(RESULT_COLUMNS), reference_contamination(rows, items, window)
    )


def test_matches_do_not_span_documents_and_five_percent_threshold_is_inclusive(spark):
    rows = [
        (1, "x one"),
        (2, "two x"),
        (3, "x " * 38 + "one two"),
        (4, "One, two" + " x" * 39),
    ]
    docs_df = documents(spark, rows).coalesce(1)
    benchmark_df = make_df(spark, [(7, "one two")], ITEM_SCHEMA)
    result_df = find_contamination(docs_df, benchmark_df).select(
        "doc_id", "hit_spans", "contaminated"
    )
    hits = [(3, [{"start": 38, "end": 40}], True), (4, [{"start": 0, "end": 2}], False)]
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    assert_rows_equal(result_df, [(1, [], False), (2, [], False), *hits])


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        (1, None),
        (2, "..."),
        (None, "without an id"),
        (10, "SAME row"),
        (9, "same row"),
    ]
    items += [(9, "same row"), (3, EDGE_CASE_ROWS[5][1][-200:])]
    docs_df = documents(spark, EDGE_CASE_ROWS, "n_hit", "item_id")
    benchmark_df = make_df(spark, items, ITEM_SCHEMA)
    expected = reference_contamination(EDGE_CASE_ROWS, items)
    assert_rows_equal(
        find_contamination(docs_df, benchmark_df).select(RESULT_COLUMNS), expected
    )
    clean_rows = [
        row
        for row, result in zip(EDGE_CASE_ROWS, expected, strict=True)
        if not result[-1]
    ]
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df),
        [(*row, "clash", "clash") for row in clean_rows],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "word " * 30)]])
def test_empty_benchmark_drops_no_documents(spark, rows):
    assert (
        collect_rows(
            drop_contaminated(documents(spark, rows), make_df(spark, [], ITEM_SCHEMA))
        )
        == rows
    )


def test_document_contamination_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(sample_dir, name)}.parquet'"
            )
        expected = connection.sql(queries_sql.DOCUMENT_CONTAMINATION).fetchall()
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.document_contamination(spark, sample_dir), expected)

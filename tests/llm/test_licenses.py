"""Tests for detecting exact and modified license notices embedded in synthetic text."""

import pytest

from footfall.llm import queries
from footfall.llm.license_texts import LICENSE_NAMES, NOTICES
from footfall.llm.licenses import LicenseRules, find_licenses
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    plain_words,
    generate_prose,
    read_table_rows,
)


def collect_notices(spark, texts: list[str], **rule_kwargs) -> list[list[tuple]]:
    result_df = find_licenses(
        documents(spark, enumerate(texts)), LicenseRules(**rule_kwargs)
    )
    return [list(map(tuple, row.notices)) for row in sorted(result_df.collect())]


def reference_mentions(text: str | None) -> list[dict]:
    words = plain_words(text)
    names = [(name.split(), label) for name, label in LICENSE_NAMES.items()]
    return [
        {"start": start, "label": label}
        for start in range(len(words))
        for name, label in names
        if words[start : start + len(name)] == name
    ]


def test_each_template_matches_only_its_own_label(spark):
    texts = [
        f"{generate_prose(1, 20)} {notice.upper()} {generate_prose(2)}"
        for _, notice in NOTICES
    ]
    expected = [
        [(20, 20 + len(plain_words(notice)), label, 1.0)] for label, notice in NOTICES
    ]
    assert collect_notices(spark, texts) == expected


def test_text_starting_with_shared_template_words_yields_one_row(spark):
    texts = ["Licensed under the Apache License, Version 2.0", "licensed under the"]
    assert collect_notices(spark, texts) == [[(0, 8, "apache", 1.0)], []]


def test_fuzzy_matching_aligns_edited_notices_across_nearby_diagonals(spark):
    words = [f"w{i}" for i in range(40)]
    cases = [
        ([*words[:20], "an", "aside", *words[20:]], [(0, 42, "own", 40 / 42)]),
        (words[:10] + words[13:], [(0, 37, "own", 37 / 40)]),
        ([*words[:20], "other", *words[21:]], [(0, 40, "own", 39 / 40)]),
        (words * 2, [(0, 40, "own", 1.0), (40, 80, "own", 1.0)]),
        (words[:32], [(0, 32, "own", 0.8)]),
        (words[:31], []),
        (words[:20] + ["far"] * 50 + words[20:], []),
        (words[20:] + words[:20], []),
        ([words[i ^ 4] for i in range(40)], []),
    ]
    texts = [" ".join(tokens) for tokens, _ in cases]
    expected = [notices for _, notices in cases]
    assert (
        collect_notices(spark, texts, templates=[("own", " ".join(words))]) == expected
    )


def test_handles_edge_case_documents_and_mentions(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "ends in cc"),
        (2, "by MIT-License, CC BY cc by"),
        (2, "emit license"),
    ]
    rows += [(None, generate_prose(3, 100_000) + " All rights reserved.")] * 2
    result_df = find_licenses(
        documents(spark, rows, "row", "notices", "label", "words").coalesce(1)
    )
    expected = [
        (
            doc_id,
            len(plain_words(text)),
            reference_mentions(text),
            int("rights" in (text or "")),
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(
        result_df.selectExpr("doc_id", "n_words", "mentions", "size(notices)"), expected
    )


def test_handles_empty_inputs_and_rejects_short_templates(spark):
    assert collect_notices(spark, []) == []
    assert collect_notices(spark, [""], templates=[], names={}) == [[]]
    with pytest.raises(ValueError, match="template"):
        collect_notices(spark, [], templates=[("short", "two words")])


def test_document_licenses_matches_reference_on_sample_corpus(spark, sample_dir):
    expected = []
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        mentions = reference_mentions(text)
        starts = [mention["start"] for mention in mentions] or [None]
        labels = ",".join(sorted({mention["label"] for mention in mentions}))
        counts = (len(plain_words(text)), len(mentions))
        expected.append((doc_id, *counts, starts[0], starts[-1], labels))
    rows = collect_rows(queries.document_licenses(spark, sample_dir))
    assert_rows_equal([row[:6] for row in rows], expected)
    assert {("cc-by", "cc-by,cc-by-nc", 1.0), ("", "", 0.0)} <= {
        row[5:8] for row in rows
    }

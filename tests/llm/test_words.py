"""Tests for word splitting and hashing (against a regex reference) and text kernel batching."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.llm.batches import apply_text_kernel, sanitize_text, with_struct_fields
from footfall.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, Words, rolling_hashes
from tests.helpers import make_df, get_physical_plan, collect_rows
from tests.llm.corpus import documents, plain_words, spaced_words


@settings(database=None, deadline=None)
@given(st.lists(st.text("aB1 _\n\x00é😀İ")))
def test_word_splitting_matches_regex_reference(texts):
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    for separators, reference_split in (
        (WHITE_SPACE, spaced_words),
        (NOT_ALPHANUMERIC, plain_words),
    ):
        words = Words.split(sliced, separators)
        tokens = [word.decode() for word in words.strings.to_pylist()]
        assert [tokens[start:end] for start, end in pairwise(words.bounds)] == list(
            map(reference_split, texts)
        )
        pairs = set(zip(tokens, words.hashes, strict=True))
        assert len(pairs) == len(set(tokens)) == len(set(words.hashes))


def test_hash_covers_every_byte_of_long_word():
    variants = ["a" * i + "b" + "a" * (40 - i) for i in range(41)]
    assert len(set(Words.split(pa.array(variants), WHITE_SPACE).hashes)) == 41


def test_rolling_hash_depends_only_on_its_window():
    hashes = rolling_hashes(np.array([1, 2, 3, 9, 1, 2, 3, 2, 1], np.uint64), 3)
    assert hashes[0] == hashes[4] and len(set(hashes)) == 6
    assert not rolling_hashes(np.array([1, 2], np.uint64), 5).size


def test_kernel_receives_bounded_batches_and_is_evaluated_once(spark):
    def kernel(texts):
        return {"rows": [len(texts)] * len(texts), "copy": texts}

    df = documents(spark, [(1, "x" * 40)] * 50 + [(2, "y" * 500)], "ROWS").coalesce(1)
    result_df = with_struct_fields(
        df,
        apply_text_kernel(
            df,
            kernel,
            [sanitize_text("text")],
            "rows int, copy string",
            batch_bytes=100,
        ),
    )
    assert result_df.columns == ["doc_id", "text", "rows", "copy"]
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert all(
        batch_size <= 3 and copy == text
        for _, text, batch_size, copy in collect_rows(result_df)
    )


def test_invalid_utf8_bytes_are_replaced(spark):
    df = make_df(spark, [(b"a\xffb",)], "raw binary").select(
        F.col("raw").cast("string")
    )
    assert collect_rows(df.select(sanitize_text("raw"))) == [("a�b",)]

"""Test SimHash fingerprints and near-duplicate groups against an all-pairs Python reference."""

import random
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from footfall.llm import queries
from footfall.llm.anchors import link_fingerprints
from footfall.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from footfall.session import settings
from tests.helpers import assert_rows_equal, make_df, get_physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    spaced_words,
    read_table_rows,
)


def reference_fingerprint(text: str | None) -> int:
    words = spaced_words(text)
    starts = range(max(len(words) - 2, 1) if words else 0)
    shingles = [" ".join(words[start : start + 3]).encode() for start in starts]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], "u8")
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints: Iterable[int], max_distance: int = 3
) -> list[tuple[int, int]]:
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    fingerprinted = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {fingerprint for _, fingerprint in fingerprinted}
    components = reference_components(distinct, find_near_duplicate_pairs(distinct))
    min_ids = {}
    for doc_id, fingerprint in sorted(
        row for row in fingerprinted if row[0] is not None
    ):
        min_ids.setdefault(components[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, min_ids.get(components[fingerprint]))
        for doc_id, fingerprint in fingerprinted
    ]


@pytest.mark.parametrize(
    ("distance", "tile_size"), [(3, 512), (3, 8), (1, 512), (6, 64)]
)
def test_connected_components_match_all_pairs_reference(spark, distance, tile_size):
    rng = random.Random(distance)

    def flip_random_bits(fingerprint: int, n_bits: int) -> int:
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    neighbours = [
        flip_random_bits(centre, rng.choice([distance, distance + 1]))
        for centre in centres
    ]
    dense_cluster = [
        flip_random_bits(centres[2], rng.randint(3, 6)) for _ in range(500)
    ]
    fingerprints = (
        np.array(list({*centres, *neighbours, *dense_cluster}), "u8")
        .view("i8")
        .tolist()
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        df = make_df(spark, zip(fingerprints), "fingerprint long")
        edges = collect_rows(link_fingerprints(df, distance, tile_size))
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


@pytest.fixture(scope="module")
def copies() -> list[tuple]:
    """Return edge-case rows, a chain of progressively truncated texts, and many exact duplicates."""
    words = generate_prose(7, 600).split()
    chain = [(100 + i, " ".join(words[3 * i :])) for i in range(60)]
    return (
        EDGE_CASE_ROWS
        + chain
        + [(1000 + i, generate_prose(8).upper()) for i in range(300)]
    )


def test_groups_match_reference_for_edge_cases_duplicates_and_edit_chain(spark, copies):
    groups_df = find_near_duplicate_groups(
        documents(spark, copies, "fingerprint", "member", "label")
    )
    unsigned_rows = [
        (doc_id, fingerprint % 2**64, min_id)
        for doc_id, fingerprint, min_id in collect_rows(groups_df)
    ]
    assert_rows_equal(unsigned_rows, reference_duplicate_groups(copies))


def test_deduplication_keeps_one_row_per_group(spark, copies):
    grouped = zip(copies, reference_duplicate_groups(copies), strict=True)
    canonical_rows = {row for row, (doc_id, _, min_id) in grouped if doc_id == min_id}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(documents(spark, copies, "leader"))
        assert get_physical_plan(deduplicated_df).count("Exchange") == 2
    assert_rows_equal(deduplicated_df, [(*row, "clash") for row in canonical_rows])


def test_empty_table_has_no_groups(spark):
    assert (
        collect_rows(
            find_near_duplicate_groups(drop_near_duplicates(documents(spark, [])))
        )
        == []
    )


def test_report_matches_reference_on_sample_corpus(spark, sample_dir):
    expected = reference_duplicate_groups(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in expected
    ]
    assert_rows_equal(queries.document_near_duplicates(spark, sample_dir), expected_hex)

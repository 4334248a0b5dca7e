"""Near-duplicate document detection using 64-bit SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from footfall.functions.frames import top_per_group
from footfall.llm.anchors import link_fingerprints
from footfall.llm.batches import (
    Columns,
    apply_text_kernel,
    temp_column_name,
    sanitize_text,
)
from footfall.llm.words import WHITE_SPACE, Words
from footfall.operators.graphs import find_connected_components
from footfall.workspace import store

HASH_SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.split(texts, WHITE_SPACE)
    is_short = (words.counts > 0) & (words.counts < shingle_words)
    window_starts = words.windows(shingle_words)
    starts = np.concatenate([window_starts, words.bounds[:-1][is_short]])
    ends = np.concatenate([window_starts + shingle_words, words.bounds[1:][is_short]])
    spans = zip(
        memoryview(words.starts[starts]),
        memoryview(words.starts[ends] - 1),
        strict=True,
    )
    data = words.data
    shingles = [data[start:end] for start, end in spans]
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles)
    )

    text_ids = words.owners[starts]
    bin_offsets, bit_counts = 256 * text_ids, []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        histograms = np.bincount(
            bin_offsets + byte, minlength=256 * len(texts)
        ).reshape(-1, 256)
        bit_counts.append(histograms @ _BITS_OF_BYTE)
    is_set = (
        2 * np.hstack(bit_counts) > np.bincount(text_ids, minlength=len(texts))[:, None]
    )
    return np.packbits(is_set, bitorder="little").view("<i8")


def _fingerprint_column(documents: DataFrame, shingle_words: int, text: str) -> Column:
    def fingerprint_batch(texts: pa.Array) -> Columns:
        return {"bits": _compute_fingerprints(texts, shingle_words)}

    return apply_text_kernel(
        documents, fingerprint_batch, [sanitize_text(text)], "bits long"
    )["bits"]


def _find_group_representatives(members: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct `fingerprint` to `leader`, the minimum `member` of its group.

    Fingerprints are deduplicated first, so exact duplicates add no cost to the similarity search.
    """
    deduplicated = store(
        members.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    components = find_connected_components(
        link_fingerprints(deduplicated, max_distance)
    ).toDF("fingerprint", "label")
    labelled = store(deduplicated.join(components, "fingerprint", "left"))
    connected = labelled.filter(F.col("label").isNotNull())
    representatives = store(
        connected.groupBy("label").agg(F.min("member").alias("leader"))
    )
    singletons = labelled.filter(F.col("label").isNull()).select(
        "fingerprint", "member"
    )
    return store(
        connected.join(representatives, "label")
        .select("fingerprint", "leader")
        .union(singletons)
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a signed long) and `component_id` for every row.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in
    more than half of the shingles' XXH64 hashes, so ties give 0. Text with fewer than
    `shingle_words` words forms a single shingle, and null or blank text has fingerprint 0.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. `component_id` is
    the minimum id in the connected component, and is null only if all of its ids are null. Rows
    with the same id but different text are treated as separate documents.
    """
    fingerprint = _fingerprint_column(documents, shingle_words, text).alias(
        "fingerprint"
    )
    members = store(documents.select(F.col("doc_id").alias("member"), fingerprint))
    grouped = members.join(
        _find_group_representatives(members, max_distance), "fingerprint"
    )
    return grouped.select("member", "fingerprint", "leader").toDF(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, in each `find_near_duplicate_groups` group.

    Null ids sort last, and ties are broken by a hash of the text. Among rows with the same id and
    text, an arbitrary one is kept. Null and blank texts form a single group. The text column is
    shuffled only once, by id.
    """
    row_key = F.struct(
        F.col("doc_id").isNull().alias("is_nameless"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64(text).alias("digest"),
    )
    fingerprint = _fingerprint_column(documents, shingle_words, text).alias(
        "fingerprint"
    )
    members = store(documents.select(row_key.alias("member"), fingerprint))
    key_col = temp_column_name()
    rank_col = temp_column_name()
    representatives = (
        _find_group_representatives(members, max_distance)
        .select(F.col("leader").alias(key_col))
        .distinct()
    )
    # To reuse the window's shuffle, the join must be an inner join with matching join key types.
    keyed = documents.withColumn(
        key_col, row_key.cast(representatives.schema[key_col].dataType)
    )
    return (
        top_per_group(keyed, [key_col], ["doc_id"], 1, rank_col)
        .join(representatives, key_col)
        .drop(key_col, rank_col)
    )

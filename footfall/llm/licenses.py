"""Detect license notices, including reworded ones, with k-gram matching and diagonal voting.

Each word k-gram in a document is joined to its occurrences in the license templates. Every match
votes for a diagonal: its document position minus its template offset. Matches from a real notice
share a diagonal, while insertions and deletions shift later matches to a nearby one. Words are
runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm import license_texts
from footfall.llm.batches import (
    Columns,
    to_list_array,
    apply_text_kernel,
    to_struct_array,
    sanitize_text,
)
from footfall.llm.words import NOT_ALPHANUMERIC, Words, rolling_hashes
from footfall.workspace import store

# Templates are broadcast; this limit caps the broadcast size at tens of megabytes.
MAX_TEMPLATE_WORDS = 500_000

_SCAN_SCHEMA = """words array<string>, grams array<long>,
    mentions array<struct<start long, label string>>"""


@dataclass(frozen=True)
class LicenseRules:
    """License detection settings: (label, text) templates and a map of license names to labels.

    Diagonals up to `max_drift` words apart are merged, provided the template is long enough to
    tolerate that many edits. A span counts as a notice if the words it shares with the template,
    in order, cover at least `min_similarity` of the longer of the two.
    """

    templates: Sequence[tuple[str, str]] = license_texts.NOTICES
    names: Mapping[str, str] = field(default_factory=license_texts.LICENSE_NAMES.copy)
    gram_words: int = 3
    max_drift: int = 8
    min_similarity: float = 0.8


DEFAULT_RULES = LicenseRules()


def _split(texts: Sequence[str] | pa.Array) -> Words:
    return Words.split(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)


def _hash_ngrams(words: Words, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and rolling hash of every k-gram."""
    starts = words.windows(ngram_size)
    return starts, rolling_hashes(words.hashes, ngram_size)[starts].view(np.int64)


def _build_template_ngrams(spark: SparkSession, rules: LicenseRules) -> DataFrame:
    words = _split([text for _, text in rules.templates])
    if len(words) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"the templates may have {MAX_TEMPLATE_WORDS} words in all")
    if (words.counts < rules.gram_words).any():
        raise ValueError(f"a template needs at least {rules.gram_words} words")
    starts, hashes = _hash_ngrams(words, rules.gram_words)
    template_ids = words.owners[starts]
    columns = {
        "gram": hashes,
        "expected": pa.array(
            [words.phrase(start, rules.gram_words) for start in starts], "string"
        ),
        "template": template_ids,
        "label": pa.array([rules.templates[idx][0] for idx in template_ids], "string"),
        "length": words.counts[template_ids],
        "offset": starts - words.bounds[template_ids],
    }
    return spark.createDataFrame(pa.table(columns))


def _find_mentions(words: Words, names: Mapping[str, str]) -> pa.ListArray:
    """Return the `start` and `label` of every license name occurrence in each document."""
    phrases, padded, matches = _split(list(names)), b" " + words.data, []
    for idx, label in enumerate(names.values()):
        phrase_start = phrases.bounds[idx]
        n_words = phrases.counts[idx]
        first, *rest = phrases.phrase(phrase_start, n_words).split()
        # The lookahead consumes only the first word, allowing overlapping matches.
        pattern = b" %s(?=%s )" % (first, b"".join(b" " + word for word in rest))
        starts = np.searchsorted(
            words.starts, [m.start() for m in re.finditer(pattern, padded)]
        )
        valid_starts = starts[
            words.owners[starts] == words.owners[starts + n_words - 1]
        ]
        matches += [(start, label) for start in valid_starts.tolist()]
    matches.sort()
    starts = np.array([start for start, _ in matches], np.int64)
    labels = pa.array([label for _, label in matches], pa.string())
    mentions = to_struct_array(
        start=starts - words.bounds[words.owners[starts]], label=labels
    )
    return to_list_array(np.searchsorted(starts, words.bounds), mentions)


def _scan_documents(documents: DataFrame, rules: LicenseRules, text: str) -> DataFrame:
    """Assign each document a `row` ID and emit its `summary` row and vote rows in one pass."""

    def scan_batch(texts: pa.Array) -> Columns:
        words = _split(texts)
        starts, hashes = _hash_ngrams(words, rules.gram_words)
        return {
            "words": to_list_array(
                words.bounds, words.strings.view(pa.large_string()).cast(pa.string())
            ),
            "grams": to_list_array(np.searchsorted(starts, words.bounds), hashes),
            "mentions": _find_mentions(words, rules.names),
        }

    scanned = documents.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        apply_text_kernel(
            documents, scan_batch, [sanitize_text(text)], _SCAN_SCHEMA
        ).alias("scanned"),
    ).select("row", "doc_id", "scanned.*")
    # Append a null sentinel, which never matches in the join, to carry the document summary.
    padded_grams = F.array_append("grams", F.lit(None).cast("long"))
    grams = scanned.select("*", F.posexplode(padded_grams).alias("position", "gram"))
    templates = F.broadcast(_build_template_ngrams(documents.sparkSession, rules))
    joined = grams.join(templates, "gram", "left").filter(
        F.isnull("gram") | F.isnotnull("template")
    )
    summary = F.struct(
        "doc_id", F.size("words").cast("long").alias("n_words"), "mentions"
    )
    actual_words = (
        F.get("words", F.col("position") + i) for i in range(rules.gram_words)
    )
    return joined.select(
        "row",
        F.when(F.isnull("gram"), summary).alias("summary"),
        *("template", "label", "length", "position", "offset"),
        (F.concat_ws(" ", *actual_words) == F.col("expected")).alias("is_equal"),
    )


def _find_diagonal_bands(votes: DataFrame, rules: LicenseRules) -> DataFrame:
    """Merge nearby diagonals into bands with sorted `votes`, dropping bands with too few votes."""
    group_keys = ["row", "template", "label", "length"]
    diagonal = (F.col("position") - F.col("offset")).alias("diagonal")
    diagonals = votes.groupBy(*group_keys, diagonal).agg(
        F.collect_list(F.struct("position", "offset")).alias("votes")
    )
    window = Window.partitionBy(*group_keys).orderBy("diagonal")
    max_gap = F.least(
        F.lit(rules.max_drift), F.col("length") * (1 / rules.min_similarity - 1)
    )
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > max_gap
    banded = diagonals.withColumn("band", F.count_if(is_new_band).over(window))
    bands = banded.groupBy(*group_keys, "band").agg(
        F.flatten(F.collect_list("votes")).alias("votes")
    )
    max_shared_words = F.size("votes") * rules.gram_words
    candidates = bands.filter(
        max_shared_words / F.col("length") >= rules.min_similarity
    )
    return candidates.withColumn("votes", F.sort_array("votes"))


def _verify_bands(bands: DataFrame, rules: LicenseRules) -> DataFrame:
    """Align each band with its template in word order and keep spans meeting `min_similarity`."""

    def make_state(shared: Column, end: Column, template_end: Column) -> Column:
        return F.struct(shared, end, template_end).cast(
            "struct<shared long, end long, done long>"
        )

    def extend_alignment(acc: Column, vote: Column) -> Column:
        end = vote["position"] + rules.gram_words
        template_end = vote["offset"] + rules.gram_words
        gain = F.least(
            F.lit(rules.gram_words), end - acc["end"], template_end - acc["done"]
        )
        return F.when(
            gain > 0, make_state(acc["shared"] + gain, end, template_end)
        ).otherwise(acc)

    alignment = F.aggregate(
        "votes", make_state(F.lit(0), F.lit(0), F.lit(0)), extend_alignment
    )
    start = F.col("votes")[0]["position"].cast("long").alias("start")
    spans = bands.withColumn("span", alignment).select(
        "row", "label", "length", start, "span.*"
    )
    max_length = F.greatest("length", F.col("end") - F.col("start"))
    scored = spans.withColumn("similarity", F.col("shared") / max_length)
    return scored.filter(F.col("similarity") >= rules.min_similarity)


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Collect the best span from each overlapping group into `notices` for each `row`.

    Related licenses share most of their words, so several can match the same passage.
    """
    window = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    clustered = spans.withColumn("is_new", F.col("start") >= prev_max_end)
    clustered = clustered.withColumn("place", F.count_if("is_new").over(window))
    notice = F.struct("start", "end", "label", "similarity")
    rank_key = F.struct(-F.col("shared") * F.col("similarity"), "label", "start")
    best = clustered.groupBy("row", "place").agg(
        F.min_by(notice, rank_key).alias("notice")
    )
    return best.groupBy("row").agg(
        F.sort_array(F.collect_list("notice")).alias("notices")
    )


def find_licenses(
    documents: DataFrame, rules: LicenseRules = DEFAULT_RULES, text: str = "text"
) -> DataFrame:
    """Return the `doc_id`, `n_words`, license `mentions` and `notices` for every input row.

    A mention holds the `start` and `label` of a license name. A notice holds the `start`, exclusive
    `end`, `label` and `similarity` of a verified span; ties between overlapping spans go to the
    label that sorts first. Both arrays are sorted and use zero-based word offsets. Null or empty
    text yields empty arrays. Rows are processed independently, even with duplicate IDs, so no group
    is larger than one document. Only matching k-grams (votes) are shuffled, not the text.
    """
    scanned = store(_scan_documents(documents, rules, text))
    votes = scanned.filter("is_equal").drop("summary").repartition("row")
    notices = _resolve_overlapping_spans(
        _verify_bands(_find_diagonal_bands(votes, rules), rules)
    )
    summaries = scanned.filter(F.isnotnull("summary")).select("row", "summary.*")
    result = summaries.join(notices, "row", "left").drop("row")
    return result.withColumn("notices", F.coalesce("notices", F.array()))

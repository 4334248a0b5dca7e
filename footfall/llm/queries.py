"""Report queries that each apply one corpus operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.decontamination import find_contamination
from footfall.llm.licenses import find_licenses
from footfall.llm.main_text import extract_main_text
from footfall.llm.maxent import fit_language_model, score_texts
from footfall.llm.pieces import PieceModel, sample_pieces
from footfall.llm.quality import fit_line_model, assess_quality
from footfall.llm.secret_scan import SECRET_PATTERNS, find_secrets
from footfall.llm.simhash import find_near_duplicate_groups
from footfall.llm.tables import (
    in_fold,
    is_test_label,
    read_table,
    read_texts,
    read_training_labels,
)
from footfall.llm.toxicity import fit_toxicity_model, score_toxicity

# Score for a document that mentions a licence by name but contains none of its notices.
_MENTION_SCORE = 0.5


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_texts(spark, data_dir).select("doc_id", "text")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by known pattern and the spans of all findings.

    `spans` lists findings as kind:start:end. `base_sha256` hashes the same list restricted to
    known patterns.
    """
    kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*selected_kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return F.array_join(spans, ",")

    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sampled segmentation of each document and whether it decodes losslessly."""
    return sample_verified_pieces(_read_documents(spark, data_dir))


def sample_verified_pieces(
    documents: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Return `doc_id`, sampled `piece_ids`, `n_pieces` and a `lossless` round-trip flag."""
    model = PieceModel.load(model_path)
    sampled = sample_pieces(documents.select("doc_id", "text"), model, verify=True)
    n_pieces = F.size("piece_ids").cast("long").alias("n_pieces")
    return sampled.select("doc_id", "piece_ids", n_pieces, "lossless")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, boilerplate lines and `kept` flag."""
    labels = read_training_labels(spark, data_dir)
    model = fit_line_model(read_table(spark, data_dir, "documents"), labels)
    return assess_quality(_read_documents(spark, data_dir), model).drop("text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the `held_out` 20% of labels."""
    documents = _read_documents(spark, data_dir)
    model = fit_toxicity_model(documents, read_training_labels(spark, data_dir))
    predicted = F.col("is_toxic").cast("int").alias("predicted")
    scored = score_toxicity(documents, model)
    return scored.select(
        "doc_id", is_test_label().alias("held_out"), "score", predicted
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = extract_main_text(read_texts(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark passages and the items it matches."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence mentions (the baseline) and matched licence notices.

    `score` is the highest notice similarity, 0.5 for a mention only, or 0 if there is neither.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    mention_score = F.when(F.size("mentions") > 0, _MENTION_SCORE).otherwise(0.0)
    return find_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "notices.label")).alias("labels"),
        F.greatest(F.array_max("notices.similarity"), mention_score).alias("score"),
        "notices",
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram and maximum-entropy models.

    Both models are trained on all documents except the `held_out` fold (one of seven).
    """
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(2, 7)
    model = fit_language_model(documents.filter(~held_out))
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.total).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )

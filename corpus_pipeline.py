"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, mask and tokenize.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
`labels` and `benchmark`. All stages except the last preserve the input columns. Null text is
treated as empty but stays null, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.decontamination import drop_contaminated
from footfall.llm.queries import sample_verified_pieces
from footfall.llm.secret_scan import mask_secrets
from footfall.llm.simhash import drop_near_duplicates
from footfall.llm.tables import read_table, read_texts, read_training_labels
from footfall.llm.toxicity import drop_toxic, fit_toxicity_model
from footfall.session import build_session
from footfall.workspace import scratch_scope, store


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model and drop the documents it flags. Drops nothing without labels."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster. Identical rows and empty texts are deduplicated too."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute `n_chars` for non-null text, keeping every row."""
    return mask_secrets(docs).withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample SentencePiece ids for each row and verify that they decode back to its text."""
    return sample_verified_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", hide_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet in the shared directory."""
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description="Turn raw documents into training tokens.")
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the piece ids")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Run a corpus report on a data directory: python -m footfall.llm REPORT DATA_DIR OUTPUT"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from footfall.llm import queries
from footfall.session import build_session
from footfall.workspace import scratch_scope

REPORTS = {
    "secrets": queries.document_secrets,
    "pieces": queries.document_pieces,
    "quality": queries.document_quality,
    "toxicity": queries.document_toxicity,
    "main-text": queries.page_main_text,
    "contamination": queries.document_contamination,
    "near-duplicates": queries.document_near_duplicates,
    "licenses": queries.document_licenses,
    "likelihood": queries.document_likelihood,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(
        "python -m footfall.llm", description="Reports on a text corpus."
    )
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    with scratch_scope():
        result = REPORTS[args.report](spark or build_session(), args.data_dir)
        result.write.parquet(args.output)


if __name__ == "__main__":
    main()

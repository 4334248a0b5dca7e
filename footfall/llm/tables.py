"""Readers for the corpus tables in a data directory.

Table columns:

- `documents`: doc_id, text, lang, source, n_chars
- `labels`: doc_id, quality, toxic (0 or 1)
- `benchmark`: item_id, text
- `pages`: page_id, url, html
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.tables import spread, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Like `read_table`, but repartition an unsplittable file across all cores."""
    return spread(read_table(spark, data_dir, name), table_path(data_dir, name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string, modulo `num_folds`, equals `fold`.

    A null id belongs to no fold.
    """
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def is_test_label() -> Column:
    """Match the 20% of documents whose labels are held out for evaluating classifiers."""
    return in_fold(0, 5)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_test_label())

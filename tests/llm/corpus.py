"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df, collect_rows

DOCUMENT_SCHEMA = "doc_id long, text string"

_VOCABULARY = (
    "the a of and to in river garden window morning letter village market winter summer bridge "
    "carries opens follows paints builds quiet yellow narrow distant early slowly often people "
    "children teacher baker harbour meadow orchard lantern café straße mañana little green trees"
).split()
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_prose(seed: int, num_words: int = 60) -> str:
    """Generate sentences of random words, with a few sentences per line."""
    rng, sentences = random.Random(seed), []
    while num_words > 0:
        length = min(rng.randint(5, 14), num_words)
        sentence = " ".join(rng.choices(_VOCABULARY, k=length)).capitalize()
        sentences.append(sentence + rng.choice([". ", ". ", ".\n"]))
        num_words -= length
    return "".join(sentences).strip()


EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, "x"),
    (-5, "İ ǅ K É ß\x00\x1f\x85\xa0 ▁ 😀 é � <s> </s>"),
    (-6, generate_prose(1, 200_000)),
    (-7, "ab" * 40_000),
    (-8, "the same row twice"),
    (-8, "the same row twice"),
    (-8, "and its id with another text"),
    (None, "a row without an id"),
    (None, None),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text`, plus dummy columns to test name collisions."""
    return make_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(extra_cols, F.lit("clash"))
    )


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
    )


def spaced_words(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )

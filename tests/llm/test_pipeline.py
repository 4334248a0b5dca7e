"""Tests for the corpus pipeline on synthetic documents, with a case targeting each stage."""

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

import corpus_pipeline
from footfall.llm.__main__ import main
from footfall.llm.pieces import PieceModel, decode_pieces
from footfall.workspace import store
from tests.helpers import arrow_table, assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose, read_table_rows

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, score string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def write_tables(data_dir, **tables: list[tuple]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        table = arrow_table(tables.get(name, []), StructType.fromDDL(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [(seed, generate_prose(seed)) for seed in range(10, 70)]
    toxic = [(seed, f"{generate_prose(seed)} idiot") for seed in range(100, 120)]
    obfuscated = (200, f"{generate_prose(200)} 1d10t")
    contaminated = (202, f"{generate_prose(202)} {generate_prose(0, 20)}")
    # A fake credential, and the edge-case row that contains only hex digits.
    secrets = [
        (203, f"{generate_prose(203)} token=not.a.real.token"),
        EDGE_CASE_ROWS[6],
    ]
    duplicates = [
        (201, clean[0][1].replace(" ", "  ")),
        *EDGE_CASE_ROWS[:2],
        EDGE_CASE_ROWS[7],
        EDGE_CASE_ROWS[-1],
    ]
    current_rows = [
        *clean,
        *toxic,
        obfuscated,
        duplicates[0],
        contaminated,
        secrets[0],
        *EDGE_CASE_ROWS,
    ]
    data_dir = write_tables(
        tmp_path,
        documents=[
            (*row, None, "web", row[1] and len(row[1]) or None, "clash")
            for row in current_rows
        ],
        labels=[(doc_id, None, int(doc_id >= 100)) for doc_id, _ in clean + toxic],
        benchmark=[(0, generate_prose(0, 20))],
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_dtypes = docs_df.dtypes
    masked = [(203, f"{generate_prose(203)} token=[SECRET]"), (-7, "[SECRET]")]
    changes = [
        ([*toxic, obfuscated], []),
        (duplicates, []),
        ([contaminated], []),
        (secrets, masked),
    ]
    for (_, stage), (removed, added) in zip(
        corpus_pipeline.STAGES[:-1], changes, strict=True
    ):
        docs_df = store(stage(spark, docs_df, data_dir))
        for row in removed:
            current_rows.remove(row)
        current_rows += added
        assert docs_df.dtypes == expected_dtypes
        assert_rows_equal(
            docs_df.select("doc_id", "text", "score"),
            [(*row, "clash") for row in current_rows],
        )
    assert docs_df.filter("n_chars != length(text)").isEmpty()

    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    decoded_df = decode_pieces(tokens_df, PieceModel.load()).select(
        "doc_id", "decoded", "lossless"
    )
    assert_rows_equal(
        decoded_df, [(doc_id, text or "", True) for doc_id, text in current_rows]
    )


def test_sample_corpus_is_mostly_retained_deduplicated_and_lossless(spark, sample_dir):
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    rows = collect_rows(
        corpus_pipeline.run(spark, sample_dir).select("doc_id", "lossless")
    )
    assert all(lossless for _, lossless in rows)
    assert 0.75 * len(texts) < len({texts[doc_id] for doc_id, _ in rows}) == len(rows)


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert collect_rows(corpus_pipeline.run(spark, write_tables(tmp_path))) == []


def test_report_runs_from_cli(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, documents=[(1, "All rights reserved.", *[None] * 4)]
    )
    main(["licenses", data_dir, str(tmp_path / "out")], spark)
    assert pq.read_table(tmp_path / "out")["labels"].to_pylist() == [
        "all-rights-reserved"
    ]

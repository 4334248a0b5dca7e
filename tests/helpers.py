"""Helpers for building test inputs and comparing results."""

import math
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.schemas import EVENT
from footfall.session import settings
from footfall.sources.tables import TABLE_SCHEMAS

NOON = datetime(2024, 1, 15, 12, tzinfo=UTC)


def at(minutes: float = 0, micros: int = 0) -> datetime:
    return NOON + timedelta(minutes=minutes, microseconds=micros)


def event(
    time=NOON, user=1, app="shop", action="tap", category="garden", value=None
) -> tuple:
    return (time, user, app, action, category, value)


def arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str = EVENT
) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def append_parquet_file(
    folder: Path, rows: Iterable[tuple], schema: StructType = EVENT
) -> str:
    """Write a new Parquet file to `folder` and return the folder path."""
    folder.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(rows, schema), folder / f"{len(data_files(folder))}.parquet"
    )
    return str(folder)


def data_files(folder: Path | str) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def remove_last_commit(checkpoint: Path) -> None:
    """Simulate a crash after the last batch wrote its output but before it was committed."""
    for commits_dir in checkpoint.rglob("commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def read_lake_rows(data_dir: str) -> list[tuple]:
    return collect_rows(pq.read_table(Path(data_dir) / "event_lake.parquet"))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples with timezone-aware UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir) / name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""

    def sort_key(row: tuple) -> list[str]:
        return [
            str(value) + type(value).__name__
            for value in row
            if type(value) is not float
        ]

    def values_equal(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=sort_key
    )
    expected_rows = sorted(expected, key=sort_key)
    for row, other in zip(actual_rows, expected_rows, strict=False):
        is_match = row == other or (
            len(row) == len(other) and all(map(values_equal, row, other))
        )
        assert is_match, f"{row} != {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def rows_scanned(df: DataFrame) -> int:
    """Execute `df` and return the total number of rows output by its Parquet scans."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = map(leaves.apply, range(leaves.size()))
    scans = [node for node in nodes if "parquet" in node.nodeName()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def stage_totals(
    spark: SparkSession, job: Callable[[], object], metric: str
) -> list[int]:
    """Run the job, and return a metric such as `shuffleWriteRecords` for each of its stages."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    stages = map(
        jvm_sc.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    return [getattr(stage, metric)() for stage in stages]

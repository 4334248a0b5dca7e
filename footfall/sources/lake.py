"""The event lake: Parquet files partitioned by UTC event date.

A lake supports one writer at a time. A *landing* lake is written by the ingest stream, whose commit
log tracks the committed files. Other lakes are written by batch jobs, which may also overwrite
partitions.
"""

import json
from collections.abc import Collection
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from footfall.functions.times import utc_date
from footfall.schemas import EVENT_COLUMNS, LAKE
from footfall.session import settings
from footfall.sources import files

ROWS_PER_FILE = 1_000_000

_PARTITION_PREFIX = "event_date="
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMMIT_LOG_DIR = "_spark_metadata"
_REWRITES_DIR = "_rewrites"
_RECEIVED_DIR = "_received"
_ARCHIVED_DIR = "_archived"
_SCHEMAS_DIR = "_schemas"

# Each task keeps up to this many partition writers open, then falls back to sorting remaining rows.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

# A date partition value, or None for the null partition. Stored as a string because faulty clocks
# produce years such as 0 and 10000, which Python dates can't represent.
LakeDate = str | None

# The original file name of each row in an archived partition that has been rewritten.
_ORIGIN_FILE_FIELD = StructField("origin_file", StringType())


def with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", utc_date("event_time"))


def folder_name(day: LakeDate) -> str:
    return f"{_PARTITION_PREFIX}{day or _NULL_PARTITION}"


def list_partition_dates(spark: SparkSession, path: str) -> list[LakeDate]:
    """List the dates that have a partition directory in the lake."""
    names = [
        name
        for name in files.list_names(spark, path)
        if name.startswith(_PARTITION_PREFIX)
    ]
    days = [name.removeprefix(_PARTITION_PREFIX) for name in names]
    return [None if day == _NULL_PARTITION else day for day in days]


def date_partition_filter(days: Collection[LakeDate]) -> Column:
    """Build a partition pruning filter for the given dates. None matches the null partition."""
    return F.coalesce(event_date_string(), F.lit(_NULL_PARTITION)).isin(
        [day or _NULL_PARTITION for day in days]
    )


def event_date_string() -> Column:
    """Cast `event_date` to its `LakeDate` string form."""
    return F.col("event_date").cast("string")


def collect_event_dates(df: DataFrame) -> list[LakeDate]:
    """Collect the distinct `event_date` values. The result is small: at most one value per day."""
    return [
        day
        for (day,) in df.select("event_date")
        .distinct()
        .select(event_date_string())
        .collect()
    ]


def read_lake(spark: SparkSession, path: str, schema: StructType = LAKE) -> DataFrame:
    """Read a lake's committed rows.

    Files from uncommitted micro-batches are ignored, and partitions whose overwrite was
    interrupted are read from staging.
    """
    df = spark.read.schema(schema).parquet(path).select(schema.fieldNames())
    for rewrite_dir in _list_pending_rewrites(spark, path):
        staged = spark.read.schema(schema).parquet(files.join(rewrite_dir, "rows"))
        df = df.filter(
            ~date_partition_filter(_read_plan(spark, rewrite_dir)["dates"])
        ).unionByName(staged)
    return df


def read_lake_schema(spark: SparkSession, path: str) -> StructType:
    """Return the lake's full schema, including any extra columns, with `event_date` last.

    Uses the latest schema recorded by `add_columns`, or else infers it from the newest partition.
    """
    if versions := _list_schema_versions(spark, path):
        return StructType.fromJson(json.loads(files.read_text(spark, versions[-1])))
    # A landing lake may contain incomplete files from a running or interrupted stream.
    is_landing = _is_landing(spark, path)
    reader = spark.read.options(mergeSchema=is_landing, ignoreCorruptFiles=is_landing)
    for day in reversed(list_partition_dates(spark, path)):
        try:
            partition_df = reader.parquet(files.join(path, folder_name(day)))
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        else:
            return StructType(
                [*partition_df.drop(_ORIGIN_FILE_FIELD.name).schema, LAKE["event_date"]]
            )
    return LAKE


def add_columns(spark: SparkSession, path: str, columns: StructType) -> None:
    """Add columns to the lake's recorded schema without modifying any data files.

    Recording the schema avoids reading every Parquet footer to infer it. Raises ValueError if a
    column already exists with a different type or letter case.
    """
    prepare_for_write(spark, path)
    extra_fields = [
        field for field in columns.toNullable() if field.name not in LAKE.names
    ]
    if not extra_fields:
        return
    current_schema = read_lake_schema(spark, path)
    fields_by_name = {field.name.lower(): field for field in current_schema[:-1]}
    for field in extra_fields:
        existing = fields_by_name.setdefault(field.name.lower(), field)
        if existing.simpleString() != field.simpleString():
            raise ValueError(
                f"{path} has {existing.simpleString()}, not {field.simpleString()}"
            )
    merged_schema = StructType([*fields_by_name.values(), LAKE["event_date"]])
    if merged_schema != current_schema:
        name = f"{len(_list_schema_versions(spark, path)):06d}.json"
        files.write_text(
            spark, files.join(path, _SCHEMAS_DIR, name), merged_schema.json()
        )


def read_lake_all_columns(spark: SparkSession, path: str) -> DataFrame:
    """Read a lake with its full schema. Columns are null in rows written before they were added."""
    return read_lake(spark, path, read_lake_schema(spark, path))


def mark_archived(spark: SparkSession, path: str, days: Collection[LakeDate]) -> None:
    """Mark date partitions as archived, so later rewrites preserve each row's `origin_file`."""
    for day in days:
        files.make_folder(spark, files.join(path, _ARCHIVED_DIR, folder_name(day)))


def read_with_origin(
    spark: SparkSession, path: str, schema: StructType = LAKE
) -> DataFrame:
    """Read a lake with an `origin_file` column, which is null outside archived partitions."""
    df = read_lake(spark, path, StructType([*schema, _ORIGIN_FILE_FIELD]))
    is_archived = date_partition_filter(
        list_partition_dates(spark, files.join(path, _ARCHIVED_DIR))
    )
    origin_file = F.coalesce(_ORIGIN_FILE_FIELD.name, "_metadata.file_name")
    return df.withColumn(_ORIGIN_FILE_FIELD.name, F.when(is_archived, origin_file))


def read_for_rewrite(spark: SparkSession, path: str) -> DataFrame:
    """Prepare a lake for writing and read it with every column that a rewrite must preserve."""
    prepare_for_write(spark, path)
    read_fn = (
        read_with_origin
        if files.exists(spark, files.join(path, _ARCHIVED_DIR))
        else read_lake
    )
    return read_fn(spark, path, read_lake_schema(spark, path))


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the six event columns from a lake or an unpartitioned event table."""
    return read_lake(spark, path).select(*EVENT_COLUMNS)


def prepare_for_write(spark: SparkSession, path: str) -> None:
    """Check that a batch job may write to the lake, and complete any interrupted rewrites."""
    if _is_landing(spark, path):
        raise ValueError(
            f"{path} is a landing lake: hand its rows over to another to change them"
        )
    for rewrite_dir in _list_pending_rewrites(spark, path):
        _apply_rewrite(spark, path, rewrite_dir)


def write_lake(
    events: DataFrame, path: str, mode: str = "append", rebalance: bool = True
) -> None:
    """Write events partitioned by date, creating the lake if needed.

    Rebalancing writes small partitions as single files and splits large ones across tasks. Without
    it there is no shuffle, and each task writes one file per date, to be compacted later.
    """
    prepare_for_write(events.sparkSession, path)
    dated_events = with_event_date(events)
    if rebalance:
        dated_events = dated_events.hint("rebalance", "event_date")
    with settings(events.sparkSession, {} if rebalance else _CONCURRENT_WRITERS_CONF):
        files.write_parquet(dated_events, path, mode, ["event_date"])


def append_once(events: DataFrame, path: str, delivery_id: str) -> None:
    """Append events idempotently, keyed by `delivery_id`. Rows are not deduplicated.

    Files are staged and then moved into place. If interrupted, the next writer moves the rest.
    """
    spark = events.sparkSession
    prepare_for_write(spark, path)
    if not files.exists(spark, files.join(path, _RECEIVED_DIR, delivery_id)):
        dated_events = with_event_date(events).hint("rebalance", "event_date")
        _stage_and_apply(
            dated_events, path, {"dates": [], "delivery": delivery_id}, ["event_date"]
        )


def overwrite_partitions(
    df: DataFrame,
    path: str,
    days: Collection[LakeDate],
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Overwrite the given date partitions with `df`, leaving other partitions untouched.

    If `df` has a 1-based `file_no` column, it is repartitioned to one task per value; otherwise
    there is no shuffle. Overwriting directories is not atomic, so the rows are first staged in a
    hidden directory of the lake. Readers then use the staged copy, and if the overwrite is
    interrupted, the next writer completes it from that copy.
    """
    _stage_and_apply(df, path, {"dates": list(days), "rows_per_file": rows_per_file})


def list_leftover_staging_dirs(spark: SparkSession, path: str) -> list[str]:
    """List the staging directories left by interrupted runs. These also contain event data."""
    staging_root = files.join(path, _REWRITES_DIR)
    return [
        files.join(staging_root, name) for name in files.list_names(spark, staging_root)
    ]


def _list_pending_rewrites(spark: SparkSession, path: str) -> list[str]:
    staging_dirs = list_leftover_staging_dirs(spark, path)
    return [
        folder
        for folder in staging_dirs
        if files.exists(spark, files.join(folder, "plan.json"))
    ]


def _list_schema_versions(spark: SparkSession, path: str) -> list[str]:
    schemas_dir = files.join(path, _SCHEMAS_DIR)
    names = files.list_names(spark, schemas_dir)
    return [files.join(schemas_dir, name) for name in names if name.endswith(".json")]


def _is_landing(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, files.join(path, _COMMIT_LOG_DIR))


def _read_plan(spark: SparkSession, rewrite_dir: str) -> dict:
    return json.loads(files.read_text(spark, files.join(rewrite_dir, "plan.json")))


def _stage_and_apply(
    df: DataFrame, path: str, plan: dict, partition_by: list[str] | None = None
) -> None:
    """Stage `df` and apply it to the lake. Writing `plan.json` is the commit point."""
    spark = df.sparkSession
    staging = files.ManagedFolder(spark, files.join(path, _REWRITES_DIR, uuid4().hex))
    try:
        files.write_parquet(df, staging.path("rows"), partition_by=partition_by)
    except Exception:
        staging.remove()
        raise
    files.write_text(spark, staging.path("plan.json"), json.dumps(plan))
    _apply_rewrite(spark, path, staging.root)
    staging.remove()


def _apply_rewrite(spark: SparkSession, path: str, rewrite_dir: str) -> None:
    plan = _read_plan(spark, rewrite_dir)
    if "delivery" in plan:
        _move_staged_files(spark, files.join(rewrite_dir, "rows"), path)
        files.make_folder(spark, files.join(path, _RECEIVED_DIR, plan["delivery"]))
    else:
        _overwrite_from_staging(
            spark, rewrite_dir, path, plan["dates"], plan["rows_per_file"]
        )
    files.move(
        spark,
        files.join(rewrite_dir, "plan.json"),
        files.join(rewrite_dir, "applied.json"),
    )


def _move_staged_files(spark: SparkSession, staging_dir: str, path: str) -> None:
    for folder in map(folder_name, list_partition_dates(spark, staging_dir)):
        files.make_folder(spark, files.join(path, folder))
        for name in files.list_names(spark, files.join(staging_dir, folder)):
            files.move(
                spark,
                files.join(staging_dir, folder, name),
                files.join(path, folder, name),
            )


def _repartition_by_file_no(df: DataFrame) -> DataFrame:
    (max_file_no,) = df.agg(F.max("file_no")).first()
    return df.repartitionById(
        max_file_no or 1, (F.col("file_no") - 1).cast("int")
    ).drop("file_no")


def _overwrite_from_staging(
    spark: SparkSession,
    rewrite_dir: str,
    path: str,
    days: list[LakeDate],
    rows_per_file: int,
) -> None:
    staged = spark.read.parquet(files.join(rewrite_dir, "rows"))
    files.write_parquet(
        _repartition_by_file_no(staged) if "file_no" in staged.columns else staged,
        path,
        "overwrite",
        ["event_date"],
        partitionOverwriteMode="dynamic",
        maxRecordsPerFile=rows_per_file,
    )
    # Dynamic partition overwrite skips partitions with no new rows, so clear those explicitly.
    for day in set(days) - set(collect_event_dates(staged)):
        empty_df = staged.select(*EVENT_COLUMNS).limit(0)
        files.write_parquet(empty_df, files.join(path, folder_name(day)), "overwrite")

"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are materialized there rather than on executors, so losing an executor only
requires retrying the tasks it was running.
"""

import atexit
import posixpath
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from io import BytesIO
from pathlib import Path
from urllib.parse import unquote
from uuid import uuid4
from zipfile import ZipFile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.session import settings
from footfall.sources import files
from footfall.sources.files import ManagedFolder

# By default, AQE skips skew join optimization if it would introduce an extra shuffle.
_SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

_scratch_folders: list[ManagedFolder] = []
_shipped_app_ids: set[str] = set()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a folder that lasts as long as Python.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="footfall-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors, unless it was loaded from a `--py-files` archive.

    The zip file outlives every `scratch_scope`, because executors added later also fetch it.
    """
    package_dir = Path(__file__).parent
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = files.join(shared_folder(spark), f"{package_dir.name}-{uuid4().hex}.zip")
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_app_ids.add(app_id)


def scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Create an empty folder that is deleted when the enclosing `scratch_scope`, if any, exits."""
    folder = ManagedFolder(
        spark, files.join(shared_folder(spark), f"{prefix}-{uuid4().hex}")
    )
    _scratch_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders this process created inside the block.

    DataFrames that read from them become invalid, so the block should cover the whole job,
    including writing its output.
    """
    initial_count = len(_scratch_folders)
    try:
        yield
    finally:
        while len(_scratch_folders) > initial_count:
            _scratch_folders.pop().remove()


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to a scratch Parquet table and read it back.

    This truncates the lineage and gives Spark accurate size statistics for choosing a join
    strategy. It also lets AQE split a skewed join, which it can't do when one side is an
    unmaterialized aggregate.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "step").path("rows")
    with settings(spark, _SKEW_JOIN_CONF):
        files.write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def read_in_session(stored_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Read a DataFrame materialized by `store` in another Spark session."""
    folders = {posixpath.dirname(unquote(file)) for file in stored_df.inputFiles()}
    return spark.read.schema(stored_df.schema).parquet(*folders)


def store_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Like `store`, but also return the named aggregate metrics, each 0 for empty input."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    stored_df = store(rows.observe(observation, *metric_exprs))
    observed = observation.get
    return stored_df, {name: observed.get(name) or 0 for name in metrics}


def store_for_join(rows: DataFrame, max_broadcast_rows: int = 200_000) -> DataFrame:
    """Like `store`, but add a broadcast hint to small results. Assumes narrow, fixed-width rows."""
    stored_df, metrics = store_with_metrics(rows, size=F.count("*"))
    return (
        F.broadcast(stored_df) if metrics["size"] <= max_broadcast_rows else stored_df
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

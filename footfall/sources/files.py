"""File operations for any Hadoop-compatible file system, and the shared Parquet writer."""

import os
import posixpath
from collections.abc import Sequence
from itertools import combinations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from footfall.session import MICROSECOND_PARQUET_CONF, settings

SUCCESS_MARKER = "_SUCCESS"

join = posixpath.join


def write_parquet(
    rows: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] | None = None,
    **options: str | int,
) -> None:
    """Write Snappy Parquet with microsecond timestamps and a `_SUCCESS` marker on completion."""
    writer = rows.write.options(**options)
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    with settings(rows.sparkSession, MICROSECOND_PARQUET_CONF):
        writer.parquet(path, mode=mode, partitionBy=partition_by, compression="snappy")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def row_group_count(spark: SparkSession, path: str) -> int:
    """Return the number of row groups in a Parquet file, which limits its read parallelism."""
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(
        spark._jsc.hadoopConfiguration(), _resolve_hadoop_path(spark, path)[1]
    )
    return footer.getBlocks().size()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def contains_data(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has entries other than the hidden ones that Spark ignores."""
    return any(not name.startswith(("_", ".")) for name in list_names(spark, folder))


def contains_parquet(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a Parquet file at any depth, including hidden paths."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        file_iterator = file_system.listFiles(hadoop_path, True)
        while file_iterator.hasNext():
            if file_iterator.next().getPath().getName().endswith(".parquet"):
                return True
    return False


def is_complete(spark: SparkSession, table: str) -> bool:
    """Return whether the table has the `_SUCCESS` marker of a completed write."""
    return exists(spark, join(table, SUCCESS_MARKER))


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to a temporary path and rename it, so readers never see partial data."""
    temp_path = f"{path}.draft"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def canonical_path(spark: SparkSession, path: str) -> str:
    """Return a folder's absolute path with local symlinks resolved and a trailing slash."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    qualified = file_system.makeQualified(hadoop_path).toString()
    if qualified.startswith("file:"):
        qualified = os.path.realpath(qualified.removeprefix("file:"))
    return qualified.rstrip("/") + "/"


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ValueError for equal or nested paths, since writing to one could corrupt another."""
    for first, second in combinations(
        [canonical_path(spark, path) for path in paths], 2
    ):
        if first.startswith(second) or second.startswith(first):
            raise ValueError(f"{first} and {second} overlap")


class ManagedFolder:
    """A folder created and owned by this process. The library only deletes from such folders."""

    def __init__(self, spark: SparkSession, root: str):
        if exists(spark, root):
            raise FileExistsError(root)
        make_folder(spark, root)
        self.spark = spark
        self.root = root

    def path(self, *names: str) -> str:
        return join(self.root, *names)

    def remove(self, *names: str) -> None:
        """Recursively delete the subpath given by `names`, or the whole folder if omitted."""
        path = self.path(*names)
        if not canonical_path(self.spark, path).startswith(
            canonical_path(self.spark, self.root)
        ):
            raise ValueError(f"{path} lies outside {self.root}")
        file_system, hadoop_path = _resolve_hadoop_path(self.spark, path)
        if file_system.exists(hadoop_path) and not file_system.delete(
            hadoop_path, True
        ):
            raise OSError(f"could not remove {path}")

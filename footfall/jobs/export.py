"""Export the snapshot as CSV or JSON Lines for databases and tools that don't read Parquet.

Both formats use UTF-8 and ISO 8601 UTC timestamps with microsecond precision. CSV follows RFC 4180,
with a header in every file. As in PostgreSQL's COPY, null is an empty field and an empty string
is "".
"""

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from footfall.schemas import SNAPSHOT
from footfall.sources import files
from footfall.sources.lake import ROWS_PER_FILE
from footfall.sources.snapshot import read_snapshot

_TEXT_FILE = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CSV = {
    "header": "true",
    "escape": '"',
    # Without this option, the reader drops NUL characters from quoted strings.
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FORMATS = {"csv": _TEXT_FILE | _CSV, "json": _TEXT_FILE | {"ignoreNullFields": "false"}}

# Matches the directory entries left by a completed or interrupted export.
_EXPORT_ENTRY = re.compile(
    r"\.?(part-.*\.(csv|json)(\.\w+)?|_SUCCESS|_temporary)(\.crc)?"
)


def read_export(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read an export with the snapshot schema, failing on malformed records."""
    # The CSV reader fills unquoted empty fields with this sentinel, then parses every matching
    # string as null. With the default sentinel, empty strings would also become null.
    null_sentinel = uuid4().hex
    reader = spark.read.schema(SNAPSHOT).options(**FORMATS[file_format])
    return reader.load(path, file_format, mode="FAILFAST", nullValue=null_sentinel)


def write_export(
    spark: SparkSession,
    snapshot: str,
    file_format: str,
    destination: str,
    compression: str = "gzip",
    rows_per_file: int = ROWS_PER_FILE,
) -> int:
    """Overwrite the export at `destination` with the stored snapshot and return the row count.

    No shuffle is needed. Plain text is many times larger than the snapshot, so files are compressed
    unless `compression` is "none". CSV and compressed files aren't splittable, so each file is
    capped at `rows_per_file`. The export is read back, and the job fails if its row count differs
    from the snapshot's. A destination containing anything but a previous export is rejected.
    """
    if file_format not in FORMATS:
        raise ValueError(f"the format must be one of {', '.join(FORMATS)}")
    files.require_disjoint_paths(spark, snapshot, destination)
    for name in files.list_names(spark, destination):
        if files.is_file(spark, destination) or not _EXPORT_ENTRY.fullmatch(name):
            raise ValueError(f"{destination} is not an export: it holds {name}")

    df = read_snapshot(spark, snapshot)
    writer = df.write.options(compression=compression, maxRecordsPerFile=rows_per_file)
    writer.save(destination, file_format, "overwrite", **FORMATS[file_format])
    expected = df.count()
    exported = read_export(spark, destination, file_format).count()
    if exported != expected:
        raise RuntimeError(
            f"{destination} has {exported} rows, but the snapshot has {expected}"
        )
    return exported

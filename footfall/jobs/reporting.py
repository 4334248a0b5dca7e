"""Operational reports that jobs publish alongside their main output."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from footfall.sources import files
from footfall.workspace import scratch_folder

# Config key for the report directory. If unset, reports are written to scratch space.
REPORT_DIR_KEY = "spark.footfall.reportDir"

_MAX_LOGGED_ROWS = 50

_log = logging.getLogger(__name__)


def publish_report(report: DataFrame, name: str) -> str:
    """Write a report to a timestamped path under `name`, log its first rows and return the path."""
    spark = report.sparkSession
    report_dir = (
        spark.conf.get(REPORT_DIR_KEY, None) or scratch_folder(spark, "reports").root
    )
    path = files.join(report_dir, name, f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}")
    files.write_parquet(report, path)
    if _log.isEnabledFor(logging.INFO):
        rows = spark.read.schema(report.schema).parquet(path).take(_MAX_LOGGED_ROWS)
        _log.info(
            "%s, stored in %s:%s", name, path, "".join(f"\n  {row}" for row in rows)
        )
    return path

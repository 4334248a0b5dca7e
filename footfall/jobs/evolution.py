"""Schema evolution: add new client fields to a lake without rewriting existing data."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from footfall.operators.added_fields import AddedField
from footfall.operators.requests import get_accepted_events, check_requests
from footfall.schemas import REQUEST
from footfall.sources import files
from footfall.sources.lake import add_columns, write_lake
from footfall.sources.tables import read_folder, spread


def append_requests(
    spark: SparkSession,
    source: str,
    lake: str,
    token: str,
    fields: Sequence[AddedField],
) -> None:
    """Append accepted requests from a request log to a lake, adding a column for each of `fields`.

    Each body is parsed once, and added fields never cause a request to be rejected. The lake schema
    is updated before any data is written, so maintenance jobs preserve the new columns even if this
    job is interrupted. The new columns are null for existing rows, and readers of the six event
    columns are unaffected.
    """
    files.require_disjoint_paths(spark, source, lake)
    requests = spread(read_folder(spark, source, REQUEST), source)
    events = get_accepted_events(check_requests(requests, token, fields))
    add_columns(spark, lake, events.schema)
    write_lake(events, lake)

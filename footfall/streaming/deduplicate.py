"""Streaming deduplication of redelivered events before they reach the lake."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from footfall.schemas import EVENT_COLUMNS
from footfall.sources.lake import with_event_date
from footfall.streaming.running import EVERY_MINUTE, Trigger, start_parquet_sink


def start_deduplication(
    events: DataFrame, target: str, checkpoint: str, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Deduplicate events and append them to the landing lake at `target`.

    Every distinct event is a key in the on-disk state store, with no watermark. Duplicates are
    detected with a single lookup however late they arrive, and the lake is never read.
    """
    deduplicated = with_event_date(events.select(*EVENT_COLUMNS).dropDuplicates())
    return start_parquet_sink(deduplicated, target, checkpoint, trigger, by_date=True)

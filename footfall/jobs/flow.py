"""Pipeline orchestration: run once over a request log, or continuously over a topic."""

import logging
import time
from collections.abc import Iterable, Iterator
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.jobs.collect import collect
from footfall.jobs.enrich import publish_snapshot
from footfall.jobs.maintenance import compact
from footfall.operators.periods import Period
from footfall.sources import files
from footfall.sources.snapshot import read_snapshot
from footfall.sources.topics import FolderTopic, Topic
from footfall.streaming.handover import start_handover
from footfall.streaming.ingest import start_ingest
from footfall.streaming.running import (
    EVERY_MINUTE,
    AVAILABLE_NOW,
    Trigger,
    await_queries,
)
from footfall.workspace import scratch_scope

ENRICH_INTERVAL = timedelta(hours=3)

_log = logging.getLogger(__name__)


def run_flow(
    spark: SparkSession,
    requests: str,
    output: str,
    token: str,
    period: Period | None = None,
) -> str:
    """Run collection, ingestion and enrichment on a request log and return the snapshot path.

    `output` must be new or empty, and each stage writes to its own subdirectory. The run fails if
    the snapshot doesn't have exactly one row per accepted request.
    """
    files.require_disjoint_paths(spark, requests, output)
    if files.list_names(spark, output):
        raise ValueError(f"{output} is not empty")
    topic = FolderTopic(files.join(output, "topic"))
    lake = files.join(output, "lake")
    snapshot = files.join(output, "snapshot")

    accepted = collect(spark, requests, topic, files.join(output, "quarantine"), token)
    await_queries(
        start_ingest(
            spark, topic, lake, files.join(output, "checkpoint"), AVAILABLE_NOW
        )
    )
    publish_snapshot(spark, lake, snapshot, period)

    stored = read_snapshot(spark, snapshot).count()
    if stored != accepted:
        raise RuntimeError(
            f"{accepted} requests were accepted, but the snapshot has {stored} rows"
        )
    return snapshot


def enrich_beside(
    spark: SparkSession,
    query: StreamingQuery,
    lake: str,
    snapshot: str,
    periods: Iterable[Period],
) -> None:
    """Refresh the snapshot once per period while the ingest `query` runs, then stop the query.

    Each refresh reads the batches committed before it starts, so it never sees a partial batch.
    """
    try:
        for period in periods:
            with scratch_scope():
                publish_snapshot(spark, lake, snapshot, period)
            _log.info("published %s with counts up to %s", snapshot, period.last)
    finally:
        query.stop()
    await_queries(query)


def operate(
    spark: SparkSession,
    topic: Topic,
    lake: str,
    checkpoint: str,
    snapshot: str,
    trigger: Trigger = EVERY_MINUTE,
    enrich_every: timedelta = ENRICH_INTERVAL,
    main_lake: str | None = None,
) -> None:
    """Ingest until the stream ends or fails, enriching at every interval and again at the end.

    If `main_lake` is set, `lake` is only a landing zone. Each run then transfers new events to the
    main lake, compacts it and enriches it.
    """
    files.require_disjoint_paths(
        spark, *filter(None, (lake, checkpoint, snapshot, main_lake))
    )
    query = start_ingest(spark, topic, lake, checkpoint, trigger)

    def schedule_runs() -> Iterator[Period]:
        interval = enrich_every.total_seconds()
        start_time = time.monotonic()
        terminated = False
        while not terminated:
            remaining = interval - (time.monotonic() - start_time) % interval
            terminated = query.awaitTermination(max(remaining, 0.01))
            if main_lake:
                await_queries(start_handover(spark, lake, main_lake))
                with scratch_scope():
                    compact(spark, main_lake)
            yield Period.cumulative()

    enrich_beside(spark, query, main_lake or lake, snapshot, schedule_runs())

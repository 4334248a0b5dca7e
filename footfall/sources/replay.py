"""Replay of a stored table through a streaming job, for backfills and test runs."""

from collections.abc import Iterator, Sequence
from datetime import datetime
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import EPOCH, to_micros
from footfall.session import max_rows_per_task
from footfall.sources import files
from footfall.sources.tables import stream_folder
from footfall.workspace import scratch_folder


class Replay:
    """Splits a table into batches by arrival time and moves them to an inbox directory one by one.

    The table is split at the `cuts` timestamps if given, or else into `num_batches` batches of
    roughly equal size. Each batch has enough files to keep the cluster busy and appears atomically.
    """

    def __init__(
        self,
        rows: DataFrame,
        arrival: str,
        num_batches: int = 3,
        cuts: Sequence[datetime] | None = None,
    ):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._folder = scratch_folder(self._spark, "replay")
        self.inbox = self._folder.path("inbox")
        files.make_folder(self._spark, self.inbox)

        arrival_micros = F.unix_micros(arrival)
        fractions = [index / num_batches for index in range(num_batches)]
        row_count, quantiles = rows.agg(
            F.count("*"), F.percentile_approx(arrival_micros, fractions, 100)
        ).first()
        bounds = (
            (quantiles or [])[1:]
            if cuts is None
            else [to_micros(cut - EPOCH) for cut in cuts]
        )
        self.row_count = row_count
        self._count = len(bounds) + 1
        batch_index = sum(
            ((arrival_micros >= bound).cast("int") for bound in bounds), F.lit(0)
        )
        batched_rows = rows.withColumn("delivery", F.coalesce(batch_index, F.lit(0)))
        files.write_parquet(
            batched_rows,
            self._folder.path("waiting"),
            partition_by=["delivery"],
            maxRecordsPerFile=ceil(max_rows_per_task(self._spark, row_count) / 2),
        )

    def stream(self) -> DataFrame:
        return stream_folder(self._spark, self.inbox, self._schema)

    def deliver(self) -> Iterator[int]:
        """Move each batch to the inbox in turn, yielding its 1-based number."""
        for index in range(self._count):
            pending_dir = self._folder.path("waiting", f"delivery={index}")
            if files.exists(self._spark, pending_dir):
                files.move(
                    self._spark,
                    pending_dir,
                    files.join(self.inbox, f"delivery-{index}"),
                )
            yield index + 1

"""Run streaming queries that publish each micro-batch to a warehouse exactly once."""

import json
from collections.abc import Callable, Sequence
from contextlib import nullcontext, suppress
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sessionbook.errors import SessionbookError
from sessionbook.operators.task_size import bounded_reads
from sessionbook.plans.usage import Usage
from sessionbook.sources.tables import Tables
from sessionbook.sources.warehouse import DraftVersion, Warehouse

# Spark retains progress for the last 100 batches, which take longer than this interval to run.
_POLL_SECONDS = 5


class StreamProgress(NamedTuple):
    """Cumulative metrics since a stream started, taken from Spark's progress reports."""

    batches: int = 0
    # A row is counted each time the job scans its batch.
    scanned_feed_rows: int = 0
    slowest_batch_ms: int = 0


@dataclass(frozen=True)
class FeedStream:
    """Input, output and trigger configuration for a streaming job.

    Without a trigger ``interval``, such as ``"1 minute"``, a job processes the available files and
    stops. ``files_per_batch`` limits how many files each batch reads from each feed.
    """

    spark: SparkSession
    input_folder: str
    warehouse_folder: str
    interval: str | None = None
    files_per_batch: int | None = None

    @property
    def inputs(self) -> Tables:
        """The tables in the input directory."""
        return Tables(self.spark, self.input_folder)

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse that holds the job's tables and its checkpoint."""
        return Warehouse(self.spark, self.warehouse_folder)

    def run(self, start: Callable[..., StreamingQuery], **kwargs: object) -> None:
        """Start a job and await termination, limiting read task size even for a large backlog.

        Spark splits a batch's files into tasks using the session config, before the job sees it.
        """
        with bounded_reads(self.spark):
            start(self, **kwargs).awaitTermination()

    def start(
        self,
        name: str,
        feeds: Sequence[str],
        stage_batch: Callable[[DraftVersion, DataFrame], None],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        output_mode: str = "append",
        begin_empty: bool = False,
        usage: Usage | None = None,
    ) -> StreamingQuery:
        """Start or resume the named job, applying ``transform`` to the union of the feeds.

        ``stage_batch`` writes a batch's changes to a draft, which is published with the stream id
        and batch id. This makes replays after a restart idempotent, and a job that has lost its
        checkpoint fails to start. An empty batch is published first if ``begin_empty`` is set, or
        if the job is new and has no input files yet, so that its tables exist for readers. Batches
        fail as long as any input file lacks a declared column. Resource usage for each batch is
        added to ``usage``.
        """
        warehouse = self.warehouse
        progress_key = f"{name}_progress"
        checkpoint = f"_streams/{name}"
        landing = self.inputs.landing()
        validated_files = set()

        def validate_and_stage(draft: DraftVersion, batch: DataFrame) -> None:
            with usage.measuring(self.spark) if usage else nullcontext():
                input_files = set(
                    landing.feed_files(feeds).select("feed", "path").collect()
                )
                landing.checked_feed_files(input_files - validated_files)
                validated_files.update(input_files)
                stage_batch(draft, batch)

        def read_stream_id() -> str | None:
            if not warehouse.folder.has(f"{checkpoint}/metadata"):
                return None
            return json.loads(warehouse.folder.read_text(f"{checkpoint}/metadata"))[
                "id"
            ]

        def publish_batch(batch: DataFrame, batch_id: int) -> None:
            draft = warehouse.draft()
            if (
                progress_key in draft.notes
                and batch_id <= draft.notes[progress_key]["batch"]
            ):
                # Already published, but Spark's state store only advances if the batch is computed.
                batch.write.format("noop").mode("append").save()
                return
            validate_and_stage(draft, batch)
            draft.notes[progress_key] = {"stream": read_stream_id(), "batch": batch_id}
            draft.publish()

        initial_draft = warehouse.draft()
        stream_df = self.inputs.feed_stream(feeds, self.files_per_batch)
        progress = initial_draft.notes.get(progress_key)
        if progress and progress["stream"] not in (None, read_stream_id()):
            raise SessionbookError(
                f"{name} has lost the checkpoint of its published batches"
            )
        if begin_empty or not (progress or self.inputs.feeds(feeds).inputFiles()):
            validate_and_stage(
                initial_draft,
                transform(self.spark.read.schema(stream_df.schema).parquet()),
            )
            initial_draft.notes.setdefault(progress_key, {"stream": None, "batch": -1})
            initial_draft.publish()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            transform(stream_df)
            .writeStream.outputMode(output_mode)
            .option("checkpointLocation", warehouse.folder.path(checkpoint))
            .trigger(**trigger)
            .foreachBatch(publish_batch)
            .start()
        )


def await_stream(
    query: StreamingQuery, on_progress: Callable[[StreamProgress], None]
) -> None:
    """Await termination, reporting cumulative progress as batches finish, and re-raise any failure."""
    totals, last_batch_id, is_active = StreamProgress(), -1, True
    on_progress(totals)
    try:
        while is_active:
            with suppress(StreamingQueryException):
                query.awaitTermination(_POLL_SECONDS)
            is_active = query.isActive
            # Triggers that find no files also report progress, but have no addBatch duration.
            completed = [
                batch
                for batch in query.recentProgress
                if "addBatch" in batch.durationMs
            ]
            if new_batches := [
                batch for batch in completed if batch.batchId > last_batch_id
            ]:
                last_batch_id = new_batches[-1].batchId
                totals = StreamProgress(
                    totals.batches + len(new_batches),
                    totals.scanned_feed_rows
                    + sum(batch.numInputRows for batch in new_batches),
                    max(
                        totals.slowest_batch_ms,
                        *(batch.batchDuration for batch in new_batches),
                    ),
                )
                on_progress(totals)
    finally:
        query.stop()
    query.awaitTermination()


def dated(*columns: Column | str) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that drops rows with a null trading day and selects the given columns."""
    return lambda df: df.filter("dt is not null").select(*columns)

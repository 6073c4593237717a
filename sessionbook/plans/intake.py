"""Feed ingestion: either a full load or an incremental load of rows added since the last run."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from sessionbook.clock import RunClock
from sessionbook.feeds.quarantine import QUARANTINED_ROWS, invalid_rows
from sessionbook.functions.times import first_run_day
from sessionbook.functions.validity import is_valid
from sessionbook.register.bounds import merge_bounds, partial_bounds, session_bounds
from sessionbook.register.source import build_session_source
from sessionbook.runtime import run_concurrently
from sessionbook.schemas import LISTINGS
from sessionbook.sources.scratch import Scratch
from sessionbook.sources.tables import FILE_IDENTITY, Tables
from sessionbook.sources.warehouse import DraftVersion, Version

SESSION_BOUNDS = "session_bounds"
INGESTED_FILES = "taken_files"

# Metadata key for incremental runs: ingested files have been processed up to this ``loaded_at``.
_INGESTION_WATERMARK = "arrived_until"


class PendingInput(NamedTuple):
    """Feed data that a warehouse has not ingested yet."""

    partial_bounds: DataFrame
    invalid_rows: DataFrame
    # All feed files, including previously ingested ones.
    files: DataFrame
    # Whether this is a full reload, which replaces previously ingested data instead of appending.
    from_start: bool


class IngestionBatch:
    """The feed rows ingested by a single run.

    By default a run aggregates all rows. An incremental run sees rows loaded up to its run time and
    uses stored bounds for those already ingested. Both modes check only new files for invalid rows.
    """

    def __init__(
        self,
        draft: DraftVersion,
        inputs: Tables,
        clock: RunClock,
        incremental: bool,
        arrivals: PendingInput | None = None,
    ):
        inputs.note_as_input_of(draft)
        self._draft = draft
        self._inputs = inputs
        self._clock = clock
        self._incremental = incremental
        self._arrivals = arrivals
        self.listings = inputs.listings()
        self.visible_rows = inputs.feeds()
        if incremental:
            self.visible_rows = self.visible_rows.filter(
                col("loaded_at") <= clock.run_time
            )
            self._find_arrivals(clock.run_time)
            draft.notes[_INGESTION_WATERMARK] = clock.run_time.isoformat()

    def quarantine(self) -> None:
        """Validate new files, quarantine their invalid rows, and record the files as ingested."""
        if not self._incremental:
            self._find_arrivals(None)
        run_concurrently(
            self._draft.spark,
            lambda: self._inputs.require_columns(LISTINGS),
            lambda: self._draft.append(QUARANTINED_ROWS, self._arrivals.invalid_rows),
            lambda: self._draft.replace(INGESTED_FILES, self._arrivals.files),
        )

    def sessions(self, cleaned: bool = True) -> DataFrame:
        """Return all sessions, since inactivity and maturity can close those with no new rows.

        If ``cleaned`` is false, invalid rows with a non-null ``dt`` are included.
        """
        if self._incremental:
            bounds_df = upsert_session_bounds(
                self._draft, self._arrivals.partial_bounds
            )
        else:
            bounds_df = session_bounds(self.visible_rows)
        if not cleaned:
            bounds_df = merge_bounds(
                partial_bounds(self.visible_rows.filter("dt is not null"))
            )
        return build_session_source(bounds_df, self.listings, self._clock)

    def _find_arrivals(self, cutoff: datetime | None) -> None:
        self._arrivals = self._arrivals or find_pending_input(
            self._draft, self._inputs, cutoff
        )
        if self._arrivals.from_start:
            reset_ingestion_state(self._draft)


def find_pending_input(
    version: Version, inputs: Tables, cutoff: datetime | None
) -> PendingInput:
    """Return the input that a version has not ingested, loaded up to ``cutoff`` if one is given.

    Files are identified by path, size and modification time, so a late-arriving file is read
    regardless of its ``loaded_at``. The feeds are fully reloaded if a file was deleted or modified,
    or if the mode (full or incremental) differs from that of the last run.
    """
    new_rows_df, files_df, is_full_reload = _read_new_rows(version, inputs, cutoff)
    return PendingInput(
        partial_bounds(new_rows_df.filter(is_valid())),
        invalid_rows(new_rows_df),
        files_df,
        is_full_reload,
    )


def split_pending_input_by_run(
    version: Version, inputs: Tables, clocks: Sequence[RunClock], scratch: Scratch
) -> list[PendingInput]:
    """Split pending input across consecutive scheduled daily runs, aggregating the feeds once."""
    new_rows_df, files_df, is_full_reload = _read_new_rows(
        version, inputs, clocks[-1].run_time
    )
    run_day = greatest(first_run_day("loaded_at"), lit(clocks[0].run_day))
    new_rows_df = new_rows_df.withColumn("run_day", run_day)
    bounds_df, invalid_df, files_df = run_concurrently(
        version.spark,
        lambda: scratch.store(
            partial_bounds(new_rows_df.filter(is_valid()), "run_day"), "run_day"
        ),
        lambda: scratch.store(invalid_rows(new_rows_df), "run_day"),
        lambda: scratch.store(files_df),
    )

    def filter_by_run(df: DataFrame, clock: RunClock) -> DataFrame:
        return df.filter(col("run_day") == clock.run_day).drop("run_day")

    return [
        PendingInput(
            filter_by_run(bounds_df, clock),
            filter_by_run(invalid_df, clock),
            files_df,
            is_full_reload and not index,
        )
        for index, clock in enumerate(clocks)
    ]


def upsert_session_bounds(
    draft: DraftVersion, bounds_df: DataFrame, table: str = SESSION_BOUNDS
) -> DataFrame:
    """Upsert the ``partial_bounds`` of new rows into the stored bounds; return the full table."""
    if table in draft.tables:
        bounds_df = bounds_df.unionByName(draft.read(table))
    return draft.replace(table, merge_bounds(bounds_df))


def reset_ingestion_state(draft: DraftVersion) -> None:
    """Drop the ingestion state of earlier runs to force a full reload of the feeds."""
    for table in (SESSION_BOUNDS, QUARANTINED_ROWS, INGESTED_FILES):
        draft.tables.pop(table, None)
    draft.notes.pop(_INGESTION_WATERMARK, None)


def _read_new_rows(
    version: Version, inputs: Tables, cutoff: datetime | None
) -> tuple[DataFrame, DataFrame, bool]:
    """Return the rows to ingest, all feed files, and whether this is a full reload."""
    watermark = version.notes.get(_INGESTION_WATERMARK)
    current_files_df = inputs.feed_files()
    ingested_files_df = current_files_df.filter("false").withColumn(
        "last_loaded_at", expr("timestamp(null)")
    )
    is_full_reload = not (
        INGESTED_FILES in version.tables
        and (watermark is None) == (cutoff is None)
        and version.read(INGESTED_FILES)
        .join(current_files_df, FILE_IDENTITY, "left_anti")
        .isEmpty()
    )
    if not is_full_reload:
        ingested_files_df = version.read(INGESTED_FILES)
    new_files_df = current_files_df.join(ingested_files_df, FILE_IDENTITY, "left_anti")
    new_rows_df = inputs.rows_of_files(new_files_df)
    if cutoff:
        last_loaded_df = new_rows_df.groupBy("file").agg(
            F.max("loaded_at").alias("last_loaded_at")
        )
        new_files_df = new_files_df.join(last_loaded_df, "file", "left")
        if not is_full_reload:
            watermark = datetime.fromisoformat(watermark)
            partially_ingested_df = inputs.rows_of_files(
                ingested_files_df.filter(col("last_loaded_at") > watermark)
            )
            new_rows_df = new_rows_df.union(
                partially_ingested_df.filter(col("loaded_at") > watermark)
            )
        new_rows_df = new_rows_df.filter(col("loaded_at") <= cutoff)
    return (
        new_rows_df.drop("file"),
        ingested_files_df.unionByName(new_files_df, allowMissingColumns=True),
        is_full_reload,
    )

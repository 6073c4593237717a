"""Run the daily register upsert incrementally, one micro-batch at a time.

The merge rules depend on existing values, so merging batches in sequence would give a different
result from the daily run. Instead, each batch is merged into stored session bounds, which are then
re-evaluated against the snapshot the run started from. Rows published by an earlier batch keep
their ids.

The first pass of a run evaluates every session, like the daily run. Later batches evaluate only the
keys whose bounds changed, and copy the other register rows within their buckets. A batch that
changes no bounds writes neither the register nor the history table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sessionbook.clock import RunClock
from sessionbook.feeds.quarantine import invalid_rows
from sessionbook.functions.validity import is_valid
from sessionbook.operators.joins import join_on
from sessionbook.plans.id_counters import last_id
from sessionbook.plans.run_log import LoggedStart, Start
from sessionbook.plans.runs import StepMetrics, is_last_run, stage_run
from sessionbook.plans.upsert import COPY_IDENTITY, StoredPlan, stage_upsert, store_plan
from sessionbook.plans.writes import (
    HISTORY_ROWS,
    append_history,
    history_rows,
    write_register,
)
from sessionbook.register.bounds import merge_bounds, partial_bounds
from sessionbook.register.layout import get_layout
from sessionbook.register.source import build_session_source
from sessionbook.runtime import run_concurrently
from sessionbook.schemas import FEEDS, HISTORY, REGISTER, SESSION_KEY
from sessionbook.sources.scratch import Scratch
from sessionbook.sources.warehouse import DraftVersion, Version
from sessionbook.streaming.keyed_table import KeyedTable
from sessionbook.streaming.runner import FeedStream, await_stream

STREAMED_RUN = "streamed_run"
STREAMED_QUARANTINE = "streamed_quarantine"

_BOUNDS = KeyedTable("streamed_bounds", SESSION_KEY)
# All ids assigned to history rows in the current run, including rows that were later retracted.
_COPY_IDS = "streamed_copy_ids"
# Warehouse metadata key: the version that the current run started from.
_START_VERSION = "streamed_run_start"


def run_register_stream(
    stream: FeedStream, clock: RunClock, start: Start = Start()
) -> None:
    """Publish the register and history atomically after each batch until the stream terminates.

    Both tables must exist. Restarting with the same clock resumes the same run. A later clock
    starts a new run immediately, so inactive sessions are closed even on a day with no files.
    Each invocation adds one row to the run log, which tracks its progress.
    """
    with LoggedStart(
        stream.warehouse, STREAMED_RUN, "stream", clock, start
    ) as log_entry:

        def stage_batch(draft: DraftVersion, batch: DataFrame) -> None:
            stream.inputs.note_as_input_of(draft)
            listings_df = stream.inputs.listings()
            run_concurrently(
                draft.spark,
                lambda: _merge_batch(
                    draft, batch.filter(is_valid()), listings_df, clock
                ),
                lambda: draft.append(STREAMED_QUARANTINE, invalid_rows(batch)),
            )

        latest = stream.warehouse.latest()
        is_new_run = _BOUNDS.name in latest.tables and not is_last_run(
            latest, STREAMED_RUN, clock
        )
        query = stream.start(
            STREAMED_RUN,
            FEEDS,
            stage_batch,
            begin_empty=is_new_run,
            usage=log_entry.usage,
        )
        await_stream(
            query, lambda progress: log_entry.report_progress(**progress._asdict())
        )


def _merge_batch(
    draft: DraftVersion, rows: DataFrame, listings_df: DataFrame, clock: RunClock
) -> None:
    def stage_first_pass(draft: DraftVersion) -> list[StepMetrics]:
        draft.notes[_START_VERSION] = draft.number - 1
        draft.tables.pop(_COPY_IDS, None)
        return stage_upsert(
            draft, build_session_source(_BOUNDS.read(draft), listings_df, clock), clock
        )

    with Scratch(draft.spark) as scratch:
        changed_df = _upsert_bounds(draft, rows, scratch)
        if not is_last_run(draft, STREAMED_RUN, clock):
            stage_run(draft, STREAMED_RUN, clock, stage_first_pass)
        elif changed_df is not None:
            _reevaluate_sessions(
                draft,
                build_session_source(changed_df, listings_df, clock),
                changed_df,
                clock,
                scratch,
            )


def _upsert_bounds(
    draft: DraftVersion, rows: DataFrame, scratch: Scratch
) -> DataFrame | None:
    """Upsert and return the bounds of changed keys in both asset classes, or None if none changed."""
    if _BOUNDS.name not in draft.tables:
        _BOUNDS.upsert(draft, merge_bounds(partial_bounds(rows)))
        return _BOUNDS.read(draft)
    incoming_df = scratch.store(partial_bounds(rows))
    stored_df = scratch.store(_BOUNDS.read(draft, incoming_df))
    merged_df = merge_bounds(stored_df.unionByName(incoming_df))
    changed_df = scratch.store(
        join_on(merged_df, merged_df.subtract(stored_df), SESSION_KEY, "left_semi")
    )
    if changed_df.isEmpty():
        return None
    _BOUNDS.upsert(draft, changed_df)
    return changed_df


def _reevaluate_sessions(
    draft: DraftVersion,
    sessions_df: DataFrame,
    changed_df: DataFrame,
    clock: RunClock,
    scratch: Scratch,
) -> None:
    """Recompute this run's register and history rows for the keys whose bounds changed."""
    layout = get_layout(draft)
    start_version = draft.warehouse.version(draft.notes[_START_VERSION])
    keys = changed_df.select(*SESSION_KEY).distinct()
    baseline_df = layout.join(
        layout.read(start_version), layout.place(keys), "left_semi"
    )
    plan = store_plan(draft, baseline_df, sessions_df, clock, scratch)

    unchanged_df = layout.join(layout.read(draft), layout.place(keys), "left_anti")
    inserted_df = draft.read(REGISTER).filter(
        col("id") > last_id(start_version, REGISTER)
    )
    run_concurrently(
        draft.spark,
        lambda: write_register(
            draft, unchanged_df.unionByName(plan.register_rows(draft, inserted_df))
        ),
        lambda: _replace_history_rows(draft, start_version, plan, keys),
    )


def _replace_history_rows(
    draft: DraftVersion, start: Version, plan: StoredPlan, keys: DataFrame
) -> None:
    """Rewrite the history rows added by this run, leaving earlier history untouched."""
    schema, folders = draft.table(HISTORY)
    baseline_folders = start.table(HISTORY).folders
    run_history_df = draft.spark.read.schema(schema).parquet(
        *folders[len(baseline_folders) :]
    )
    assigned_ids_df = run_history_df.select("id", *COPY_IDENTITY)
    if _COPY_IDS in draft.tables:
        assigned_ids_df = assigned_ids_df.union(draft.read(_COPY_IDS)).distinct()
    revised_df = plan.history_rows(draft, draft.replace(_COPY_IDS, assigned_ids_df))

    draft.link(HISTORY, schema, baseline_folders)
    draft.notes[HISTORY_ROWS] = history_rows(start)
    append_history(
        draft,
        join_on(run_history_df, keys, SESSION_KEY, "left_anti").unionByName(revised_df),
    )

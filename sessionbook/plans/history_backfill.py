"""Backfill suspensions missing from the history after an initial load, a reset or missed runs."""

from pyspark.sql import SparkSession

from sessionbook.clock import RunClock
from sessionbook.plans.id_counters import issue_ids
from sessionbook.plans.runs import RunResult, StepMetrics, run_job
from sessionbook.plans.writes import append_history, history_rows
from sessionbook.register.suspensions import SUSPENSION_KEY, find_missing_suspensions
from sessionbook.schemas import HISTORY, HISTORY_SCHEMA, REGISTER, SHARE_FEEDS
from sessionbook.sources.scratch import Scratch
from sessionbook.sources.tables import Tables
from sessionbook.sources.warehouse import DraftVersion, Warehouse

HISTORY_BACKFILL = "history_backfill"


def run_history_backfill(
    spark: SparkSession, input_folder: str, warehouse_folder: str, clock: RunClock
) -> RunResult:
    """Atomically append the rows from ``find_missing_suspensions`` to the history.

    The job is idempotent. The register and existing history rows are not rewritten.
    """
    inputs = Tables(spark, input_folder)

    def stage_backfill(draft: DraftVersion) -> list[StepMetrics]:
        inputs.require_columns(*SHARE_FEEDS)
        register_df = draft.read(REGISTER)
        history_df = draft.read(HISTORY)
        with Scratch(spark) as scratch:
            missing_df = find_missing_suspensions(
                register_df, history_df, inputs.feeds(SHARE_FEEDS), clock
            )
            backfill_df = issue_ids(
                draft, HISTORY, scratch.store(missing_df), SUSPENSION_KEY
            )
            restored_count = append_history(
                draft, backfill_df.to(HISTORY_SCHEMA.toNullable())
            )
        return [
            StepMetrics(
                "restore_history",
                restored_count,
                restored_count,
                restored_count,
                history_rows(draft),
            )
        ]

    return run_job(
        Warehouse(spark, warehouse_folder), HISTORY_BACKFILL, clock, stage_backfill
    )

"""Repair job that corrects the register from the feeds without truncating it."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from sessionbook.clock import RunClock
from sessionbook.plans.id_counters import issue_ids
from sessionbook.plans.runs import RunResult, StepMetrics, run_job
from sessionbook.plans.writes import append_history, history_rows, write_register
from sessionbook.register.bounds import session_bounds
from sessionbook.register.layout import get_layout
from sessionbook.register.repair import plan_repair
from sessionbook.runtime import run_concurrently
from sessionbook.schemas import FEEDS, HISTORY, REGISTER
from sessionbook.sources.scratch import Scratch
from sessionbook.sources.tables import Tables
from sessionbook.sources.warehouse import DraftVersion, Warehouse

REPAIR = "register_repair"
REPAIRED_ROWS = "repaired_rows"


def run_repair(
    spark: SparkSession, input_folder: str, warehouse_folder: str, clock: RunClock
) -> RunResult:
    """Archive full copies of incorrect rows, repair them, and publish both tables atomically.

    Rows keep their ids, which are recorded with the repair reasons in the ``repaired_rows`` table.
    """
    inputs = Tables(spark, input_folder)

    def stage_repair(draft: DraftVersion) -> list[StepMetrics]:
        inputs.require_columns(*FEEDS)
        with Scratch(spark) as scratch:
            bounds_df = session_bounds(inputs.feeds())
            plan_df = scratch.store(plan_repair(draft.read(REGISTER), bounds_df, clock))
            repairs_df = plan_df.filter("reasons is not null")
            archive_df = repairs_df.select("stored.*", lit(clock.run_time).alias("dt"))
            archive_df = archive_df.withColumnRenamed("id", "register_id")
            archive_df = issue_ids(draft, HISTORY, archive_df, ["register_id"])
            repaired_count, *_ = run_concurrently(
                spark,
                lambda: append_history(draft, archive_df),
                lambda: write_register(
                    draft, get_layout(draft).place(plan_df.drop("stored"))
                ),
                lambda: draft.replace(
                    REPAIRED_ROWS, repairs_df.select("id", "reasons")
                ),
            )
        return [
            StepMetrics(
                "repair",
                repaired_count,
                repaired_count,
                repaired_count,
                history_rows(draft),
            )
        ]

    return run_job(Warehouse(spark, warehouse_folder), REPAIR, clock, stage_repair)

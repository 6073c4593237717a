"""Multi-run workflows: the manual rebuild and the backfill of a date range."""

from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sessionbook.clock import INACTIVITY_THRESHOLD_DAYS, RunClock
from sessionbook.plans.daily import DAILY_RUN, run_daily, stage_daily
from sessionbook.plans.initial_load import INITIAL_LOAD, run_initial_load, stage_fill
from sessionbook.plans.intake import split_pending_input_by_run
from sessionbook.plans.runs import RunResult, last_run, run_job
from sessionbook.plans.tables import create_tables
from sessionbook.reports.register import filter_updated_on
from sessionbook.schemas import FEEDS, LISTINGS, REGISTER
from sessionbook.sources.scratch import Scratch
from sessionbook.sources.tables import Tables
from sessionbook.sources.warehouse import Warehouse


class DailyUpdates(NamedTuple):
    """The register and history rows updated on a given day, newest first."""

    register: DataFrame
    history: DataFrame


def run_rebuild(
    spark: SparkSession,
    input_folder: str,
    warehouse_folder: str,
    load_clock: RunClock,
    daily_clock: RunClock,
) -> DailyUpdates:
    """Truncate both tables, then run the initial load and a daily run, publishing after each."""
    # Validate first, so that a mistyped input folder does not leave readers with empty tables.
    Tables(spark, input_folder).require_columns(*FEEDS, LISTINGS)
    create_tables(Warehouse(spark, warehouse_folder))
    run_initial_load(spark, input_folder, warehouse_folder, load_clock)
    run_daily(spark, input_folder, warehouse_folder, daily_clock)
    tables = Tables(spark, warehouse_folder)
    day = daily_clock.run_day
    return DailyUpdates(
        filter_updated_on(tables.register(), day),
        filter_updated_on(tables.history(), day),
    )


def run_backfill(
    spark: SparkSession,
    input_folder: str,
    warehouse_folder: str,
    first_day: date,
    last_day: date,
    silence_days: int = INACTIVITY_THRESHOLD_DAYS,
) -> list[RunResult]:
    """Replay the scheduled runs for a date range, each seeing only rows loaded by its run time.

    If the tables are empty, the first run is the initial load. Days that are already published are
    skipped, so an interrupted backfill resumes on restart. The feeds are aggregated once for the
    whole range, and each run merges its own partition. Returns the runs executed by this call.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    inputs = Tables(spark, input_folder)
    latest_version = warehouse.latest()
    previous_run = last_run(latest_version)
    is_initialized = previous_run or (
        REGISTER in latest_version.tables
        and not latest_version.read(REGISTER).isEmpty()
    )
    days = (
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    )
    clocks = [RunClock.scheduled(day, silence_days) for day in days]
    clocks = [
        clock
        for clock in clocks
        if previous_run is None or clock.run_time > previous_run.run_time
    ]
    if not clocks:
        return []
    runs = []
    with Scratch(spark) as scratch:
        for clock, pending_input in zip(
            clocks, split_pending_input_by_run(latest_version, inputs, clocks, scratch)
        ):
            job, stage_fn = (
                (DAILY_RUN, stage_daily)
                if is_initialized or runs
                else (INITIAL_LOAD, stage_fill)
            )
            stage_fn = partial(
                stage_fn,
                inputs=inputs,
                clock=clock,
                incremental=True,
                arrivals=pending_input,
            )
            runs.append(run_job(warehouse, job, clock, stage_fn))
    return runs

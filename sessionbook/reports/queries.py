"""Named report queries that read from a folder of tables or a warehouse."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from sessionbook.clock import DEFAULT_CLOCK, RunClock, start_of_day
from sessionbook.reports import history, panel, publications, register, scheduler
from sessionbook.schemas import BOND_FEEDS, CALENDAR
from sessionbook.sources.scratch import get_output_warehouse
from sessionbook.sources.tables import Tables

_LAST_RUN_DAY = DEFAULT_CLOCK.days_back(1)


def report_updated_on_day(
    spark: SparkSession, folder: str, day: date = _LAST_RUN_DAY
) -> DataFrame:
    """Return the register rows updated on ``day``, newest first."""
    return register.rank_updates(Tables(spark, folder).register(), day)


def report_history_on_day(
    spark: SparkSession, folder: str, day: date = _LAST_RUN_DAY
) -> DataFrame:
    """Return history rows whose ``update_date`` (not archive time) is on ``day``, newest first."""
    return register.rank_updates(Tables(spark, folder).history(), day)


def report_archived_on_day(
    spark: SparkSession, folder: str, day: date = _LAST_RUN_DAY
) -> DataFrame:
    """Return the rows archived on ``day`` with each session's current state, newest first."""
    tables = Tables(spark, folder)
    return history.compare_archived_to_current(
        tables.register(), tables.history_of_day(day)
    )


def report_open_maturing(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return recently updated open sessions with a recent or future maturity, earliest first."""
    return register.rank_open_maturing_sessions(Tables(spark, folder).register(), clock)


def report_open_perpetuals(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return recently updated open sessions with no maturity date, flagging perpetual bonds."""
    tables = Tables(spark, folder)
    return register.find_open_without_maturity(
        tables.register(), tables.feeds(BOND_FEEDS), clock
    )


def report_frozen_perpetuals(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Classify perpetual bonds by whether they are still published and still traded."""
    return publications.summarize_perpetual_activity(
        Tables(spark, folder).feeds(BOND_FEEDS), clock
    )


def trace_security(
    spark: SparkSession,
    folder: str,
    security: str = "QLUMO",
    board: str = "KSNG",
    feed: str = "share_main",
) -> DataFrame:
    """Return one security's history, register and feed rows to debug why it was archived."""
    tables = Tables(spark, folder).near_security(security)
    return publications.trace(
        tables.history(), tables.register(), tables.feeds([feed]), security, board
    )


def results_session_begin(spark: SparkSession, folder: str) -> DataFrame:
    """Return admission dates per session, mapping legacy null sessions to the results session."""
    return register.get_admission_dates(Tables(spark, folder).register())


def results_session_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return publication days per session, mapping legacy null sessions to the results session."""
    return publications.trading_days(Tables(spark, folder).feeds())


def session_admission_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per security and board with its admission date to each trading session."""
    return register.build_admission_matrix(Tables(spark, folder).register())


def register_summary(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return totals and subtotals of open, matured and inactive sessions."""
    return register.summary(Tables(spark, folder).register(), clock)


def open_sessions_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count opened, closed and active sessions per board and trading session over time."""
    return register.count_running_sessions(Tables(spark, folder).register())


def session_version_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numbered versions of each register row with their validity intervals."""
    tables = Tables(spark, folder)
    return history.build_version_timeline(tables.register(), tables.history())


def register_as_of(
    spark: SparkSession, folder: str, as_of: datetime = start_of_day(date(2022, 3, 1))
) -> DataFrame:
    """Return a point-in-time snapshot of the register, limited to what the history records."""
    tables = Tables(spark, folder)
    return history.get_versions_as_of(tables.register(), tables.history(), as_of)


def history_change_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the session's next publication date and current state for each history row."""
    tables = Tables(spark, folder)
    return history.explain_history_changes(
        tables.register(), tables.history(), tables.feeds()
    )


def feed_rows_per_version(spark: SparkSession, folder: str) -> DataFrame:
    """Report lineage: count the feed rows loaded while each stored session version was valid."""
    tables = Tables(spark, folder)
    return history.count_feed_rows_by_version(
        tables.register(), tables.history(), tables.feeds()
    )


def session_day_panel(
    spark: SparkSession,
    folder: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Write one row per session and active trading day, with its last publication and trade."""
    tables = Tables(spark, folder)
    trading_days = panel.TradingDays(tables.read(CALENDAR), clock.run_day)
    panel_df = panel.build_session_day_panel(
        tables.register(), tables.feeds(), trading_days
    )
    return get_output_warehouse(spark, output).save("session_day_panel", panel_df)


def job_status_report(
    spark: SparkSession,
    folder: str,
    owner: str | None = None,
    job_name: str | None = None,
) -> DataFrame:
    """Return each scheduled job with its schedule, counters and latest status."""
    tables = Tables(spark, folder)
    jobs = scheduler.filter_by_job(tables.read("scheduler_jobs"), owner, job_name)
    return scheduler.get_job_status(jobs, tables.read("job_log"))


def job_run_report(
    spark: SparkSession,
    folder: str,
    owner: str | None = None,
    job_name: str | None = None,
) -> DataFrame:
    """Return each scheduler run with its status, duration, CPU time and start delay."""
    tables = Tables(spark, folder)
    log = scheduler.filter_by_job(tables.read("job_log"), owner, job_name)
    return scheduler.get_job_runs(log, tables.read("job_run_details"))


def job_log_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return scheduler runs that have a log entry but no details, or vice versa."""
    tables = Tables(spark, folder)
    return scheduler.find_unmatched_runs(
        tables.read("job_log"), tables.read("job_run_details")
    )


def job_missed_days(
    spark: SparkSession, folder: str, day: date = _LAST_RUN_DAY
) -> DataFrame:
    """Return the date ranges, up to ``day``, in which a daily job had no successful run."""
    tables = Tables(spark, folder)
    return scheduler.find_missed_periods(
        tables.read("scheduler_jobs"), tables.read("job_log"), day
    )

"""Maintain a register of trading sessions from daily feeds, and report on it."""

import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from inspect import getdoc, signature

from pyspark.sql import DataFrame, SparkSession

from sessionbook.catalog import get_named_queries
from sessionbook.clock import INACTIVITY_THRESHOLD_DAYS, RunClock
from sessionbook.errors import SessionbookError
from sessionbook.feeds.retention import retain_feeds
from sessionbook.feeds.store import store_feed, withdraw_day
from sessionbook.plans.daily import run_daily
from sessionbook.plans.history_backfill import run_history_backfill
from sessionbook.plans.history_compaction import compact_history
from sessionbook.plans.initial_load import run_initial_load
from sessionbook.plans.repair import run_repair
from sessionbook.plans.run_log import Start, read_run_log
from sessionbook.plans.runs import RunResult
from sessionbook.plans.sequences import run_backfill, run_rebuild
from sessionbook.plans.tables import adopt_tables, create_tables, import_tables
from sessionbook.reports.runs import run_history, run_status, summarize_run_usage
from sessionbook.reports.scheduler import filter_by_job
from sessionbook.runtime import start_spark
from sessionbook.schemas import FEEDS
from sessionbook.sources.lookup_store import (
    DATE_COLUMN_BY_TABLE,
    build_lookup_store,
    look_up,
    refresh_lookup_store,
)
from sessionbook.sources.sql import name_tables, run_sql
from sessionbook.sources.tables import Tables
from sessionbook.sources.warehouse import Warehouse
from sessionbook.streaming import evening_match, ingest, monitors, status_events
from sessionbook.streaming.register_upsert import run_register_stream
from sessionbook.streaming.runner import FeedStream

_STREAMS = {
    "ingest": ingest.start_ingest,
    "bond-bounds": monitors.start_bond_bounds,
    "board-day-counts": monitors.start_board_day_counts,
    "reopening-alerts": monitors.start_reopening_alerts,
    "evening-match": evening_match.start_evening_match,
    "status-events": status_events.start_status_events,
}

_ARGUMENTS = {
    "input": {"help": "folder of the input tables, or a warehouse"},
    "warehouse": {"help": "folder that the jobs publish to"},
    "feed": {"choices": FEEDS},
    "job": {"choices": ["register", *_STREAMS]},
    "store": {"help": "folder of a lookup store"},
    "table": {"choices": list(DATE_COLUMN_BY_TABLE)},
    "security": {"help": "code of the security"},
    "database": {"help": "database of Spark's catalog that is to hold the names"},
    "statement": {"help": "SQL on session_register, session_history and the feeds"},
    "name": {"help": "a name that the list command prints"},
    "day": {"type": date.fromisoformat, "help": "trading day"},
    "first_day": {"type": date.fromisoformat, "help": "day of the first run"},
    "last_day": {"type": date.fromisoformat, "help": "day of the last run"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "first trading day that is kept whole",
    },
    "--owner": {"help": "owner of the job"},
    "--job-name": {"help": "name under which the job is scheduled"},
    "--planned-time": {
        "type": datetime.fromisoformat,
        "help": "UTC; when this start was due",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "UTC; default now; repeat it to retry",
    },
    "--silence-days": {
        "type": int,
        "default": INACTIVITY_THRESHOLD_DAYS,
        "help": "longest silence allowed",
    },
    "--incremental": {"action": "store_true", "help": "read only files that are new"},
    "--strict": {
        "action": "store_true",
        "help": "fail on ambiguous or invalid source rows",
    },
    "--interval": {
        "help": "keep running, with a batch every so often, such as '1 minute'"
    },
    "--files-per-batch": {
        "type": int,
        "help": "most files that a batch takes from each feed",
    },
    "--day": {
        "type": date.fromisoformat,
        "help": "day to report on; default the run day",
    },
    "--instant": {"type": datetime.fromisoformat, "help": "UTC instant to go back to"},
    "--security": {"help": "security to trace"},
    "--board": {"help": "board of the security"},
    "--key": {
        "nargs": 2,
        "type": json.loads,
        "help": "trading session and issue id; may be null",
    },
    "--feed": {"choices": FEEDS, "help": "feed to trace it in"},
    "--output": {"help": "warehouse for the tables that the query publishes"},
    "--save": {"help": "new folder to write the whole result to, as Parquet"},
    "--keep": {
        "type": int,
        "default": 30,
        "help": "latest versions that must stay readable",
    },
    "--rows": {"type": int, "default": 20, "help": "rows to print"},
}


def _create_tables(spark: SparkSession, options: Namespace) -> None:
    """Create empty register and history tables, or truncate the existing ones."""
    create_tables(Warehouse(spark, options.warehouse))


def _import_tables(spark: SparkSession, options: Namespace) -> None:
    """Copy an existing register and history into the warehouse, validating their constraints."""
    import_tables(Warehouse(spark, options.warehouse), Tables(spark, options.input))


def _adopt_tables(spark: SparkSession, options: Namespace) -> None:
    """Initialize the warehouse from an existing register and history without copying them."""
    adopt_tables(Warehouse(spark, options.warehouse), Tables(spark, options.input))


def _run_initial_load(spark: SparkSession, options: Namespace) -> None:
    """Populate an empty register from the feeds."""
    kwargs = _select_kwargs(run_initial_load, options)
    _print_run(run_initial_load(spark, options.input, options.warehouse, **kwargs))


def _run_daily(spark: SparkSession, options: Namespace) -> None:
    """Update the register and append to its history."""
    kwargs = _select_kwargs(run_daily, options)
    start = Start(**_select_kwargs(Start, options))
    _print_run(
        run_daily(spark, options.input, options.warehouse, start=start, **kwargs)
    )


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Use the feeds to repair stored values that the daily run never corrects."""
    _print_run(run_repair(spark, options.input, options.warehouse, _clock(options)))


def _restore_history(spark: SparkSession, options: Namespace) -> None:
    """Backfill past share suspensions that are missing from the history."""
    _print_run(
        run_history_backfill(spark, options.input, options.warehouse, _clock(options))
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Replay the scheduled runs for a date range, or resume an interrupted backfill."""
    date_range = (options.first_day, options.last_day)
    for run in run_backfill(
        spark, options.input, options.warehouse, *date_range, options.silence_days
    ):
        _print_run(run)


def _rebuild(spark: SparkSession, options: Namespace) -> None:
    """Truncate both tables, reload the register, run the daily job and print the day's rows."""
    clock = _clock(options)
    clocks = (clock, clock.later(timedelta(seconds=1)))
    for df in run_rebuild(spark, options.input, options.warehouse, *clocks):
        df.show(options.rows)


def _store_feed(spark: SparkSession, options: Namespace) -> None:
    """Copy a feed into the warehouse, partitioned by day."""
    store_feed(
        Warehouse(spark, options.warehouse), Tables(spark, options.input), options.feed
    )


def _delete_feed_day(spark: SparkSession, options: Namespace) -> None:
    """Delete a trading day from a stored feed."""
    deleted_rows = withdraw_day(
        Warehouse(spark, options.warehouse), options.feed, options.day
    )
    print(f"withdrew {deleted_rows.count()} rows")


def _apply_feed_retention(spark: SparkSession, options: Namespace) -> None:
    """Archive old feed rows, keeping those that the daily run needs."""
    retain_feeds(
        Warehouse(spark, options.warehouse),
        Tables(spark, options.input),
        options.cutoff,
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Start or resume a streaming job."""
    folders = (options.input, options.warehouse)
    stream = FeedStream(spark, *folders, options.interval, options.files_per_batch)
    if start_query := _STREAMS.get(options.job):
        stream.run(start_query, **_select_kwargs(start_query, options))
    else:
        run_register_stream(
            stream, _clock(options), Start(**_select_kwargs(Start, options))
        )


def _register_catalog_tables(spark: SparkSession, options: Namespace) -> None:
    """Expose the register, history and feeds in the Spark catalog, refreshed after every run."""
    name_tables(Warehouse(spark, options.warehouse), options.database)


def _run_sql(spark: SparkSession, options: Namespace) -> None:
    """Print or save the result of a SQL statement on the latest published tables."""
    _output_result(run_sql(spark, options.input, options.statement), options)


def _build_lookup(spark: SparkSession, options: Namespace) -> None:
    """Copy the register, history and feeds to a store optimized for lookups by security."""
    build_lookup_store(Warehouse(spark, options.store), Tables(spark, options.input))


def _refresh_lookup(spark: SparkSession, options: Namespace) -> None:
    """Refresh a lookup store incrementally, reading only new files."""
    results = refresh_lookup_store(
        Warehouse(spark, options.store), Tables(spark, options.input)
    )
    for table, action, rows_written in results:
        print(f"{table}: {action}, {rows_written} rows written")


def _run_lookup(spark: SparkSession, options: Namespace) -> None:
    """Print or save a table's rows for one security, optionally filtered by board or session."""
    filters = {} if options.board is None else {"boardid": options.board}
    filters |= zip(("tradingsession", "id_iss"), options.key or ())
    _output_result(
        look_up(spark, options.store, options.table, options.security, **filters),
        options,
    )


def _show_run_log(spark: SparkSession, options: Namespace) -> None:
    """Print the most recent job runs."""
    log = read_run_log(Warehouse(spark, options.warehouse))
    log.orderBy("started_at", ascending=False).show(options.rows, truncate=False)


def _show_job_report(spark: SparkSession, options: Namespace) -> None:
    """Print job status and run history, with delays, durations and costs."""
    log = filter_by_job(
        read_run_log(Warehouse(spark, options.warehouse)),
        options.owner,
        options.job_name,
    )
    for report in (run_status, run_history):
        report(log).show(options.rows, truncate=80)


def _show_usage_report(spark: SparkSession, options: Namespace) -> None:
    """Print what each run added to the tables, with its duration, job count and rows processed."""
    log = filter_by_job(
        read_run_log(Warehouse(spark, options.warehouse)),
        options.owner,
        options.job_name,
    )
    summarize_run_usage(log).show(options.rows, truncate=80)


def _compact_history(spark: SparkSession, options: Namespace) -> None:
    """Partition an adopted history by day, and compact the folders of each day."""
    folders_before, folders_after, rows_written = compact_history(
        Warehouse(spark, options.warehouse)
    )
    print(
        f"{folders_before} folders became {folders_after}, {rows_written} rows written"
    )


def _list_unused_folders(spark: SparkSession, options: Namespace) -> None:
    """Print the folders of old versions and failed runs, which can be deleted."""
    for folder in Warehouse(spark, options.warehouse).unused_folders(options.keep):
        print(folder)


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Print or save the result of a named query."""
    query = get_named_queries().get(options.name)
    if query is None:
        raise SessionbookError(f"there is no query named {options.name}")
    _output_result(
        query(spark, options.input, **_select_kwargs(query, options)), options
    )


_CLOCK_OPTIONS = "--run-time --silence-days"
_JOB_OPTIONS = "--owner --job-name"
_COMMANDS = {
    "create-tables": (_create_tables, "warehouse"),
    "import-tables": (_import_tables, "input warehouse"),
    "adopt-tables": (_adopt_tables, "input warehouse"),
    "initial-load": (
        _run_initial_load,
        f"input warehouse {_CLOCK_OPTIONS} --incremental --strict",
    ),
    "daily": (
        _run_daily,
        f"input warehouse {_CLOCK_OPTIONS} --incremental --strict {_JOB_OPTIONS} --planned-time",
    ),
    "repair": (_repair, f"input warehouse {_CLOCK_OPTIONS}"),
    "restore-history": (_restore_history, f"input warehouse {_CLOCK_OPTIONS}"),
    "backfill": (_backfill, "input warehouse first_day last_day --silence-days"),
    "rebuild": (_rebuild, f"input warehouse {_CLOCK_OPTIONS} --rows"),
    "store-feed": (_store_feed, "input warehouse feed"),
    "withdraw-day": (_delete_feed_day, "warehouse feed day"),
    "retain-feeds": (_apply_feed_retention, "input warehouse cutoff"),
    "stream": (
        _stream,
        f"job input warehouse {_CLOCK_OPTIONS} {_JOB_OPTIONS} --interval --files-per-batch",
    ),
    "name-tables": (_register_catalog_tables, "warehouse database"),
    "sql": (_run_sql, "input statement --save --rows"),
    "build-lookup": (_build_lookup, "input store"),
    "refresh-lookup": (_refresh_lookup, "input store"),
    "lookup": (_run_lookup, "store table security --board --key --save --rows"),
    "run-log": (_show_run_log, "warehouse --rows"),
    "job-report": (_show_job_report, f"warehouse {_JOB_OPTIONS} --rows"),
    "usage-report": (_show_usage_report, f"warehouse {_JOB_OPTIONS} --rows"),
    "compact-history": (_compact_history, "warehouse"),
    "unused-folders": (_list_unused_folders, "warehouse --keep"),
    "query": (
        _run_query,
        f"name input {_CLOCK_OPTIONS} {_JOB_OPTIONS} --day --instant --security --board --feed"
        " --output --save --rows",
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code for the scheduler."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:31} {getdoc(query)}")
        return 0
    handler, _ = _COMMANDS[options.command]
    try:
        handler(start_spark(f"sessionbook {options.command}"), options)
    except SessionbookError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="sessionbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=getdoc(handler), description=getdoc(handler)
        )
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("list", help="Print the named queries.")
    return parser


def _clock(options: Namespace) -> RunClock:
    return RunClock(
        options.run_time or datetime.now(timezone.utc), options.silence_days
    )


def _select_kwargs(func: Callable, options: Namespace) -> dict[str, object]:
    """Return the provided options and clock defaults that match the function's parameters."""
    clock = _clock(options)
    provided = {
        name: value for name, value in vars(options).items() if value is not None
    }
    settings = {
        "clock": clock,
        "day": clock.run_day,
        "instant": clock.run_time,
        **provided,
    }
    return {
        name: settings[name] for name in signature(func).parameters if name in settings
    }


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)


def _print_run(run: RunResult) -> None:
    print(f"{run.job} of {run.run_time}")
    for step in run.steps:
        print(
            f"  {step.step_name}: {step.source_rows} sessions, {step.matched_rows} matched,"
            f" {step.inserted_rows} rows inserted, {step.rows_after} rows now"
        )

"""Named, read-only queries for the steps of the daily run. Each reads a folder of tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sessionbook.clock import DEFAULT_CLOCK, RunClock
from sessionbook.register.bounds import session_bounds
from sessionbook.register.merge import plan_merge, find_rows_to_archive
from sessionbook.register.source import build_session_source
from sessionbook.schemas import (
    BOND,
    BOND_FEEDS,
    FEEDS,
    SESSION_COLUMNS,
    SHARE,
    SHARE_FEEDS,
)
from sessionbook.sources.tables import Tables


def bond_session_source(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return one row per bond session with listing attributes, closed on maturity or inactivity."""
    return _build_sessions(Tables(spark, folder), clock, BOND_FEEDS).select(
        *SESSION_COLUMNS
    )


def share_session_source(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return one row per share session with listing attributes, closed on inactivity."""
    return _build_sessions(Tables(spark, folder), clock, SHARE_FEEDS).select(
        *SESSION_COLUMNS
    )


def bond_history_capture(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return closed, unmatured rows to archive because the feed maturity and last day differ."""
    tables = Tables(spark, folder)
    bounds = session_bounds(tables.feeds(BOND_FEEDS))
    return find_rows_to_archive(tables.register(), bounds, BOND, clock)


def share_history_capture(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return closed rows to archive because their session has reappeared in the share feeds."""
    tables = Tables(spark, folder)
    bounds = session_bounds(tables.feeds(SHARE_FEEDS))
    return find_rows_to_archive(tables.register(), bounds, SHARE, clock)


def _build_sessions(
    tables: Tables, clock: RunClock, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    return build_session_source(
        session_bounds(tables.feeds(feeds)), tables.listings(), clock
    )


def _build_merge_plan(tables: Tables, clock: RunClock) -> DataFrame:
    return plan_merge(tables.register(), _build_sessions(tables, clock), clock)

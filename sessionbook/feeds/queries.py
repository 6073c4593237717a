"""Named queries on feed rows. Any tables are written to ``output``, or to a new shared folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sessionbook.clock import DEFAULT_CLOCK
from sessionbook.feeds import rows
from sessionbook.feeds.quarantine import QUARANTINED_ROWS, split_feeds
from sessionbook.feeds.retention import (
    ARCHIVED_ROWS,
    retain_feeds,
    count_rows_by_retention,
)
from sessionbook.feeds.store import find_affected_sessions, store_feed, withdraw_day
from sessionbook.operators.task_size import bounded_tasks
from sessionbook.schemas import BOND_FEEDS, FEEDS
from sessionbook.sources.lookup_store import build_lookup_store, summarize_store
from sessionbook.sources.scratch import get_output_warehouse
from sessionbook.sources.tables import Tables


def feed_union(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the raw rows of all five feeds to one table with a common schema."""
    return get_output_warehouse(spark, output).save(
        "pooled_feeds", _load_validated_feeds(spark, folder)
    )


def feed_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write valid and invalid feed rows separately, and return the invalid ones with their reasons."""
    published = split_feeds(
        get_output_warehouse(spark, output), _load_validated_feeds(spark, folder)
    )
    return published.read(QUARANTINED_ROWS)


def feed_compaction(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the feeds deduplicated to one row per session and day, keeping the latest correction."""
    feed_rows = _load_validated_feeds(spark, folder)
    with bounded_tasks(feed_rows):
        return get_output_warehouse(spark, output).save(
            "compacted_feeds", rows.compacted(feed_rows)
        )


def feed_rows_with_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return every feed row with the first day, last day and last trade date of its session."""
    return rows.with_session_bounds(Tables(spark, folder).feeds())


def first_day_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of each session's first day in each feed, including ties."""
    return rows.filter_first_day_rows(Tables(spark, folder).feeds())


def withdraw_feed_day(
    spark: SparkSession,
    folder: str,
    day: date = DEFAULT_CLOCK.days_back(2),
    output: str | None = None,
) -> DataFrame:
    """Delete a day from a stored copy of the main bond feed and list the session bounds that change."""
    warehouse = get_output_warehouse(spark, output)
    store_feed(warehouse, Tables(spark, folder), "bond_main")
    deleted_rows = withdraw_day(warehouse, "bond_main", day)
    return find_affected_sessions(
        Tables(spark, warehouse.folder.uri).feeds(BOND_FEEDS), deleted_rows
    )


def feed_retention(
    spark: SparkSession,
    folder: str,
    cutoff: date = DEFAULT_CLOCK.days_back(28),
    output: str | None = None,
) -> DataFrame:
    """Archive old feed rows that no session's bounds depend on, and count live and archived rows."""
    warehouse = get_output_warehouse(spark, output)
    archived = retain_feeds(warehouse, Tables(spark, folder), cutoff).read(
        ARCHIVED_ROWS
    )
    return count_rows_by_retention(
        Tables(spark, warehouse.folder.uri).feeds(), archived
    )


def security_lookup_store(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the feeds, register and history for lookups by security, and summarize the store."""
    store = get_output_warehouse(spark, output)
    build_lookup_store(store, Tables(spark, folder))
    return summarize_store(Tables(spark, store.folder.uri))


def _load_validated_feeds(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables(spark, folder)
    tables.require_columns(*FEEDS)
    return tables.feeds()

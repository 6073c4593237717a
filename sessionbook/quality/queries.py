"""Named data quality queries that run on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from sessionbook.clock import DEFAULT_CLOCK, RunClock
from sessionbook.feeds.quarantine import count_by_reason, invalid_rows
from sessionbook.quality import deliveries, keys, listings, register
from sessionbook.schemas import BOND_FEEDS, HISTORY, REGISTER
from sessionbook.sources.tables import Tables


def initial_load_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return session keys that an initial load would insert more than once without cleaning."""
    tables = Tables(spark, folder)
    return keys.find_initial_load_conflicts(tables.feeds(), tables.listings())


def feed_scope_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Return sessions found in multiple feeds, with their bounds per feed and per asset class."""
    return keys.find_keys_in_multiple_feeds(Tables(spark, folder).feeds())


def listing_quality_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return listings that are duplicated, conflicting, missing, unused or have inverted dates."""
    tables = Tables(spark, folder)
    return listings.find_listing_issues(tables.feeds(), tables.listings())


def session_listing_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each session key to its raw listing rows to expose missing listings and join fan-out."""
    tables = Tables(spark, folder)
    return listings.join_raw_listings(tables.feeds(), tables.listings())


def published_outside_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return securities published on a board outside all of their listing periods."""
    tables = Tables(spark, folder)
    return listings.count_publications_outside_listing(
        tables.feeds(), tables.listings()
    )


def feed_delivery_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows, sessions and late rows per feed and day, flagging missing and incomplete days."""
    return deliveries.check_delivery_completeness(Tables(spark, folder).feeds())


def session_missing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return sessions that were absent on days when their board was published."""
    return deliveries.missing_days(Tables(spark, folder).feeds())


def calendar_closures(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return board-wide gaps that incorrectly closed sessions, with the session count for each."""
    return deliveries.count_calendar_closures(Tables(spark, folder).feeds(), clock)


def feed_fault_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid rows per feed and validation rule, without quarantining them."""
    return count_by_reason(invalid_rows(Tables(spark, folder).feeds()))


def late_row_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report how rows that arrived after their daily run shift a session's first and last day."""
    return deliveries.measure_late_row_impact(Tables(spark, folder).feeds())


def register_audit(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return register rows with inconsistent dates or flags."""
    return register.find_inconsistencies(Tables(spark, folder).register(), clock)


def history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return history rows that are duplicated, orphaned or inconsistent with the register."""
    tables = Tables(spark, folder)
    return register.find_history_issues(tables.register(), tables.history())


def table_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of each register and history constraint, as a pre-import check."""
    tables = Tables(spark, folder)
    register_report_df = register.build_constraint_report(REGISTER, tables.register())
    return register_report_df.union(
        register.build_constraint_report(HISTORY, tables.history())
    )


def maturity_drift(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return bonds whose stored maturity date differs from the latest published one."""
    tables = Tables(spark, folder)
    return register.find_outdated_maturities(
        tables.register(), tables.feeds(BOND_FEEDS), clock
    )

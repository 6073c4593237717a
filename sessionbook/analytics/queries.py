"""Named analytics queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from sessionbook.analytics import estimates, identity, silence
from sessionbook.clock import DEFAULT_CLOCK, RunClock
from sessionbook.sources.tables import Tables


def session_activity_spells(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return each session's activity periods, split at inactivity gaps."""
    return silence.compute_activity_periods(Tables(spark, folder).feeds(), clock)


def silence_threshold_sensitivity(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Count closed sessions and false closures for inactivity thresholds of 1 to 30 days."""
    return silence.compute_threshold_sensitivity(Tables(spark, folder).feeds(), clock)


def session_survival_curve(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the session survival curve of each board, treating open sessions as censored."""
    return silence.compute_survival_curve(Tables(spark, folder).register(), clock)


def board_migrations(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Find securities that became inactive on one board and appeared on another within days."""
    return identity.detect_board_transfers(Tables(spark, folder).feeds(), clock)


def security_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each security code to the group of codes linked to it by shared issue ids."""
    return identity.group_linked_securities(Tables(spark, folder).feeds())


def attribute_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """List changes of name, type and maturity, which the register's first-day rule hides."""
    return identity.detect_attribute_changes(Tables(spark, folder).feeds())


def approx_distinct_securities(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct securities and sessions per board and month, with totals."""
    return estimates.estimate_distinct_securities(Tables(spark, folder).feeds())


def approx_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate arrival delays per feed and month, to evaluate the start time of the daily run."""
    return estimates.estimate_arrival_delays(Tables(spark, folder).feeds())


def approx_heavy_securities(spark: SparkSession, folder: str) -> DataFrame:
    """Find the securities that account for 1% or more of a feed's rows."""
    return estimates.find_heavy_hitters(Tables(spark, folder).feeds())

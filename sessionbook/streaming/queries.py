"""Named queries that run a streaming job on the available input files and return its result.

Jobs publish to ``output``, or to a new shared directory by default. When rerun with the same
``output``, they resume from the checkpoint and process only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sessionbook.clock import DEFAULT_CLOCK, RunClock
from sessionbook.plans.tables import import_tables_if_absent
from sessionbook.sources.scratch import get_output_warehouse
from sessionbook.sources.tables import Tables
from sessionbook.streaming import evening_match, ingest, monitors, status_events
from sessionbook.streaming.register_upsert import run_register_stream
from sessionbook.streaming.runner import FeedStream


def stream_feed_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest the feeds and count stored, quarantined and duplicate rows per feed and trading day."""
    stream = _stream(spark, folder, output)
    stream.run(ingest.start_ingest)
    return ingest.get_ingest_counts(stream.warehouse.latest())


def stream_session_bounds(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update and return each bond session's first day, last day and last deal."""
    stream = _stream(spark, folder, output)
    monitors.start_bond_bounds(stream).awaitTermination()
    return monitors.BOND_BOUNDS.read(stream.warehouse.latest())


def stream_board_day_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count incoming rows per board and trading day, broken down by listing status."""
    stream = _stream(spark, folder, output)
    monitors.start_board_day_counts(stream).awaitTermination()
    return monitors.BOARD_DAY_COUNTS.read(stream.warehouse.latest())


def stream_reopened_sessions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return alerts for sessions that are closed in the register but have received new rows."""
    stream = _stream(spark, folder, output)
    stream.run(monitors.start_reopening_alerts)
    return monitors.REOPENING_ALERTS.read(stream.warehouse.latest())


def stream_main_evening_match(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Match each evening bond publication to that day's main publication, or flag it as unmatched."""
    stream = _stream(spark, folder, output)
    stream.run(evening_match.start_evening_match)
    return evening_match.EVENING_MATCHES.read(stream.warehouse.latest())


def stream_status_events(
    spark: SparkSession,
    folder: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Return each share session's first-seen, close and reopen events up to the run day."""
    stream = _stream(spark, folder, output)
    status_events.start_status_events(stream, clock.silence_days).awaitTermination()
    status_events.run_status_checks(stream.warehouse, clock.run_day)
    events_df = status_events.read_status_events(stream.warehouse.latest())
    return events_df.filter(col("check_day") <= clock.run_day)


def stream_register_upsert(
    spark: SparkSession,
    folder: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Run the daily register upsert on the streaming feeds, starting from the stored tables."""
    stream = _stream(spark, folder, output)
    import_tables_if_absent(stream.warehouse, stream.inputs)
    run_register_stream(stream, clock)
    return Tables(spark, stream.warehouse_folder).register()


def _stream(spark: SparkSession, folder: str, output: str | None) -> FeedStream:
    return FeedStream(spark, folder, get_output_warehouse(spark, output).folder.uri)

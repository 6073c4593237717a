"""Record when a share session first appears, becomes inactive and reopens.

Session status is checked at the hour of the daily run, using ``loaded_at`` as event time. A row
keeps its session open from the first check after it arrives until its trading day is older than
the inactivity threshold. These periods can be merged in any order, so a session's events are the
only state required.

Each period's close event is stored in advance and acts as a timer: a later row postpones it, and
otherwise it becomes visible once its check has run. Batches therefore never need to process
inactive sessions.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, unix_date
from pyspark.sql.streaming import StreamingQuery

from sessionbook.clock import INACTIVITY_THRESHOLD_DAYS
from sessionbook.functions.times import first_run_day
from sessionbook.schemas import SESSION_KEY, SHARE_FEEDS
from sessionbook.sources.scratch import Scratch
from sessionbook.sources.warehouse import DraftVersion, Version, Warehouse
from sessionbook.streaming.keyed_table import KeyedTable
from sessionbook.streaming.runner import FeedStream, dated

_EVENTS = KeyedTable("status_events", SESSION_KEY)

# Warehouse metadata key: the date of the latest completed status check.
_CHECKED_UNTIL = "status_checked_until"


def start_status_events(
    stream: FeedStream, silence_days: int = INACTIVITY_THRESHOLD_DAYS
) -> StreamingQuery:
    """Start a stream that updates each batch's session events and advances the last checked date."""
    transform = dated(*SESSION_KEY, first_run_day("loaded_at").alias("check_day"), "dt")
    stage_batch = partial(_stage_batch, silence_days=silence_days)
    return stream.start(_EVENTS.name, SHARE_FEEDS, stage_batch, transform)


def run_status_checks(warehouse: Warehouse, until: date) -> None:
    """Complete the checks through ``until`` without waiting for later rows. The stream must be idle."""
    draft = warehouse.draft()
    _advance_checked_until(draft, until)
    draft.publish()


def read_status_events(version: Version) -> DataFrame:
    """Return the events from all completed status checks."""
    checked_until = lit(version.notes.get(_CHECKED_UNTIL)).cast("date")
    return (
        _EVENTS.read(version)
        .filter(col("check_day") <= checked_until)
        .drop("period_end")
    )


def _stage_batch(draft: DraftVersion, batch: DataFrame, silence_days: int) -> None:
    with Scratch(draft.spark) as scratch:
        arrivals_df = batch.groupBy(*SESSION_KEY, "check_day").agg(
            F.max("dt").alias("last_day")
        )
        arrivals_df = scratch.store(arrivals_df).withColumn(
            "period_end", col("last_day")
        )
        periods_df = arrivals_df
        if _EVENTS.name in draft.tables:
            periods_df = arrivals_df.unionByName(
                _EVENTS.read(draft, arrivals_df).select(*arrivals_df.columns)
            )
        _EVENTS.upsert(
            draft,
            _build_status_events(
                _merge_periods(periods_df, silence_days), silence_days
            ),
        )
        if pending_check_day := arrivals_df.agg(F.max("check_day")).first()[0]:
            _advance_checked_until(draft, pending_check_day - timedelta(days=1))


def _advance_checked_until(draft: DraftVersion, day: date) -> None:
    draft.notes[_CHECKED_UNTIL] = max(
        day.isoformat(), draft.notes.get(_CHECKED_UNTIL, "")
    )


def _merge_periods(periods_df: DataFrame, silence_days: int) -> DataFrame:
    """Merge consecutive periods unless a check between them would find the session closed.

    A period starts on ``check_day``. ``last_day`` is the latest trading day known at that point, and
    ``period_end`` is the latest seen over the whole period. There is at most one new and one stored
    period per session and check, so window partitions stay small.
    """
    session_window = Window.partitionBy(*SESSION_KEY).orderBy(unix_date("check_day"))
    max_prior_end = F.max("period_end").over(
        session_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_new_period = f"reach is null or check_day > reach + {silence_days + 1}"
    return (
        periods_df.withColumn("reach", max_prior_end)
        .withColumn(
            "start",
            F.max(expr(f"if({is_new_period}, check_day, null)")).over(session_window),
        )
        .groupBy(*SESSION_KEY, "start")
        .agg(
            expr("max(last_day) filter (where check_day = start) as last_day"),
            F.max("period_end").alias("period_end"),
        )
    )


def _build_status_events(periods_df: DataFrame, silence_days: int) -> DataFrame:
    """Build an open and a close event for each period.

    A period that is already inactive on arrival yields a single close event if it is the session's
    first period, and no events otherwise.
    """
    session_window = Window.partitionBy(*SESSION_KEY)
    close_day_expr = f"period_end + {silence_days + 1}"
    events_expr = f"""
        inline(if(
            opens,
            array(struct(start, 'open', last_day),
                  struct({close_day_expr} as start, 'closed', period_end as last_day)),
            array(struct(start, 'closed', last_day))
        )) as (check_day, session_state, last_day)"""
    return (
        periods_df.withColumn("opens", expr(f"start <= last_day + {silence_days}"))
        .withColumn("first_start", F.min("start").over(session_window))
        .filter("opens or start = first_start")
        .selectExpr(*SESSION_KEY, events_expr, "period_end")
        .withColumn("event_no", row_number().over(session_window.orderBy("check_day")))
        .select(
            *SESSION_KEY,
            "event_no",
            "check_day",
            "session_state",
            "last_day",
            "period_end",
        )
    )

"""Backfill share session suspensions that are absent from the history because of missed runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add

from sessionbook.clock import RunClock
from sessionbook.functions.times import due_time
from sessionbook.functions.validity import is_valid
from sessionbook.operators.day_sets import collect_days_by_key
from sessionbook.operators.joins import salted_join
from sessionbook.schemas import SESSION_KEY

# Columns recoverable from the feeds and the register; past listing attributes cannot be restored.
RESTORED_COLUMNS = (
    "register_id",
    *SESSION_KEY,
    "shortname",
    "typecode",
    "begin_session_date",
    "end_session_date",
    "max_dayoftrade",
    "add_date",
    "update_date",
    "dt",
)
SUSPENSION_KEY = ("register_id", "end_session_date")


def find_missing_suspensions(
    register: DataFrame, history: DataFrame, share_rows: DataFrame, clock: RunClock
) -> DataFrame:
    """Return a history row, without an id, for each suspension missing from the history.

    A suspension is a gap longer than ``clock.silence_days`` between two valid publications before
    the run day. It is included only if the register row already covers the resumption; later ones
    are left to the daily run. ``update_date`` is the time of the run that would have closed the
    session, and ``dt`` is the time of the first run after the session resumed.
    """
    valid_rows = share_rows.filter(is_valid() & (col("dt") < clock.run_day))
    day_pairs_sql = "zip_with(days, slice(days, 2, size(days)), (a, b) -> struct(a as last, b as back))"
    gaps_sql = f"filter({day_pairs_sql}, step -> datediff(step.back, step.last) > {clock.silence_days})"
    gaps = collect_days_by_key(valid_rows, SESSION_KEY).selectExpr(
        *SESSION_KEY, f"{gaps_sql} as pauses"
    )
    history_values = {
        "register_id": col("id"),
        "end_session_date": col("last"),
        "max_dayoftrade": col("last"),
        "update_date": due_time(date_add("last", clock.silence_days)),
        "dt": due_time("back"),
    }
    return (
        salted_join(register, gaps, SESSION_KEY)
        .selectExpr("*", "inline(pauses)")
        .filter("back <= max_dayoftrade")
        .withColumns(history_values)
        .join(
            history.select(*SUSPENSION_KEY).distinct(), [*SUSPENSION_KEY], "left_anti"
        )
        .select(*RESTORED_COLUMNS)
    )

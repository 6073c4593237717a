"""Detail and summary reports on the current state of the register."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping_id,
    unix_micros,
)

from sessionbook.clock import RunClock, start_of_day
from sessionbook.functions.times import is_on_utc_day
from sessionbook.operators.joins import join_on
from sessionbook.operators.ranking import rank_by_day, rank_by_number
from sessionbook.schemas import (
    EVENING_SESSION,
    LISTING_KEY,
    MAIN_SESSION,
    MORNING_SESSION,
    RESULTS_SESSION,
    SESSION_KEY,
)

# Lookback periods, in days, for recently updated rows and recently matured bonds.
RECENT_UPDATE_DAYS = 2
RECENT_MATURITY_DAYS = 5

SESSION_OR_RESULTS = f"coalesce(tradingsession, {RESULTS_SESSION})"


def filter_updated_on(df: DataFrame, day: date) -> DataFrame:
    """Return the register or history rows whose ``update_date`` is on ``day``, newest first."""
    return df.filter(is_on_utc_day("update_date", day)).orderBy(
        desc("update_date"), "id"
    )


def rank_updates(df: DataFrame, day: date) -> DataFrame:
    """Return the rows of ``filter_updated_on`` with a ``sort_rank``; equal timestamps tie."""
    updated = df.filter(is_on_utc_day("update_date", day))
    ranked = rank_by_number(
        updated, unix_micros("update_date"), "sort_rank", descending=True
    )
    return ranked.orderBy("sort_rank", "id")


def rank_open_maturing_sessions(register: DataFrame, clock: RunClock) -> DataFrame:
    """Rank recently updated open rows with a recent or future maturity date, earliest first."""
    is_maturing = col("matdate") > clock.days_back(RECENT_MATURITY_DAYS)
    sessions = _filter_recently_updated_open(register, clock).filter(is_maturing)
    return rank_by_day(sessions, "matdate", "sort_rank").orderBy("sort_rank", "id")


def find_open_without_maturity(
    register: DataFrame, bond_rows: DataFrame, clock: RunClock
) -> DataFrame:
    """Return recently updated open rows with no maturity; ``in_bond_feed`` flags perpetuals."""
    sessions = _filter_recently_updated_open(register, clock).filter("matdate is null")
    bond_keys = bond_rows.selectExpr(*SESSION_KEY, "true as in_bond_feed").distinct()
    return join_on(sessions, bond_keys, SESSION_KEY, "left").fillna(
        False, "in_bond_feed"
    )


def get_admission_dates(register: DataFrame) -> DataFrame:
    """Return each session's first day, mapping legacy null sessions to the results session."""
    min_begin = "min(begin_session_date)"
    return (
        register.withColumn("numbered", col("tradingsession").isNotNull())
        .withColumn("tradingsession", expr(SESSION_OR_RESULTS))
        .groupBy(*SESSION_KEY)
        .agg(
            expr(f"{min_begin} as begin_session_date"),
            expr("count(*) as register_rows"),
            expr(
                f"not {min_begin} <=> {min_begin} filter (where numbered) as from_null_session"
            ),
        )
    )


def build_admission_matrix(register: DataFrame) -> DataFrame:
    """Pivot admission dates by trading session per security and board, adding any end date."""
    pivot_columns = {
        "morning_from": MORNING_SESSION,
        "main_from": MAIN_SESSION,
        "evening_from": EVENING_SESSION,
        "results_from": RESULTS_SESSION,
    }
    return register.groupBy(*LISTING_KEY).agg(
        *(
            expr(
                f"min(if({SESSION_OR_RESULTS} = {session}, begin_session_date, null)) as {name}"
            )
            for name, session in pivot_columns.items()
        ),
        expr("count(*) as session_count"),
        expr("count_if(end_session_date is null) as open_count"),
        expr(
            "if(any(end_session_date is null), null, max(end_session_date)) as ended_on"
        ),
    )


def summary(register: DataFrame, clock: RunClock) -> DataFrame:
    """Count open, matured and inactive sessions over a cube of board, type and trading session."""
    is_closed = col("end_session_date").isNotNull()
    dimensions = ["boardid", "typecode", "tradingsession"]
    counts = {
        "session_count": F.count("*"),
        "security_count": count_distinct("securityid"),
        "open_count": count_if(~is_closed),
        "matured_count": count_if(is_closed & (col("matdate") < clock.run_day)),
    }
    return (
        register.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .select("rolled_up", *dimensions, *counts)
        .withColumn("silent_count", expr("session_count - open_count - matured_count"))
    )


def count_running_sessions(register: DataFrame) -> DataFrame:
    """Count opened, closed and active sessions per board, trading session and day.

    Only days on which a session begins or ends are returned. A session counts as active on both
    its first and its last day.
    """
    group_columns = ["boardid", "tradingsession"]
    cumulative_window = Window.partitionBy(*group_columns).orderBy("calendar_day")
    events_sql = "stack(2, begin_session_date, true, end_session_date, false) as (calendar_day, begins)"
    return (
        register.filter(
            "begin_session_date <= coalesce(end_session_date, begin_session_date)"
        )
        .selectExpr(*group_columns, events_sql)
        .filter("calendar_day is not null")
        .groupBy(*group_columns, "calendar_day")
        .agg(expr("count_if(begins) as begun"), expr("count_if(not begins) as ended"))
        .withColumn(
            "running",
            F.sum(expr("begun - ended")).over(cumulative_window) + col("ended"),
        )
    )


def _filter_recently_updated_open(register: DataFrame, clock: RunClock) -> DataFrame:
    cutoff = start_of_day(clock.days_back(RECENT_UPDATE_DAYS))
    return register.filter("end_session_date is null").filter(
        col("update_date") > cutoff
    )

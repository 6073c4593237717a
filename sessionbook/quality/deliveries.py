"""Detect missing, incomplete and late deliveries, which can make active sessions look inactive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    last,
    lit,
    row_number,
    when,
)

from sessionbook.clock import RunClock
from sessionbook.functions.labels import first_matching_label
from sessionbook.functions.times import due_time, is_late, seconds_between
from sessionbook.functions.validity import is_valid
from sessionbook.operators.day_sets import collect_days_by_key, gaps, count_keys_per_day
from sessionbook.operators.joins import join_on, small_lookup_join
from sessionbook.register.bounds import session_bounds
from sessionbook.schemas import CLASS_SESSION_KEY, FEED_SESSION_KEY, FEEDS, SESSION_KEY
from sessionbook.sources.scratch import materialize_for_session

_BOARD_KEY = ("feed", "boardid")
_DELIVERY_CHECKS = {
    "missing": "row_count = 0",
    "short": "key_count * 2 < previous_keys",
}


def check_delivery_completeness(feed_df: DataFrame) -> DataFrame:
    """Compare each feed with its previous delivery, for every day on which any feed has data."""
    row_counts_df = (
        feed_df.filter("dt is not null")
        .groupBy("feed", "dt")
        .agg(count("*").alias("row_count"), count_if(is_late()).alias("late_rows"))
    )
    key_counts_df = count_keys_per_day(feed_df, FEED_SESSION_KEY, ["feed"])
    count_cols = ("row_count", "key_count", "late_rows")
    prior_days_window = (
        Window.partitionBy("feed")
        .orderBy("dt")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Explode the counts across all feeds and sum only each feed's own, to zero-fill missing days.
    return (
        row_counts_df.unionByName(key_counts_df, allowMissingColumns=True)
        .withColumnRenamed("feed", "origin")
        .withColumn("feed", explode(lit(list(FEEDS))))
        .groupBy("feed", "dt")
        .agg(
            *(
                expr(f"sum(if(feed = origin, nvl({name}, 0), 0)) as {name}")
                for name in count_cols
            )
        )
        .withColumn(
            "previous_keys",
            last(expr("nullif(key_count, 0)"), True).over(prior_days_window),
        )
        .withColumn("verdict", first_matching_label(_DELIVERY_CHECKS, "ok"))
    )


def missing_days(feed_df: DataFrame) -> DataFrame:
    """Count, per feed and session, the days the session was absent while its board was published.

    Each board's publication days are mapped to consecutive dates, so any remaining gap within a
    session is a run of missing days.
    """
    dated_df = feed_df.filter("dt is not null").select(*FEED_SESSION_KEY, "dt")
    day_index = row_number().over(Window.partitionBy(*_BOARD_KEY).orderBy("dt"))
    calendar_df = materialize_for_session(
        dated_df.select(*_BOARD_KEY, "dt")
        .distinct()
        .withColumn("board_day", date_from_unix_date(day_index))
    )
    reindexed_df = small_lookup_join(dated_df, calendar_df, [*_BOARD_KEY, "dt"])
    span_expr = "datediff(element_at(days, -1), days[0]) + 1"
    sessions_df = (
        collect_days_by_key(
            reindexed_df.withColumn("dt", col("board_day")), FEED_SESSION_KEY
        )
        .filter(f"{span_expr} > size(days)")
        .withColumn("gaps", gaps("days"))
        .selectExpr(
            *FEED_SESSION_KEY,
            f"{span_expr} as expected_days",
            f"{span_expr} - size(days) as missing_days",
            "array_max(gaps) - 1 as longest_run",
            "element_at(days, int(array_position(gaps, array_max(gaps)))) + 1 as board_day",
        )
    )
    date_lookup_df = calendar_df.withColumnRenamed("dt", "run_from")
    return small_lookup_join(
        sessions_df, date_lookup_df, [*_BOARD_KEY, "board_day"]
    ).drop("board_day")


def count_calendar_closures(feed_df: DataFrame, clock: RunClock) -> DataFrame:
    """Count sessions closed for inactivity even though they missed no publication day of the board.

    This happens when holidays or missing deliveries combine with a weekend into a board-wide gap.
    As in the daily run, only valid rows count and the feeds of an asset class are combined.
    ``next_day`` is null for a gap that extends to the run day. Bonds that had matured by the run
    that first found them inactive are excluded, because maturity takes precedence.
    """
    board_key = ("asset_class", "boardid")
    inactivity_gaps_expr = f"""
        filter(
            transform(days, (day, i) -> struct(day as last_day, get(days, i + 1) as next_day)),
            gap -> datediff(nvl(gap.next_day, date '{clock.run_day}'), gap.last_day)
                > {clock.silence_days})"""
    valid_df = feed_df.filter(is_valid())
    # A future-dated row keeps its own session open but does not end a board-wide gap.
    up_to_run_day_df = valid_df.filter(col("dt") <= clock.run_day)
    session_gaps_df, board_gaps_df = (
        collect_days_by_key(df, key_cols).selectExpr(
            *key_cols, f"inline({inactivity_gaps_expr})"
        )
        for df, key_cols in (
            (valid_df, CLASS_SESSION_KEY),
            (up_to_run_day_df, board_key),
        )
    )
    maturities_df = session_bounds(feed_df).select(*CLASS_SESSION_KEY, "matdate")
    closure_counts_df = (
        join_on(session_gaps_df, maturities_df, CLASS_SESSION_KEY)
        .filter(
            f"matdate is null or datediff(matdate, last_day) > {clock.silence_days + 1}"
        )
        .groupBy(board_gaps_df.columns)
        .agg(count("*").alias("session_count"))
    )
    return join_on(closure_counts_df, board_gaps_df, board_gaps_df.columns)


def measure_late_row_impact(feed_df: DataFrame) -> DataFrame:
    """Compare each affected session's first and last day with and without its late rows."""
    on_time_day = when(~is_late(), col("dt"))
    return (
        feed_df.filter("dt is not null")
        .groupBy(*SESSION_KEY)
        .agg(
            count_if(is_late()).alias("late_rows"),
            F.max(seconds_between(due_time("dt"), "loaded_at")).alias(
                "worst_delay_seconds"
            ),
            F.min("dt").alias("first_day"),
            F.max("dt").alias("last_day"),
            F.min(on_time_day).alias("timely_first_day"),
            F.max(on_time_day).alias("timely_last_day"),
        )
        .filter("late_rows > 0")
        .selectExpr(
            "*",
            "not (first_day <=> timely_first_day and last_day <=> timely_last_day) as bounds_moved",
        )
    )

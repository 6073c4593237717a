"""Analysis of inactivity gaps and session durations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, datediff, desc, exp, expr, lit, when

from sessionbook.clock import RunClock
from sessionbook.operators.day_sets import collect_days_by_key, gaps
from sessionbook.schemas import CLASS_SESSION_KEY, SESSION_KEY


def compute_activity_periods(feed_rows: DataFrame, clock: RunClock) -> DataFrame:
    """Split each session's days into activity periods at gaps above the inactivity threshold."""
    start_indices_sql = f"""
        filter(sequence(0, size(days) - 1),
               i -> i = 0 or datediff(days[i], get(days, i - 1)) > {clock.silence_days})"""
    periods_sql = """
        transform(starts, (start, n) ->
            struct(n + 1 as spell_no, start, coalesce(get(starts, n + 1), size(days)) as stop))"""
    return (
        collect_days_by_key(feed_rows, SESSION_KEY)
        .withColumns({"starts": expr(start_indices_sql), **clock.columns()})
        .selectExpr("*", f"inline({periods_sql})")
        .selectExpr(
            *SESSION_KEY,
            "spell_no",
            "days[start] as first_day",
            "days[stop - 1] as last_day",
            "stop - start as day_count",
            "datediff(days[start], get(days, start - 1)) as gap_days",
            "stop = size(days) and days[stop - 1] >= silent_before as is_open",
        )
    )


def compute_threshold_sensitivity(
    feed_rows: DataFrame, clock: RunClock, max_days: int = 30
) -> DataFrame:
    """Count closed sessions and reopenings for each board and inactivity threshold.

    Sessions are pre-aggregated by gap length, so only those counts, not the sessions, are exploded
    across the thresholds.
    """
    board_key = ["asset_class", "boardid"]
    gaps_sql = """
        concat(
            array(struct('current' as kind, datediff(run_day, element_at(days, -1)) as length),
                  struct('longest' as kind, array_max(gaps) as length)),
            transform(filter(gaps, gap -> gap > 1),
                      gap -> struct('past' as kind, gap as length)))"""

    def count_above_threshold(kind: str) -> str:
        return f"sum(if(kind = '{kind}' and length > silence_days, count, 0))"

    return (
        collect_days_by_key(feed_rows, CLASS_SESSION_KEY)
        .withColumns({"gaps": gaps("days"), **clock.columns()})
        .selectExpr(*board_key, f"inline({gaps_sql})")
        .groupBy(*board_key, "kind", "length")
        .count()
        .selectExpr("*", f"explode(sequence(1, {max_days})) as silence_days")
        .groupBy(*board_key, "silence_days")
        .agg(
            expr("sum(if(kind = 'current', count, 0)) as session_count"),
            expr(f"{count_above_threshold('current')} as closed_sessions"),
            expr(f"{count_above_threshold('past')} as reopenings"),
            expr(f"{count_above_threshold('longest')} as reopened_sessions"),
        )
    )


def compute_survival_curve(register: DataFrame, clock: RunClock) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of session durations for each board.

    Open sessions are right-censored at the run day.
    """
    last_day = coalesce("end_session_date", lit(clock.run_day))
    duration = datediff(last_day, "begin_session_date")
    board_window = Window.partitionBy("boardid")
    log_survival = F.sum(expr("log1p(-ended / at_risk)")).over(
        board_window.orderBy("duration_days")
    )
    return (
        register.groupBy("boardid", duration.alias("duration_days"))
        .agg(count("*").alias("sessions"), count("end_session_date").alias("ended"))
        .filter("duration_days >= 0")
        .withColumn(
            "at_risk",
            F.sum("sessions").over(board_window.orderBy(desc("duration_days"))),
        )
        .filter("ended > 0")
        .select(
            "boardid",
            "duration_days",
            "at_risk",
            "ended",
            when(expr("ended < at_risk"), exp(log_survival))
            .otherwise(0.0)
            .alias("survival"),
        )
    )

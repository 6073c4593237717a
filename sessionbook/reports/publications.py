"""Reports on the feed rows published for each session."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, expr, lit

from sessionbook.clock import RunClock
from sessionbook.functions.labels import first_matching_label
from sessionbook.operators.day_sets import collect_days_by_key
from sessionbook.operators.ranking import rank_by_day
from sessionbook.register.bounds import day_bound_aggregates
from sessionbook.reports.register import SESSION_OR_RESULTS
from sessionbook.schemas import SESSION_KEY


def summarize_perpetual_activity(bond_rows: DataFrame, clock: RunClock) -> DataFrame:
    """Classify sessions that never had a maturity date by publication and trading activity."""
    activity_rules = {
        "silent": f"silent_days > {clock.silence_days}",
        "never_traded": "idle_days is null",
        "idle": f"idle_days > {clock.silence_days}",
    }
    run_day = lit(clock.run_day)
    return (
        bond_rows.filter("dt is not null")
        .groupBy(*SESSION_KEY)
        .agg(*day_bound_aggregates(), expr("every(matdate is null) as perpetual"))
        .filter("perpetual")
        .select(
            *SESSION_KEY,
            "max_dayoftrade",
            "max_lasttradedate",
            datediff(run_day, "max_dayoftrade").alias("silent_days"),
            datediff(run_day, "max_lasttradedate").alias("idle_days"),
        )
        .withColumn("activity", first_matching_label(activity_rules, "active"))
    )


def trading_days(feed_rows: DataFrame) -> DataFrame:
    """Return each session's sorted days, mapping legacy null sessions to the results session."""
    normalized = feed_rows.withColumn("tradingsession", expr(SESSION_OR_RESULTS))
    return collect_days_by_key(normalized, SESSION_KEY).selectExpr(
        *SESSION_KEY,
        "days as trading_days",
        "size(days) as day_count",
        "days[0] as first_day",
        "element_at(days, -1) as last_day",
    )


def trace(
    history: DataFrame,
    register: DataFrame,
    feed_rows: DataFrame,
    security: str,
    board: str,
) -> DataFrame:
    """Union a security's history rows on all boards with its register and feed rows on one board.

    Feed rows are ranked by trading day, latest first.
    """
    security_filter = col("securityid") == security
    listing_filter = security_filter & (col("boardid") == board)

    def select_trace_columns(
        df: DataFrame, origin: str, timestamp_column: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{origin}' as origin",
            "id as row_id",
            *SESSION_KEY,
            "shortname",
            "begin_session_date",
            "end_session_date",
            "max_dayoftrade as trading_day",
            f"{timestamp_column} as recorded_at",
        )

    feed_trace = feed_rows.filter(listing_filter).selectExpr(
        "'feed' as origin",
        *SESSION_KEY,
        "shortname",
        "dt as trading_day",
        "loaded_at as recorded_at",
    )
    ranked = rank_by_day(feed_trace, "trading_day", "sort_rank", descending=True)
    return (
        select_trace_columns(history.filter(security_filter), "history", "dt")
        .union(
            select_trace_columns(
                register.filter(listing_filter), "register", "update_date"
            )
        )
        .unionByName(ranked, allowMissingColumns=True)
    )

"""Aggregate feed rows into one row per asset class and session."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr

from sessionbook.functions.labels import all_matching_labels
from sessionbook.functions.times import decode_loaded_at, publication_sort_key
from sessionbook.functions.validity import is_valid
from sessionbook.schemas import ATTRIBUTES, CLASS_SESSION_KEY, FEEDS

DAY_BOUNDS = {
    "begin_session_date": "min(dt)",
    "max_dayoftrade": "max(dt)",
    "max_lasttradedate": "max(lasttradedate)",
}
BOUND_COLUMNS = (*ATTRIBUTES, *DAY_BOUNDS)

_FEED_BITS = {feed: 1 << position for position, feed in enumerate(FEEDS)}


def day_bound_aggregates() -> list[Column]:
    """Return the aggregate expressions for a session's first day, last day and last trade date."""
    return [expr(f"{agg_expr} as {name}") for name, agg_expr in DAY_BOUNDS.items()]


def session_bounds(feed_df: DataFrame) -> DataFrame:
    """Aggregate valid feed rows into each session's date bounds and first-row attributes.

    The first row is chosen by ascending day, load time, name, type and maturity, with nulls last.
    ``first_loaded_at`` is its load time; ``feed_bits`` is a bitmask of the session's feeds.
    """
    return merge_bounds(partial_bounds(feed_df.filter(is_valid())))


def partial_bounds(feed_df: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Pre-aggregate date bounds by session, attribute values and any extra grouping columns.

    Selecting a row by string columns requires a sort. This step uses only hash aggregation and
    leaves few rows to sort.
    """
    when_clauses = " ".join(
        f"when '{feed}' then {bit}" for feed, bit in _FEED_BITS.items()
    )
    return (
        feed_df.withColumn("feed_bits", expr(f"case feed {when_clauses} end"))
        .groupBy(*CLASS_SESSION_KEY, *ATTRIBUTES, *extra_group_cols)
        .agg(
            *day_bound_aggregates(),
            F.min(publication_sort_key()).alias("first_loaded_at"),
            bit_or("feed_bits").alias("feed_bits"),
        )
        .withColumn(
            "first_loaded_at", decode_loaded_at("first_loaded_at", "begin_session_date")
        )
    )


def decode_feed_bits(bitmask_col: str) -> Column:
    """Decode a ``feed_bits`` bitmask into an array of feed names."""
    return all_matching_labels(
        {feed: f"{bitmask_col} & {bit} != 0" for feed, bit in _FEED_BITS.items()}
    )


def merge_bounds(bounds_df: DataFrame) -> DataFrame:
    """Merge partial or complete bounds into one row per session. Duplicate rows have no effect."""
    nulls_last_order = ", ".join(f"{name} is null, {name}" for name in ATTRIBUTES)
    return (
        bounds_df.groupBy(*CLASS_SESSION_KEY)
        .agg(
            expr(
                f"min(struct(begin_session_date, first_loaded_at, {nulls_last_order})) as first_row"
            ),
            expr("max(max_dayoftrade) as max_dayoftrade"),
            expr("max(max_lasttradedate) as max_lasttradedate"),
            expr("bit_or(feed_bits) as feed_bits"),
        )
        .selectExpr(
            *CLASS_SESSION_KEY,
            *(f"first_row.{name}" for name in (*ATTRIBUTES, "begin_session_date")),
            "max_dayoftrade",
            "max_lasttradedate",
            "first_row.first_loaded_at",
            "feed_bits",
        )
    )

"""Detect duplicate session keys in the feeds and listings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, every, expr, inline

from sessionbook.functions.labels import any_condition_matches
from sessionbook.functions.validity import is_valid
from sessionbook.operators.day_sets import aggregate_first_day
from sessionbook.operators.joins import join_on
from sessionbook.register.source import with_listing_attributes
from sessionbook.schemas import (
    ASSET_CLASSES,
    CLASS_SESSION_KEY,
    FEED_SESSION_KEY,
    FEEDS,
    LISTING_KEY,
    MAX_STORED_MAGNITUDE,
    SESSION_KEY,
)

# Invalid values only matter for inserts, because updates never write them.
_SOURCE_CHECKS = {
    "first_day_tie": "first_day_rows > 1",
    "listing_repeated": "listing_rows > 1",
    "invalid_value": "not valid and stored is null",
}
_INITIAL_LOAD_CHECKS = {
    "first_day_tie": "first_day_rows > 1",
    "several_feeds": "feeds > 1",
    "listing_repeated": "listing_rows > 1",
    "invalid_value": "not valid or invalid_flag",
}


def find_source_violations(
    feed_df: DataFrame, listings_df: DataFrame, register_df: DataFrame
) -> DataFrame:
    """Return sessions per asset class that need cleaning before a merge, with a flag per check."""
    first_days_df = aggregate_first_day(
        feed_df, CLASS_SESSION_KEY, first_day_rows=count("*"), valid=every(is_valid())
    )
    existing_keys_df = register_df.selectExpr(*SESSION_KEY, "true as stored").distinct()
    return (
        join_on(
            with_listing_attributes(first_days_df, listings_df),
            existing_keys_df,
            SESSION_KEY,
            "left",
        )
        .filter(any_condition_matches(_SOURCE_CHECKS))
        .selectExpr(
            *CLASS_SESSION_KEY,
            *(f"{condition} as {check}" for check, condition in _SOURCE_CHECKS.items()),
        )
    )


def find_initial_load_violations(
    feed_df: DataFrame, listings_df: DataFrame
) -> DataFrame:
    """Return sessions per feed that need cleaning before an initial load, with a flag per check."""
    max_magnitude = MAX_STORED_MAGNITUDE["is_traded"]
    listing_stats_df = listings_df.groupBy(*LISTING_KEY).agg(
        expr("count(*) as listing_rows"),
        expr(
            f"any(is_traded not between -{max_magnitude} and {max_magnitude}) as invalid_flag"
        ),
    )
    # After aggregation each key has at most one row per feed, so window partitions stay small.
    first_days_df = aggregate_first_day(
        feed_df, FEED_SESSION_KEY, first_day_rows=count("*"), valid=every(is_valid())
    ).withColumn("feeds", count("*").over(Window.partitionBy(*SESSION_KEY)))
    flag_exprs = (
        f"({condition}) is true as {check}"
        for check, condition in _INITIAL_LOAD_CHECKS.items()
    )
    return (
        join_on(first_days_df, listing_stats_df, LISTING_KEY, "left")
        .filter(any_condition_matches(_INITIAL_LOAD_CHECKS))
        .selectExpr(*FEED_SESSION_KEY, *flag_exprs)
    )


def count_source_violations(violations_df: DataFrame) -> DataFrame:
    """Count the sessions failing each check per asset class or feed, including zero counts."""
    group_col, *check_cols = violations_df.drop(*SESSION_KEY).columns
    count_exprs = ", ".join(
        f"struct('{group}' as {group_col}, '{check}' as fault,"
        f" count_if({group_col} = '{group}' and {check}) as faulty_keys)"
        for group in (FEEDS if group_col == "feed" else ASSET_CLASSES)
        for check in check_cols
    )
    return violations_df.selectExpr(f"array({count_exprs}) as counts").select(
        inline("counts")
    )


def find_initial_load_conflicts(
    feed_df: DataFrame, listings_df: DataFrame
) -> DataFrame:
    """Return the keys an initial load would duplicate without cleaning, with their insert counts.

    Each feed's first-day rows would be inserted once per matching listing row.
    """
    sessions_df = (
        aggregate_first_day(feed_df, FEED_SESSION_KEY, rows=count("*"))
        .groupBy(*SESSION_KEY)
        .agg(expr("int(count(*)) as feed_count"), F.sum("rows").alias("first_day_rows"))
    )
    return (
        with_listing_attributes(sessions_df, listings_df)
        .selectExpr(
            *sessions_df.columns,
            "listing_rows",
            "first_day_rows * greatest(listing_rows, 1) as insert_rows",
        )
        .filter("insert_rows > 1")
    )


def find_keys_in_multiple_feeds(feed_df: DataFrame) -> DataFrame:
    """Return keys found in multiple feeds, with their first and last day per feed and per class."""
    feed_bounds_df = (
        feed_df.filter("dt is not null")
        .groupBy("asset_class", *FEED_SESSION_KEY)
        .agg(F.min("dt").alias("feed_first_day"), F.max("dt").alias("feed_last_day"))
    )
    # Each key now has at most one row per feed. The range frame covers rows of the same class.
    session_window = Window.partitionBy(*SESSION_KEY)
    class_window = session_window.orderBy("asset_class").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    in_both_classes = F.min("asset_class").over(session_window) != F.max(
        "asset_class"
    ).over(session_window)
    return (
        feed_bounds_df.withColumn("feeds", count("*").over(session_window))
        .filter("feeds > 1")
        .select(
            *FEED_SESSION_KEY,
            "feed_first_day",
            "feed_last_day",
            F.min("feed_first_day").over(class_window).alias("class_first_day"),
            F.max("feed_last_day").over(class_window).alias("class_last_day"),
            in_both_classes.alias("in_both_classes"),
        )
    )

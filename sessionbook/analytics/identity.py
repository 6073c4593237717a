"""Track securities across changes of board, code, issue id, name, type and maturity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_add, expr, lag, struct

from sessionbook.clock import RunClock
from sessionbook.functions.validity import is_valid
from sessionbook.operators.changes import diff_struct_fields
from sessionbook.operators.components import find_connected_components
from sessionbook.operators.hot_keys import find_hot_keys
from sessionbook.operators.joins import salted_join
from sessionbook.operators.sorting import led_by_hash
from sessionbook.schemas import ATTRIBUTES, CLASS_SESSION_KEY, LISTING_KEY, SESSION_KEY
from sessionbook.sources.scratch import Scratch, materialize_for_session


def detect_board_transfers(feed_rows: DataFrame, clock: RunClock) -> DataFrame:
    """Match each board where a security became inactive to those it first appeared on soon after.

    Each departure is exploded into its few candidate arrival dates and equi-joined on them, which
    avoids a pairwise comparison of a security's boards.
    """
    listing_periods = (
        feed_rows.filter("dt is not null and securityid != '' and boardid != ''")
        .groupBy(*LISTING_KEY)
        .agg(F.min("dt").alias("arrived_on"), F.max("dt").alias("left_on"))
    )
    listing_periods = materialize_for_session(listing_periods)
    departures = (
        listing_periods.filter(col("left_on") < clock.silent_before)
        .selectExpr("securityid", "boardid as from_board", "left_on")
        .withColumn("gap_days", expr(f"explode(sequence(1, {clock.silence_days}))"))
        .withColumn("arrived_on", date_add("left_on", "gap_days"))
    )
    arrivals = listing_periods.selectExpr(
        "securityid", "boardid as to_board", "arrived_on"
    )
    return departures.join(arrivals, ["securityid", "arrived_on"]).select(
        "securityid", "from_board", "to_board", "left_on", "arrived_on", "gap_days"
    )


def group_linked_securities(feed_rows: DataFrame) -> DataFrame:
    """Group security codes that are linked, directly or transitively, by shared issue ids."""
    spark = feed_rows.sparkSession
    date_range_aggs = [
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    ]
    valid_rows = feed_rows.filter(is_valid()).selectExpr(
        "*", "dt as first_day", "dt as last_day"
    )
    with Scratch(spark) as scratch:
        code_issues = scratch.store(
            valid_rows.groupBy("securityid", "id_iss").agg(*date_range_aggs)
        )
        # Linking each code to its issue's minimum code gives the same components as all pairs would.
        min_codes = code_issues.groupBy("id_iss").agg(
            F.min("securityid").alias("least_code")
        )
        edges = salted_join(code_issues, min_codes, ["id_iss"]).select(
            "securityid", "least_code"
        )
        roots = find_connected_components(edges, scratch).toDF("securityid", "root")
        codes = (
            code_issues.groupBy("securityid")
            .agg(*date_range_aggs)
            .join(roots, "securityid", "left")
        )
        members = materialize_for_session(
            codes.withColumn("group_id", coalesce("root", "securityid"))
        )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"),
        *date_range_aggs,
        expr(
            "min(struct(-unix_date(last_day), securityid)).securityid as current_code"
        ),
    )
    grouped = salted_join(
        members.select("securityid", "group_id"), groups, ["group_id"]
    )
    return grouped.select("securityid", *groups.columns)


def detect_attribute_changes(feed_rows: DataFrame) -> DataFrame:
    """Return each change of name, type or maturity between consecutive published days of a session.

    Each day is deduplicated to its latest loaded row, with ties broken by the greatest values. Hot
    keys are pre-aggregated, after which one shuffle by session serves both deduplication and window.
    """
    row_struct = struct("loaded_at", struct(*ATTRIBUTES).alias("attributes")).alias(
        "row"
    )
    dated_rows = feed_rows.filter("dt is not null").select(
        *CLASS_SESSION_KEY, "dt", row_struct
    )
    dated_rows, partition_key = led_by_hash(dated_rows, CLASS_SESSION_KEY)

    def keep_latest_per_day(df: DataFrame) -> DataFrame:
        return df.groupBy(*partition_key, "dt").agg(F.max("row").alias("row"))

    session_window = Window.partitionBy(*partition_key).orderBy("dt")
    preaggregated = find_hot_keys(dated_rows, SESSION_KEY).split(
        dated_rows, for_hot=keep_latest_per_day
    )
    daily_rows = keep_latest_per_day(preaggregated.repartition(*partition_key)).select(
        *CLASS_SESSION_KEY,
        "dt",
        col("row.attributes").alias("today"),
        lag("row.attributes").over(session_window).alias("before"),
        lag("dt").over(session_window).alias("previous_day"),
    )
    return diff_struct_fields(
        daily_rows.filter("before != today"), "before", "today", ATTRIBUTES
    ).select(
        *CLASS_SESSION_KEY,
        "dt",
        "column_name",
        "previous_day",
        "old_value",
        "new_value",
    )

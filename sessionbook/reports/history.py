"""Version history and point-in-time reports on the register, limited to archived changes.

A history row holds the values that were valid until its ``dt``; the register row holds the
current values.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    datediff,
    expr,
    isnull,
    lag,
    row_number,
    struct,
    unix_micros,
)

from sessionbook.clock import as_utc
from sessionbook.functions.labels import first_matching_label
from sessionbook.operators.as_of import forward_as_of_join
from sessionbook.operators.day_sets import collect_days_by_key
from sessionbook.operators.hot_keys import find_hot_keys
from sessionbook.operators.joins import join_on, salted_join
from sessionbook.operators.ranking import rank_by_number
from sessionbook.schemas import SESSION_COLUMNS, SESSION_KEY, AUDIT_COLUMNS

_TIMELINE_VALUES = ("matdate", "end_session_date", "max_dayoftrade", "is_traded")


def build_version_timeline(register: DataFrame, history: DataFrame) -> DataFrame:
    """Return the versions of each register row with a version number and validity interval."""
    versions = _union_versions(register, history).select(
        "register_id", "history_id", "valid_to", "add_date", *_TIMELINE_VALUES
    )
    hot_keys = find_hot_keys(history, ["register_id"])
    return hot_keys.split(
        versions, _sequence_versions_distributed, _sequence_versions_by_window
    ).selectExpr(
        "register_id",
        "int(version_no) as version_no",
        "history_id",
        "coalesce(previous_end, add_date) as valid_from",
        "valid_to",
        *_TIMELINE_VALUES,
    )


def get_versions_as_of(
    register: DataFrame, history: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the version of each register row that was valid at ``as_of``.

    Most changes are never archived; ``stamped_later`` flags versions updated after ``as_of``.
    """
    as_of = as_utc(as_of)
    columns = ("history_id", *SESSION_COLUMNS, *AUDIT_COLUMNS)
    earliest_version = F.min(struct(isnull("valid_to"), "valid_to", *columns))
    return (
        _union_versions(register, history.filter(col("dt") > as_of))
        .groupBy("register_id")
        .agg(earliest_version.alias("version"))
        .select("register_id", *(f"version.{name}" for name in columns))
        .filter(col("add_date") <= as_of)
        .withColumn("stamped_later", col("update_date") > as_of)
    )


def compare_archived_to_current(
    register: DataFrame, daily_history: DataFrame
) -> DataFrame:
    """Compare one day's archived rows with their current register rows, ranked newest first."""
    compared_columns = {
        "end": "end_session_date",
        "last_day": "max_dayoftrade",
        "matdate": "matdate",
    }
    archived = rank_by_number(
        daily_history, unix_micros("dt"), "sort_rank", descending=True
    )
    current_values = struct(*compared_columns.values()).alias("now")
    current = register.select(col("id").alias("register_id"), current_values)
    hot_keys = find_hot_keys(daily_history, ["register_id"])
    outcome_rules = {
        "missing": "now is null",
        "open": "now.end_session_date is null",
        "end_kept": "now.end_session_date = end_session_date",
    }
    old_and_new = (
        value
        for name, column in compared_columns.items()
        for value in (
            col(column).alias(f"old_{name}"),
            col("now")[column].alias(f"new_{name}"),
        )
    )
    outcome = first_matching_label(outcome_rules, "end_moved").alias("outcome")
    return (
        salted_join(archived, current, ["register_id"], "left", hot_keys)
        .select(
            "id", "register_id", *SESSION_KEY, "dt", *old_and_new, outcome, "sort_rank"
        )
        .orderBy("sort_rank", "id")
    )


def explain_history_changes(
    register: DataFrame, history: DataFrame, feed_rows: DataFrame
) -> DataFrame:
    """Return the session's next publication date and current state for each history row."""
    archived = history.select(
        "id", "register_id", *SESSION_KEY, "max_dayoftrade", "matdate"
    )
    next_days = salted_join(
        archived, collect_days_by_key(feed_rows, SESSION_KEY), SESSION_KEY, "left"
    )
    next_days = next_days.selectExpr(
        "id",
        "max_dayoftrade",
        "array_min(filter(days, day -> day > max_dayoftrade)) as next_day",
    )
    current = register.selectExpr(
        "id as register_id", "struct(end_session_date, matdate) as now"
    )
    with_current = salted_join(
        archived.select("id", "register_id", "matdate"),
        current,
        ["register_id"],
        "left",
    )
    state_rules = {"missing": "now is null", "open": "now.end_session_date is null"}
    return with_current.join(next_days, "id").select(
        "id",
        "register_id",
        "next_day",
        datediff("next_day", "max_dayoftrade").alias("gap_days"),
        first_matching_label(state_rules, "closed").alias("current_state"),
        expr("(matdate != now.matdate) is true as maturity_changed"),
    )


def count_feed_rows_by_version(
    register: DataFrame, history: DataFrame, feed_rows: DataFrame
) -> DataFrame:
    """Count the feed rows loaded during the validity interval of each stored session version."""
    aggregates = [
        F.sum("feed_rows").alias("feed_rows"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    ]
    feed_loads = feed_rows.selectExpr(
        *SESSION_KEY,
        "loaded_at",
        "1L as feed_rows",
        "dt as first_day",
        "dt as last_day",
    )
    archived = (
        history.groupBy(*SESSION_KEY, "dt")
        .agg(F.min("id").alias("id"))
        .selectExpr(*SESSION_KEY, "struct(dt as at, id) as mark")
    )
    all_keys = feed_rows.select(*SESSION_KEY).union(history.select(*SESSION_KEY))
    hot_keys = find_hot_keys(all_keys, SESSION_KEY)
    feed_loads = hot_keys.split(
        feed_loads,
        for_hot=lambda df: df.groupBy(*SESSION_KEY, "loaded_at").agg(*aggregates),
    )
    version_counts = (
        forward_as_of_join(
            feed_loads, archived, SESSION_KEY, col("loaded_at"), hot_keys
        )
        .groupBy(*SESSION_KEY, col("mark.id").alias("history_id"))
        .agg(*aggregates)
    )
    current = register.groupBy(*SESSION_KEY).agg(F.min("id").alias("register_id"))
    origin_rules = {
        "history": "history_id is not null",
        "register": "register_id is not null",
    }
    return join_on(version_counts, current, SESSION_KEY, "left").select(
        *SESSION_KEY,
        first_matching_label(origin_rules, "none").alias("origin"),
        coalesce("history_id", "register_id").alias("version_id"),
        "feed_rows",
        "first_day",
        "last_day",
    )


def _union_versions(register: DataFrame, history: DataFrame) -> DataFrame:
    archived = history.withColumnsRenamed({"id": "history_id", "dt": "valid_to"})
    current = register.withColumnRenamed("id", "register_id")
    return archived.unionByName(current, allowMissingColumns=True)


def _sequence_versions_by_window(versions: DataFrame) -> DataFrame:
    window = Window.partitionBy("register_id").orderBy(
        asc_nulls_last("valid_to"), "history_id"
    )
    return versions.select(
        "*",
        row_number().over(window).alias("version_no"),
        lag("valid_to").over(window).alias("previous_end"),
    )


def _sequence_versions_distributed(versions: DataFrame) -> DataFrame:
    """Number versions by archive time and id, then self-join to find each previous version."""
    ranked = rank_by_number(
        versions, col("history_id"), "in_run", ["register_id", "valid_to"]
    )
    ranked = rank_by_number(
        ranked, unix_micros("valid_to"), "run_start", ["register_id"]
    )
    numbered = ranked.selectExpr(
        *versions.columns, "run_start + in_run - 1 as version_no"
    )
    previous_versions = numbered.selectExpr(
        "register_id", "version_no + 1 as version_no", "valid_to as previous_end"
    )
    return numbered.join(previous_versions, ["register_id", "version_no"], "left")

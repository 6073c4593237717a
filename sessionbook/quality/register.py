"""Check register and history rows for constraint violations, inconsistencies and feed drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, struct

from sessionbook.clock import RunClock
from sessionbook.functions.labels import all_matching_labels, first_matching_label
from sessionbook.functions.times import publication_sort_key
from sessionbook.functions.validity import build_limit_checks, build_null_checks
from sessionbook.operators.constraints import count_violations
from sessionbook.operators.joins import join_on, salted_join
from sessionbook.schemas import SCHEMAS, SESSION_KEY, UNIQUE_KEYS

_CONSISTENCY_CHECKS = {
    "no_begin": "begin_session_date is null",
    "no_last_day": "max_dayoftrade is null",
    "begin_after_last_deal": "begin_session_date > max_lasttradedate",
    "end_before_begin": "end_session_date < begin_session_date",
    "end_not_last_day": "end_session_date != max_dayoftrade",
    "updated_before_added": "update_date < add_date",
    "open_after_maturity": "end_session_date is null and matdate < run_day",
    "open_not_traded": "end_session_date is null and is_traded = 0",
}

_HISTORY_CHECKS = {
    "archived_twice": "first_copy is null",
    "archived_before_stamp": "dt < update_date",
    "orphan": "current_key is null",
    "other_session": "current_key != archived_key",
    "last_day_went_back": "current_last_day < max_dayoftrade",
}

_MATURITY_DRIFT_CHECKS = {
    "now_dated": "stored_matdate is null",
    "now_perpetual": "latest_matdate is null",
    "extended": "latest_matdate > stored_matdate",
}


def find_inconsistencies(register_df: DataFrame, clock: RunClock) -> DataFrame:
    """Return one row per register row and failed date or flag consistency check."""
    issue_col = explode(all_matching_labels(_CONSISTENCY_CHECKS)).alias("issue")
    return register_df.withColumns(clock.columns()).select(
        "id", issue_col, *SESSION_KEY
    )


def build_constraint_report(table: str, df: DataFrame) -> DataFrame:
    """Count the violations of each register or history constraint, including zero counts."""
    checks = {**build_null_checks(SCHEMAS[table]), **build_limit_checks(SCHEMAS[table])}
    return (
        count_violations(df, checks, UNIQUE_KEYS[table])
        .withColumn("table_name", lit(table))
        .unpivot("table_name", None, "constraint_name", "violations")
    )


def find_history_issues(register_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return one row per history row and failed integrity check."""
    key_expr = f"struct({', '.join(SESSION_KEY)})"
    archived_df = history_df.selectExpr(
        "id",
        "register_id",
        f"{key_expr} as archived_key",
        "max_dayoftrade",
        "update_date",
        "dt",
    )
    current_df = register_df.selectExpr(
        "id as register_id",
        f"{key_expr} as current_key",
        "max_dayoftrade as current_last_day",
    )
    first_occurrences_df = (
        history_df.groupBy(history_df.drop("id", "dt").columns)
        .agg(F.min("id").alias("id"))
        .selectExpr("id", "true as first_copy")
    )
    return (
        salted_join(archived_df, current_df, ["register_id"], "left")
        .join(first_occurrences_df, "id", "left")
        .select(
            "id",
            explode(all_matching_labels(_HISTORY_CHECKS)).alias("issue"),
            "register_id",
            "dt",
        )
    )


def find_outdated_maturities(
    register_df: DataFrame, bond_feed_df: DataFrame, clock: RunClock
) -> DataFrame:
    """Return register rows whose maturity date differs from their session's latest feed row."""
    latest_df = (
        bond_feed_df.filter("dt is not null")
        .groupBy(*SESSION_KEY, col("matdate").alias("latest_matdate"))
        .agg(
            F.max(publication_sort_key()).alias("position"),
            F.max("dt").alias("latest_day"),
        )
        .groupBy(*SESSION_KEY)
        .agg(F.max(struct("position", "latest_matdate", "latest_day")).alias("latest"))
        .select(*SESSION_KEY, "latest.*")
    )
    stored_df = register_df.selectExpr(*SESSION_KEY, "id", "matdate as stored_matdate")
    wrongly_matured_expr = (
        "(stored_matdate < run_day and nvl(latest_matdate >= run_day, true)) is true"
    )
    return (
        join_on(stored_df, latest_df, SESSION_KEY)
        .filter("stored_matdate is distinct from latest_matdate")
        .withColumns(clock.columns())
        .select(
            "id",
            "stored_matdate",
            "latest_matdate",
            "latest_day",
            first_matching_label(_MATURITY_DRIFT_CHECKS, "shortened").alias("drift"),
            expr(wrongly_matured_expr).alias("wrongly_matured"),
        )
    )

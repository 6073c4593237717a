"""Plan the upsert of sessions into the register and select rows to archive, without writing."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sessionbook.clock import RunClock
from sessionbook.functions.lifecycle import MERGE_RULES
from sessionbook.operators.joins import join_on
from sessionbook.register.layout import IS_DUPLICATE, KEY_HASH, PlainLayout
from sessionbook.schemas import (
    ASSET_CLASSES,
    SESSION_KEY,
    SESSION_VALUES,
    AUDIT_COLUMNS,
)

_ROW_VALUES = (*SESSION_VALUES, *AUDIT_COLUMNS)


def plan_merge(
    register: DataFrame,
    sessions: DataFrame,
    clock: RunClock,
    layout: PlainLayout = PlainLayout(),
) -> DataFrame:
    """Compute all of a run's changes to the register, using one join for both asset classes.

    ``sessions`` comes from ``build_session_source``. The plan is the merged register, with a null
    id on new rows, and these additional columns:

    * ``stored``: the row before the run, if it existed;
    * ``bond`` and ``share``: the source session for that asset class, if any;
    * ``<class>_archives``, ``<class>_matches`` and ``<class>_inserts``: action flags per class;
    * ``ambiguous``: the key is duplicated within a class, so the plan must not be applied.

    Bonds are merged first, and shares are merged into the result. Both evaluate their archive
    condition against the stored row. The register must already be partitioned according to
    ``layout``, and the plan has the same partitioning.
    """
    pivoted = _pivot_asset_classes(layout.place(sessions), layout.key)
    return _evaluate_merge_rules(
        layout.join(_pack_into_struct(register, "stored"), pivoted, "full"), clock
    )


def plan_next_merge(plan: DataFrame, clock: RunClock) -> DataFrame:
    """Return the plan for a later run, assuming ``plan`` is applied and the feeds are unchanged."""
    stored_expr = f"{_struct_sql(('id', *_ROW_VALUES))} as stored"
    return _evaluate_merge_rules(
        plan.selectExpr(*SESSION_KEY, stored_expr, *ASSET_CLASSES, "ambiguous"), clock
    )


def archived_rows(plan: DataFrame) -> DataFrame:
    """Return the history rows of a plan, without ids. Both classes may archive the same row."""
    history_dfs = (
        _copies(plan.filter(f"{name}_archives"), "stored", name)
        for name in ASSET_CLASSES
    )
    return reduce(DataFrame.union, history_dfs)


def matches(register: DataFrame, sessions: DataFrame, clock: RunClock) -> DataFrame:
    """Join register rows (``old``) to sessions (``new``) on the session key for rule evaluation."""
    joined = join_on(
        _pack_into_struct(register, "old"),
        _pack_into_struct(sessions, "new"),
        SESSION_KEY,
    )
    return joined.withColumns(clock.columns())


def find_rows_to_archive(
    register: DataFrame, bounds: DataFrame, asset_class: str, clock: RunClock
) -> DataFrame:
    """Return the rows to archive for one asset class, using session bounds but not listings."""
    matched = matches(register, bounds.filter(col("asset_class") == asset_class), clock)
    return _copies(
        matched.filter(MERGE_RULES[asset_class].archive_if), "old", asset_class
    )


def _pack_into_struct(df: DataFrame, name: str) -> DataFrame:
    fields = [
        column for column in ("id", *_ROW_VALUES, "asset_class") if column in df.columns
    ]
    layout_columns = [
        column for column in (KEY_HASH, IS_DUPLICATE) if column in df.columns
    ]
    return df.selectExpr(
        *SESSION_KEY, *layout_columns, f"{_struct_sql(fields)} as {name}"
    )


def _pivot_asset_classes(sessions: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    class_filters = {
        name: f"filter (where asset_class = '{name}')" for name in ASSET_CLASSES
    }
    has_duplicates = " or ".join(
        f"count(*) {clause} > 1" for clause in class_filters.values()
    )
    session_struct = _struct_sql(SESSION_VALUES)
    return sessions.groupBy(*key_columns).agg(
        *(
            F.expr(f"first({session_struct}) {clause} as {name}")
            for name, clause in class_filters.items()
        ),
        F.expr(f"{has_duplicates} as ambiguous"),
    )


def _evaluate_merge_rules(joined: DataFrame, clock: RunClock) -> DataFrame:
    plan = joined.selectExpr("*", "stored.*", "stored is not null as present")
    plan = reduce(_merge_asset_class, ASSET_CLASSES, plan.withColumns(clock.columns()))
    return plan.drop("old", "new", "present")


def _merge_asset_class(plan: DataFrame, asset_class: str) -> DataFrame:
    rules = MERGE_RULES[asset_class]
    match_flag = f"{asset_class}_matches"
    insert_flag = f"{asset_class}_inserts"
    flags = {
        f"{asset_class}_archives": f"coalesce({rules.archive_if}, false)",
        match_flag: "new is not null and present",
        insert_flag: "new is not null and not present",
        "present": "new is not null or present",
    }
    insert_values = {
        name: "run_time" if name in AUDIT_COLUMNS else f"new.{name}"
        for name in _ROW_VALUES
    }
    merged_values = {
        name: f"if({insert_flag}, {insert_value}, if({match_flag}, {rules.updates.get(name, name)}, {name}))"
        for name, insert_value in insert_values.items()
    }
    flagged = _with_sql_columns(
        _with_sql_columns(plan, {"old": "stored", "new": asset_class}), flags
    )
    return _with_sql_columns(
        flagged.withColumn("old", F.expr(_struct_sql(_ROW_VALUES))), merged_values
    )


def _with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Set all columns in one projection, so that every expression reads the original values."""
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def _struct_sql(fields: Sequence[str]) -> str:
    return f"struct({', '.join(fields)})"


def _copies(df: DataFrame, struct_column: str, asset_class: str) -> DataFrame:
    expressions = {name: f"{struct_column}.{name}" for name in _ROW_VALUES}
    expressions |= dict.fromkeys(MERGE_RULES[asset_class].not_archived, "date(null)")
    return df.selectExpr(
        f"{struct_column}.id as register_id",
        *SESSION_KEY,
        *(f"{expr} as {name}" for name, expr in expressions.items()),
        "run_time as dt",
    )

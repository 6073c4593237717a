"""Create, import and profile the register and history tables."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, expr, inline, lit
from pyspark.sql.types import StringType, StructField

from sessionbook.functions.labels import all_matching_labels, any_condition_matches
from sessionbook.functions.validity import build_null_checks
from sessionbook.operators.constraints import DUPLICATE_KEY
from sessionbook.operators.hot_keys import is_hot
from sessionbook.operators.joins import salted_join
from sessionbook.plans.id_counters import advance_id_counter
from sessionbook.plans.intake import reset_ingestion_state
from sessionbook.plans.runs import LAST_RUN
from sessionbook.plans.writes import (
    IMPORTED_DUPLICATES,
    HISTORY_ROWS,
    LIMIT_VIOLATIONS,
    OPEN_ROWS,
    REGISTER_ROWS,
    SIZES,
    append_history,
    write_register,
)
from sessionbook.register.layout import HAS_HOT_KEYS, get_layout
from sessionbook.runtime import run_concurrently
from sessionbook.schemas import HISTORY, REGISTER, SCHEMAS, SESSION_KEY, UNIQUE_KEYS
from sessionbook.sources.skipping import ADOPTED_HISTORY_END
from sessionbook.sources.tables import Tables
from sessionbook.sources.warehouse import DraftVersion, Version, Warehouse

logger = logging.getLogger(__name__)


def create_tables(warehouse: Warehouse) -> Version:
    """Publish empty register and history tables, replacing any existing ones.

    The id counters are not reset, so a published id is never reused for another row.
    """
    draft = warehouse.draft()
    stage_empty_tables(draft)
    return draft.publish()


def import_tables(warehouse: Warehouse, inputs: Tables) -> Version:
    """Create both tables and copy the input rows into them, preserving their ids.

    Rows with a null in a required column are rejected. The remaining register rows are deduplicated
    by session key, keeping the lowest id. All rejected rows, including duplicates, are written to
    ``refused_<table>`` with their rejection reasons.
    """
    draft = _create_draft_from_inputs(warehouse, inputs)

    def import_table(table: str, write_fn: Callable[[DataFrame], object]) -> None:
        checked_df = _with_rejection_reasons(inputs.read(table), table)
        run_concurrently(
            draft.spark,
            lambda: write_fn(checked_df.filter("reasons = ''")),
            lambda: draft.replace(
                _rejected_table_name(table), checked_df.filter("reasons != ''")
            ),
            lambda: advance_id_counter(
                draft, table, inputs.read(table).agg(F.max("id")).first()[0]
            ),
        )

    run_concurrently(
        draft.spark,
        partial(
            import_table,
            REGISTER,
            lambda df: write_register(draft, get_layout(draft).place(df)),
        ),
        partial(import_table, HISTORY, partial(append_history, draft)),
    )
    return draft.publish()


def adopt_tables(warehouse: Warehouse, inputs: Tables) -> Version:
    """Import an existing register and history in place, without copying or modifying their files.

    Existing duplicate session keys are logged and tolerated: later runs update all of their rows,
    but still fail rather than publish new duplicates.
    """
    draft = _create_draft_from_inputs(warehouse, inputs)
    for table in (REGISTER, HISTORY):
        draft.link(table, SCHEMAS[table], inputs.paths(table))
    run_concurrently(
        draft.spark,
        partial(_record_register_metadata, draft),
        partial(_record_history_metadata, draft),
    )
    return draft.publish()


def import_tables_if_absent(warehouse: Warehouse, inputs: Tables) -> None:
    """Import the input tables in place, unless the warehouse already has a register."""
    if REGISTER not in warehouse.latest().tables:
        adopt_tables(warehouse, inputs)


def stage_empty_tables(draft: DraftVersion) -> None:
    """Truncate both tables in a draft and reset the run metadata and ingestion state."""
    for table in (REGISTER, HISTORY):
        draft.link(table, SCHEMAS[table])
    for metadata_key in (
        LAST_RUN,
        IMPORTED_DUPLICATES,
        HAS_HOT_KEYS,
        ADOPTED_HISTORY_END,
        LIMIT_VIOLATIONS,
    ):
        draft.notes.pop(metadata_key, None)
    draft.notes |= dict.fromkeys(SIZES, 0)
    reset_ingestion_state(draft)


def describe_table(version: Version, table: str) -> DataFrame:
    """Return an imported table's data dictionary, with each column's definition and statistics."""
    fields = version.table(table).schema
    rejected_count = version.read(_rejected_table_name(table)).count()
    columns = [
        _describe_column(field, ordinal, rejected_count)
        for ordinal, field in enumerate(fields, 1)
    ]
    return (
        version.read(table)
        .agg(array(*columns).alias("columns"))
        .select(inline("columns"))
    )


def _record_register_metadata(draft: DraftVersion) -> None:
    """Record the metadata that runs need for an externally written register, using one scan."""
    grouped_by_key = draft.read(REGISTER).groupBy(*SESSION_KEY)
    per_key_exprs = (
        "count(*) as n",
        "count_if(end_session_date is null) as open",
        "max(id) as id",
    )
    stats_exprs = ("count(*)", "sum(n)", "sum(open)", "max(n)", "max(id)")
    stats = (
        grouped_by_key.agg(*map(expr, per_key_exprs)).selectExpr(*stats_exprs).first()
    )
    key_count, row_count, open_count, max_rows_per_key, max_id = (
        value or 0 for value in stats
    )
    advance_id_counter(draft, REGISTER, max_id)
    draft.notes |= {REGISTER_ROWS: row_count, OPEN_ROWS: open_count}
    if row_count > key_count:
        logger.warning(
            "%d rows of the adopted register repeat a session key",
            row_count - key_count,
        )
        draft.notes |= {
            IMPORTED_DUPLICATES: row_count - key_count,
            HAS_HOT_KEYS: is_hot(draft.spark, max_rows_per_key, row_count),
        }


def _record_history_metadata(draft: DraftVersion) -> None:
    stats_exprs = ("count(*)", "max(id)", "max(unix_seconds(dt))")
    row_count, max_id, max_dt_seconds = (
        draft.read(HISTORY).selectExpr(*stats_exprs).first()
    )
    advance_id_counter(draft, HISTORY, max_id)
    draft.notes |= {HISTORY_ROWS: row_count, ADOPTED_HISTORY_END: max_dt_seconds or 0}


def _rejected_table_name(table: str) -> str:
    return f"refused_{table}"


def _with_rejection_reasons(df: DataFrame, table: str) -> DataFrame:
    checks = build_null_checks(SCHEMAS[table])
    unique_key = UNIQUE_KEYS[table]
    if unique_key:
        valid_by_key = df.filter(~any_condition_matches(checks)).groupBy(*unique_key)
        min_ids_df = valid_by_key.agg(
            expr("if(count(*) > 1, min(id), null) as least_id")
        )
        df = salted_join(
            df, min_ids_df.filter("least_id is not null"), unique_key, "left"
        )
        checks[DUPLICATE_KEY] = "id > least_id"
    return df.withColumn("reasons", array_join(all_matching_labels(checks), ",")).drop(
        "least_id"
    )


def _describe_column(field: StructField, ordinal: int, rejected_count: int) -> Column:
    max_bytes_expr = (
        f"max(octet_length({field.name}))"
        if field.dataType == StringType()
        else "int(null)"
    )
    profile_expr = f"""
        struct('{field.name}' as column_name, {ordinal} as ordinal,
               '{field.dataType.simpleString()}' as data_type, {not field.nullable} as required,
               count(*) as row_count, {rejected_count}L as refused_rows,
               count(*) - count({field.name}) as null_count, {max_bytes_expr} as max_bytes)"""
    return expr(profile_expr).withField("description", lit(field.metadata["comment"]))


def _create_draft_from_inputs(warehouse: Warehouse, inputs: Tables) -> DraftVersion:
    inputs.require_columns(REGISTER, HISTORY)
    draft = warehouse.draft()
    stage_empty_tables(draft)
    inputs.note_as_input_of(draft)
    return draft

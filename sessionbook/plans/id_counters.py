"""Surrogate id counters for the register and the history, published together with the tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sessionbook.clock import RunClock
from sessionbook.operators.ids import assign_ids
from sessionbook.register.previews import unregistered_keys
from sessionbook.schemas import REGISTER, SESSION_KEY
from sessionbook.sources.scratch import Scratch
from sessionbook.sources.warehouse import DraftVersion, Version, Warehouse

RESERVED_IDS = "reserved_ids"


def last_id(version: Version, table: str) -> int:
    """Return the highest id ever assigned in a table, or 0 if there is none."""
    return version.notes.get(_last_id_metadata_key(table), 0)


def advance_id_counter(draft: DraftVersion, table: str, max_id: int | None) -> None:
    """Advance a table's counter to at least ``max_id``, the highest externally assigned id."""
    draft.notes[_last_id_metadata_key(table)] = max(last_id(draft, table), max_id or 0)


def issue_ids(
    draft: DraftVersion,
    table: str,
    df: DataFrame,
    key_columns: Sequence[str],
    issued_ids_df: DataFrame | None = None,
) -> DataFrame:
    """Assign ids to a table's new rows with ``assign_ids`` and advance its counter."""
    assignment = assign_ids(df, key_columns, last_id(draft, table), issued_ids_df)
    draft.notes[_last_id_metadata_key(table)] = assignment.last_id
    return assignment.rows


def reserve_ids(warehouse: Warehouse, feed_df: DataFrame, clock: RunClock) -> DataFrame:
    """Publish an id and an insert time for each valid session key missing from the register.

    The counter is advanced, so later runs never reissue these ids.
    """
    draft = warehouse.draft()
    with Scratch(draft.spark) as scratch:
        new_keys_df = scratch.store(unregistered_keys(draft.read(REGISTER), feed_df))
        reserved_df = issue_ids(draft, REGISTER, new_keys_df, SESSION_KEY)
        draft.replace(
            RESERVED_IDS, reserved_df.withColumn("add_date", lit(clock.run_time))
        )
    return draft.publish().read(RESERVED_IDS)


def _last_id_metadata_key(table: str) -> str:
    return f"{table}_last_id"

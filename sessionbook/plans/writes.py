"""Write the register and history tables, validating and counting rows in the same pass."""

import logging
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame

from sessionbook.errors import ConstraintViolationError
from sessionbook.functions.times import utc_day
from sessionbook.functions.validity import build_limit_checks, build_null_checks
from sessionbook.operators.constraints import DUPLICATE_KEY
from sessionbook.operators.observed import write_with_counts
from sessionbook.register.layout import IS_DUPLICATE, get_layout
from sessionbook.schemas import HISTORY, REGISTER, SCHEMAS
from sessionbook.sources.skipping import ARCHIVE_DAY, BLOOM_FILTERS
from sessionbook.sources.warehouse import DraftVersion, Version

logger = logging.getLogger(__name__)

# Metadata key: number of rows written by the latest job that violate each length or range limit.
LIMIT_VIOLATIONS = "limit_breaches"
# Metadata key: duplicate rows (all but the first per session key) in a register imported in place.
IMPORTED_DUPLICATES = "adopted_repeats"
# Metadata keys: row counts, published together with the tables.
REGISTER_ROWS, OPEN_ROWS, HISTORY_ROWS = SIZES = (
    "register_rows",
    "open_rows",
    "history_rows",
)


def write_register(
    draft: DraftVersion, rows: DataFrame, enforced_limits: Collection[str] = ()
) -> None:
    """Overwrite the register with rows already prepared by the layout's ``place`` method.

    Raise ``ConstraintViolationError`` on nulls in required columns, violations of
    ``enforced_limits``, or more duplicate session keys than were imported. Violations of other
    limits are logged and recorded in the draft's metadata.
    """
    layout = get_layout(draft)
    write_fn = partial(layout.write, draft=draft)
    extra_conditions = {
        "open_rows": "end_session_date is null",
        "repeats": IS_DUPLICATE,
    }
    counts = _write_and_validate(
        draft,
        REGISTER,
        layout.mark_repeats(rows),
        write_fn,
        enforced_limits,
        **extra_conditions,
    )
    if counts["repeats"] > draft.notes.get(IMPORTED_DUPLICATES, 0):
        raise ConstraintViolationError(REGISTER, {DUPLICATE_KEY: counts["repeats"]})
    draft.notes |= {REGISTER_ROWS: counts["rows"], OPEN_ROWS: counts["open_rows"]}


def append_history(draft: DraftVersion, rows: DataFrame) -> int:
    """Append and validate history rows, partitioned by archive day, and return their count."""
    existing_count = history_rows(draft)
    write_fn = partial(write_archive_days, draft)
    appended_count = _write_and_validate(
        draft, HISTORY, partition_by_archive_day(rows), write_fn
    )["rows"]
    draft.notes[HISTORY_ROWS] = existing_count + appended_count
    return appended_count


def partition_by_archive_day(rows: DataFrame) -> DataFrame:
    """Add the archive day and rebalance on it to coalesce small partitions and split large ones."""
    return rows.withColumn(ARCHIVE_DAY, utc_day("dt")).hint("rebalance", ARCHIVE_DAY)


def write_archive_days(draft: DraftVersion, rows: DataFrame) -> None:
    """Append one history partition per day from the output of ``partition_by_archive_day``."""
    draft.append_partitions(HISTORY, rows, ARCHIVE_DAY, BLOOM_FILTERS)


def history_rows(version: Version) -> int:
    """Return the history row count from the version's metadata, falling back to a table scan."""
    recorded_count = version.notes.get(HISTORY_ROWS)
    return version.read(HISTORY).count() if recorded_count is None else recorded_count


def _write_and_validate(
    draft: DraftVersion,
    table: str,
    rows: DataFrame,
    write_fn: Callable[[DataFrame], None],
    enforced_limits: Collection[str] = (),
    **extra_conditions: str,
) -> dict[str, int]:
    """Write and validate rows, returning the total and the count per check and extra condition."""
    null_checks = build_null_checks(SCHEMAS[table])
    limit_checks = build_limit_checks(SCHEMAS[table])
    _, counts = write_with_counts(
        rows,
        {"rows": "true", **null_checks, **limit_checks, **extra_conditions},
        write_fn,
    )
    if violations := {
        name: counts[name] for name in (*null_checks, *enforced_limits) if counts[name]
    }:
        raise ConstraintViolationError(table, violations)
    for limit in filter(counts.get, limit_checks):
        logger.warning(
            "%d rows written to %s break the limit %s", counts[limit], table, limit
        )
        draft.notes.setdefault(LIMIT_VIOLATIONS, {})[f"{table}.{limit}"] = counts[limit]
    return counts

"""Test that compaction preserves all history rows and lets a daily report read one partition."""

import pytest

from sessionbook.plans.history_compaction import compact_history
from sessionbook.plans.tables import adopt_tables, create_tables
from sessionbook.plans.writes import append_history, history_rows
from sessionbook.schemas import HISTORY, SCHEMAS
from sessionbook.sources.tables import Tables
from tests.support.compare import assert_same_rows
from tests.support.rows import at, day, register_row, write_tables


def history_row(row_id, archived_at):
    return register_row(row_id, "A", register_id=1, dt=archived_at)


@pytest.mark.usefixtures("hostile_settings")
def test_compacts_adopted_and_appended_rows_into_daily_partitions(
    spark, warehouse, tmp_path
):
    adopted = [
        history_row(1, at(-9, 24, -1)),
        history_row(2, at(-8)),
        history_row(3, at(-8, 12)),
    ]
    adopt_tables(
        warehouse, Tables(spark, write_tables(tmp_path / "in", session_history=adopted))
    )
    draft = warehouse.draft()
    for row_id, offset in enumerate([-1, 0, 0, 0], 4):
        batch_df = spark.createDataFrame(
            [history_row(row_id, at(offset, 10))], SCHEMAS[HISTORY]
        )
        append_history(draft, batch_df)
    before = draft.publish()
    unchanged_files = (
        Tables(spark, warehouse.folder.uri).history_of_day(day(-1)).inputFiles()
    )

    assert compact_history(warehouse) == (5, 4, 6)

    after = Tables(spark, warehouse.folder.uri)
    assert_same_rows(after.read(HISTORY), before.read(HISTORY))
    assert history_rows(warehouse.latest()) == 7
    assert after.history_of_day(day(-1)).inputFiles() == unchanged_files
    for offset, ids in ((-9, {1}), (-8, {2, 3}), (0, {5, 6, 7})):
        day_df = after.history_of_day(day(offset))
        (file,) = day_df.inputFiles()
        assert (
            f"={day(offset)}/" in file and {row.id for row in day_df.collect()} == ids
        )
    assert compact_history(warehouse) == (4, 4, 0)
    assert warehouse.latest().number == before.number + 1
    assert sum(f"/{HISTORY}/" in folder for folder in warehouse.unused_folders(1)) == 3


def test_compacting_empty_history_is_noop(warehouse):
    create_tables(warehouse)
    assert compact_history(warehouse) == (0, 0, 0)

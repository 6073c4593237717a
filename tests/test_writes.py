"""Tests for register and history writes: constraint checks, bucketing and daily partitioning."""

from datetime import timedelta

import pytest
from pyspark import TaskContext

from sessionbook.clock import DEFAULT_CLOCK as CLOCK
from sessionbook.errors import ConstraintViolationError, RunFailedError
from sessionbook.operators.observed import write_with_counts
from sessionbook.plans import history_backfill, queries
from sessionbook.plans.sequences import run_backfill
from sessionbook.plans.tables import adopt_tables, create_tables, import_tables
from sessionbook.plans.writes import SIZES, append_history, write_register
from sessionbook.register.layout import BucketedLayout, PlainLayout, get_layout
from sessionbook.reports.queries import report_archived_on_day
from sessionbook.schemas import HISTORY, REGISTER, SCHEMAS, SESSION_KEY
from sessionbook.sources.scratch import Scratch
from sessionbook.sources.tables import Tables
from tests.support.compare import assert_same_rows
from tests.support.rows import at, day, feed_row, register_row, write_tables

STORED_ROW_COUNT = 5_000
CLOSED_SESSION = {"end_session_date": day(-9), "max_dayoftrade": day(-9)}


@pytest.fixture
def large_register(tmp_path):
    """Write a large register of closed sessions and a feed that reopens one and adds a new one."""
    return write_tables(
        tmp_path / "input",
        share_main=[feed_row("S1", -1), feed_row("NEW", -1)],
        session_register=[
            register_row(n, f"S{n}", **CLOSED_SESSION) for n in range(STORED_ROW_COUNT)
        ],
    )


def create_df(spark, table_name, rows):
    return spark.createDataFrame(rows, SCHEMAS[table_name].toNullable())


def test_write_with_counts_handles_task_retries_and_empty_input(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("stopped by the test")

    df = spark.range(100)
    conditions = {"rows": "true", "even": "id % 2 = 0"}
    with Scratch(spark) as scratch:
        retried_df = df.mapInArrow(fail_first_attempt, df.schema)
        assert write_with_counts(retried_df, conditions, scratch.store)[1] == {
            "rows": 100,
            "even": 50,
        }
        for empty_df in (
            df.filter("false"),
            df.filter("id < 0").distinct().join(df, "id"),
        ):
            assert write_with_counts(empty_df, conditions, scratch.store)[1] == {
                "rows": 0,
                "even": 0,
            }


def test_writes_reject_missing_values_and_new_duplicate_keys(spark, warehouse):
    create_tables(warehouse)
    draft = warehouse.draft()
    duplicate_rows = [
        register_row(row_id, "A", tradingsession=None) for row_id in (1, 2)
    ]
    for rows, violation in (
        (duplicate_rows, "repeated_key"),
        ([register_row(1, None)], "securityid_missing"),
    ):
        with pytest.raises(ConstraintViolationError) as exc_info:
            write_register(
                draft, get_layout(draft).place(create_df(spark, REGISTER, rows))
            )
        assert exc_info.value.violations == {violation: 1}
    with pytest.raises(
        ConstraintViolationError, match="register_id_missing: 2, dt_missing: 2"
    ):
        append_history(draft, create_df(spark, HISTORY, duplicate_rows))


@pytest.mark.parametrize(
    "job",
    [
        queries.create_and_import_tables,
        queries.initial_load,
        queries.register_repair,
        queries.share_history_backfill,
    ],
)
def test_every_job_publishes_accurate_row_counts(spark, warehouse, odd_folder, job):
    job(spark, odd_folder, output=warehouse.folder.uri)
    snapshot = warehouse.latest()
    register_df = snapshot.read(REGISTER)
    history_df = snapshot.read(HISTORY)
    dfs = (register_df, register_df.filter("end_session_date is null"), history_df)
    assert [snapshot.notes[size_key] for size_key in SIZES] == [
        df.count() for df in dfs
    ]


@pytest.mark.usefixtures("hostile_settings")
@pytest.mark.parametrize(("rows", "layout"), [(3, BucketedLayout), (50, PlainLayout)])
def test_register_with_hot_key_is_not_bucketed(
    spark, warehouse, tmp_path, rows, layout
):
    input_dir = write_tables(
        tmp_path, session_register=[register_row(n, "A") for n in range(rows)]
    )
    assert type(get_layout(adopt_tables(warehouse, Tables(spark, input_dir)))) is layout


@pytest.mark.usefixtures("hostile_settings")
def test_history_is_partitioned_by_utc_date(spark, warehouse, tmp_path):
    timestamps = [at(-1, 0, -1), at(-1), at(0, 0, -1), at(0)]
    history_rows = [
        register_row(n, "A", register_id=1, dt=dt) for n, dt in enumerate(timestamps)
    ]
    import_tables(
        warehouse, Tables(spark, write_tables(tmp_path, session_history=history_rows))
    )
    day_history_df = Tables(spark, warehouse.folder.uri).history_of_day(day(-1))
    assert sorted(row.id for row in day_history_df.collect()) == [1, 2]


def test_backfilled_suspensions_match_those_archived_by_daily_runs(spark, tmp_path):
    day_offsets = {"TWICE": (-14, -9, -8, -3), "STEADY": (-14, -11, -8), "GONE": (-14,)}
    rows = [
        feed_row(security_id, offset)
        for security_id, offsets in day_offsets.items()
        for offset in offsets
    ]
    input_dir = write_tables(tmp_path, share_main=rows)
    backfill_dir = f"{input_dir}/filled"
    replay_dir = f"{input_dir}/replayed"
    queries.initial_load(spark, input_dir, output=backfill_dir)
    run_backfill(spark, input_dir, replay_dir, day(-10), day(-2))

    backfilled_df = queries.share_history_backfill(
        spark, input_dir, output=backfill_dir
    )

    columns = [*SESSION_KEY, "end_session_date", "max_dayoftrade", "update_date", "dt"]
    assert backfilled_df.count() == 2
    assert_same_rows(
        backfilled_df.select(columns),
        Tables(spark, replay_dir).history().select(columns),
    )


def test_history_backfill_is_atomic_and_idempotent(
    spark, warehouse, odd_folder, monkeypatch
):
    def append_then_fail(draft, df):
        append_history(draft, df)
        raise OSError("disk lost")

    def backfill_history(offset_hours):
        clock = CLOCK.later(timedelta(hours=offset_hours))
        return queries.share_history_backfill(
            spark, odd_folder, clock, warehouse.folder.uri
        )

    snapshot_before = adopt_tables(warehouse, Tables(spark, odd_folder))
    with monkeypatch.context() as patch, pytest.raises(
        RunFailedError, match="disk lost"
    ):
        patch.setattr(history_backfill, "append_history", append_then_fail)
        backfill_history(0)
    assert warehouse.latest().tables == snapshot_before.tables

    backfilled_df = backfill_history(0)

    assert not backfilled_df.isEmpty() and backfill_history(1).isEmpty()
    snapshot_after = warehouse.latest()
    assert snapshot_after.table(REGISTER) == snapshot_before.table(REGISTER)
    expected_df = snapshot_before.read(HISTORY).unionByName(
        backfilled_df, allowMissingColumns=True
    )
    assert_same_rows(snapshot_after.read(HISTORY), expected_df)

"""Test batch job outputs, run logging and warehouse state after a failure."""

from datetime import timedelta

import pytest

from sessionbook.clock import DEFAULT_CLOCK as CLOCK
from sessionbook.errors import RunFailedError
from sessionbook.feeds import quarantine
from sessionbook.feeds.retention import ARCHIVED_ROWS, retain_feeds
from sessionbook.feeds.store import store_feed, withdraw_day
from sessionbook.functions.validity import is_valid
from sessionbook.plans import queries
from sessionbook.plans.id_counters import last_id
from sessionbook.plans.initial_load import QUARANTINED_KEYS, run_initial_load
from sessionbook.plans.intake import upsert_session_bounds
from sessionbook.plans.run_log import read_run_log
from sessionbook.plans.tables import adopt_tables, create_tables
from sessionbook.register.bounds import partial_bounds, session_bounds
from sessionbook.register.layout import KEY_HASH
from sessionbook.reports.scheduler import filter_by_job
from sessionbook.schemas import HISTORY, REGISTER, SCHEMAS
from sessionbook.sources.tables import Tables
from tests.support.compare import assert_same_rows
from tests.support.odd_exchange import generate_edge_case_tables
from tests.support.rows import at, day, feed_row, register_row, write_tables

CLOSED_SESSION = {"end_session_date": day(-9), "max_dayoftrade": day(-9)}


@pytest.fixture
def clean_folder(tmp_path):
    """Return an input folder with one closed share that resumes trading and one new bond."""
    return write_tables(
        tmp_path / "input",
        share_main=[feed_row("BACK", -9), feed_row("BACK", -1)],
        bond_main=[feed_row("NEW", -1)],
        session_register=[register_row(40, "BACK", **CLOSED_SESSION)],
    )


def adopt_folder(warehouse, folder):
    return adopt_tables(warehouse, Tables(warehouse.spark, folder))


def logged(warehouse):
    return read_run_log(warehouse).orderBy("started_at").collect()


def test_initial_load_quarantines_invalid_rows_and_multi_feed_keys(
    spark, warehouse, tmp_path
):
    folder = write_tables(
        tmp_path,
        bond_main=[feed_row("ONE", -1), feed_row("TWO", -1)],
        share_evening=[feed_row("TWO", -2), feed_row("ONE", -1, shortname="я" * 101)],
    )
    run = run_initial_load(spark, folder, warehouse.folder.uri, CLOCK)
    snapshot = warehouse.latest()
    assert [step.inserted_rows for step in run.steps] == [1]
    assert snapshot.read(REGISTER).select("id", "securityid").collect() == [(1, "ONE")]
    assert snapshot.read(QUARANTINED_KEYS).select(
        "securityid", "feeds", "reasons"
    ).collect() == [("TWO", ["bond_main", "share_evening"], "several_feeds")]
    assert (
        snapshot.read(quarantine.QUARANTINED_ROWS).first().reasons == "shortname_wide"
    )


def test_strict_initial_load_fails_on_multi_feed_key(spark, warehouse, tmp_path):
    rows = [feed_row("TWO", -1)]
    folder = write_tables(tmp_path, bond_main=rows, bond_evening=[feed_row("TWO", -2)])
    with pytest.raises(
        RunFailedError, match="bond_main several_feeds: 1, bond_evening several_feeds"
    ):
        run_initial_load(spark, folder, warehouse.folder.uri, CLOCK, strict=True)
    assert warehouse.latest().number == 0


def test_initial_load_rejects_non_empty_register(spark, warehouse, clean_folder):
    adopt_folder(warehouse, clean_folder)
    with pytest.raises(RunFailedError, match="already has rows"):
        run_initial_load(spark, clean_folder, warehouse.folder.uri, CLOCK)


def test_import_quarantines_constraint_violations(spark, warehouse, tmp_path):
    rows = [register_row(row_id, "A", tradingsession=None) for row_id in (5, 9)]
    rows += [register_row(1, "A", tradingsession=None, add_date=None)]
    folder = write_tables(tmp_path, session_register=rows)
    profile_df = queries.create_and_import_tables(spark, folder, warehouse.folder.uri)
    counts_df = profile_df.select("table_name", "row_count", "refused_rows").distinct()
    assert set(counts_df.collect()) == {("register", 1, 2), ("history", 0, 0)}
    rejected_df = (
        warehouse.latest().read("refused_session_register").select("id", "reasons")
    )
    assert dict(rejected_df.collect()) == {1: "add_date_missing", 9: "repeated_key"}
    assert last_id(warehouse.latest(), REGISTER) == 9


def test_import_overwrites_and_profiles_tables(
    spark, warehouse, clean_folder, odd_folder
):
    adopt_folder(warehouse, clean_folder)
    profile = queries.create_and_import_tables(
        spark, odd_folder, warehouse.folder.uri
    ).collect()

    required_columns = (
        "id securityid boardid id_iss add_date update_date register_id dt".split()
    )
    tables = generate_edge_case_tables()
    assert len(profile) == 36
    for column in profile:
        table = f"session_{column.table_name}"
        values = [row[column.column_name] for row in tables[table]]
        byte_lengths = [
            len(value.encode()) for value in values if isinstance(value, str)
        ]
        assert SCHEMAS[table].names[column.ordinal - 1] == column.column_name
        assert column.required == (column.column_name in required_columns)
        assert (column.row_count, column.null_count) == (
            len(values),
            values.count(None),
        )
        assert column.max_bytes == max(byte_lengths, default=None)
        assert column.description
    for table in (REGISTER, HISTORY):
        stored_df = spark.read.parquet(*warehouse.latest().table(table).folders).drop(
            KEY_HASH
        )
        assert_same_rows(stored_df, Tables(spark, odd_folder).read(table))
        assert all(field.metadata["comment"] for field in stored_df.schema)


def test_recreating_tables_preserves_schemas_and_id_counter(
    spark, warehouse, clean_folder
):
    adopt_folder(warehouse, clean_folder)
    snapshot = create_tables(warehouse)
    for table in (REGISTER, HISTORY):
        assert (
            snapshot.read(table).isEmpty()
            and snapshot.read(table).columns == SCHEMAS[table].names
        )
    run_initial_load(spark, clean_folder, warehouse.folder.uri, CLOCK)
    assert {row.id for row in warehouse.latest().read(REGISTER).collect()} == {41, 42}


def test_session_bounds_upsert_is_idempotent(spark, warehouse, odd_folder):
    feeds_df = Tables(spark, odd_folder).feeds()
    draft = warehouse.draft()
    early_df, late_df = (
        feeds_df.filter(f"loaded_at {op} '2022-04-20'") for op in ("<", ">=")
    )
    for batch_df in (late_df, early_df, late_df):
        bounds_df = upsert_session_bounds(
            draft, partial_bounds(batch_df.filter(is_valid()))
        )
    assert_same_rows(bounds_df, session_bounds(feeds_df))


def test_accepted_and_quarantined_rows_reconcile_with_feeds(
    spark, warehouse, odd_folder
):
    feeds_df = Tables(spark, odd_folder).feeds()
    snapshot = quarantine.split_feeds(warehouse, feeds_df)
    accepted_df = snapshot.read(quarantine.ACCEPTED_ROWS).drop("asset_class")
    quarantined_df = snapshot.read(quarantine.QUARANTINED_ROWS)
    assert_same_rows(
        accepted_df.union(quarantined_df.drop("reasons")), feeds_df.drop("asset_class")
    )
    violations = [
        (row.feed, reason)
        for row in quarantined_df.collect()
        for reason in row.reasons.split(",")
    ]
    counts = snapshot.read(quarantine.QUARANTINE_COUNTS).collect()
    assert sorted(counts) == sorted(
        {(*pair, violations.count(pair)) for pair in violations}
    )


def test_withdraw_day_preserves_all_other_rows(spark, warehouse, odd_folder):
    original_df = Tables(spark, odd_folder).read("bond_main")
    is_target_day = original_df.dt.eqNullSafe(day(-2))
    store_feed(warehouse, Tables(spark, odd_folder), "bond_main")

    assert_same_rows(
        withdraw_day(warehouse, "bond_main", day(-2)), original_df.filter(is_target_day)
    )

    assert withdraw_day(warehouse, "bond_main", day(-2)).isEmpty()
    assert_same_rows(
        warehouse.latest().read("bond_main"), original_df.filter(~is_target_day)
    )


def test_repair_is_idempotent(spark, warehouse, odd_folder):
    states = []
    for clock in (CLOCK, CLOCK.later(timedelta(hours=1))):
        queries.register_repair(spark, odd_folder, clock, warehouse.folder.uri)
        states.append(Tables(spark, warehouse.folder.uri))
    first, second = states
    assert_same_rows(second.register(), first.register())
    assert_same_rows(second.history(), first.history())

    inputs = Tables(spark, odd_folder)
    max_id = inputs.history().selectExpr("max(id)").first()[0]
    archived_df = first.history().filter(f"id > {max_id}").drop("id", "dt")
    assert 0 < archived_df.count() == archived_df.intersect(inputs.register()).count()


def test_feed_retention_preserves_session_bounds_and_all_rows(
    spark, warehouse, odd_folder
):
    original_df = Tables(spark, odd_folder).feeds()
    for folder in (odd_folder, odd_folder, warehouse.folder.uri):
        archived_df = retain_feeds(warehouse, Tables(spark, folder), day(-2)).read(
            ARCHIVED_ROWS
        )
        live_df = Tables(spark, warehouse.folder.uri).feeds()
        assert not archived_df.isEmpty()
        assert_same_rows(
            live_df.drop("asset_class").union(archived_df),
            original_df.drop("asset_class"),
        )
    assert_same_rows(session_bounds(live_df), session_bounds(original_df))

"""Test that lookups return exactly the matching rows and skip most of the stored data."""

from pathlib import Path
from random import Random
from shutil import copytree
from statistics import median

import duckdb
import pytest

from sessionbook.errors import SchemaMismatchError, SessionbookError
from sessionbook.plans.tables import create_tables, import_tables
from sessionbook.plans.usage import Usage
from sessionbook.reports.queries import trace_security
from sessionbook.schemas import HISTORY, REGISTER, SESSION_KEY
from sessionbook.sources.lookup_store import (
    DATE_COLUMN_BY_TABLE,
    build_lookup_store,
    look_up,
    refresh_lookup_store,
)
from sessionbook.sources.tables import Tables
from sessionbook.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, to_records
from tests.support.landing import LandingZone
from tests.support.odd_exchange import generate_edge_case_tables
from tests.support.rows import feed_row, register_row, write_rows, write_tables


def build_store(store, folder, **options):
    build_lookup_store(store, Tables(store.spark, folder), **options)
    return store.folder.uri


def refresh_store(store, folder, **options):
    """Refresh and verify the store, returning (action, rows written) for each changed table."""
    inputs = Tables(store.spark, folder)
    results = refresh_lookup_store(store, inputs, **options)
    changed = {
        table: (action, count) for table, action, count in results if action != "kept"
    }
    for table in changed:
        assert_same_rows(
            Tables(store.spark, store.folder.uri).read(table), inputs.read(table)
        )
    return changed


def rows_read(spark, df):
    with Usage().measuring(spark) as usage:
        df.collect()
    return usage.rows_read


def test_store_contains_all_rows_and_is_independent_of_input_files(
    spark, warehouse, odd_folder, tmp_path
):
    input_copy = Path(copytree(odd_folder, tmp_path / "input"))
    build_store(warehouse, str(input_copy))
    store = build_store(warehouse, str(input_copy), shelves=3)
    write_tables(input_copy)
    for table in DATE_COLUMN_BY_TABLE:
        assert_same_rows(
            Tables(spark, store).read(table), Tables(spark, odd_folder).read(table)
        )
    assert_same_rows(trace_security(spark, store), trace_security(spark, odd_folder))


def test_lookup_uses_exact_null_safe_matching(spark, warehouse, tmp_path):
    codes = ["A", "a", "A ", "", "é", "é", "Я", "%"]
    keys = [{}, {"boardid": ""}, {"tradingsession": None}, {"id_iss": None}, {}]
    rows = [feed_row(code, -1, **key) for code in codes for key in keys]
    store = build_store(warehouse, write_tables(tmp_path, bond_main=rows))
    full_key = {"boardid": "MAIN", "tradingsession": None, "id_iss": 7}
    for code in [*codes, "B"]:
        for key in ({}, {"boardid": ""}, {"boardid": "main"}, full_key):
            filters = {"securityid": code, **key}.items()
            actual = to_records(
                look_up(spark, store, "bond_main", code, **key).select(*SESSION_KEY)
            )
            assert all(filters <= row.items() for row in actual)
            assert len(actual) == sum(filters <= row.items() for row in rows)
    with pytest.raises(SessionbookError, match="by securityid, dt"):
        look_up(spark, store, "bond_main", "A", dt=None)


@pytest.mark.parametrize(("shelves", "share"), [(1, 0.15), (8, 0.08)])
def test_trace_reads_small_fraction_of_stored_rows(
    spark, warehouse, medium_folder, shelves, share
):
    store = build_store(warehouse, medium_folder, shelves=shelves)
    inputs = Tables(spark, medium_folder)
    pairs = sorted(
        inputs.read("share_main").select("securityid", "boardid").distinct().collect()
    )
    ratios = []
    for pair in Random(0).sample(pairs, 3):
        traces = [
            trace_security(spark, folder, *pair) for folder in (store, medium_folder)
        ]
        ratios.append(rows_read(spark, traces[0]) / rows_read(spark, traces[1]))
        assert_same_rows(*traces)
    assert 0 < median(ratios) < share


def test_bloom_filters_skip_row_groups_that_min_max_stats_cannot(
    spark, warehouse, tmp_path
):
    rows = [register_row(n, f"S{2 * n:05d}") for n in range(8_000)]
    folder = write_tables(tmp_path / "input", session_register=rows)
    store = build_store(Warehouse(spark, str(tmp_path / "store")), folder, shelves=1)
    assert rows_read(spark, look_up(spark, store, REGISTER, "S05001")) == 0
    assert rows_read(spark, look_up(spark, store, REGISTER, "S05000")) <= 1_100

    import_tables(warehouse, Tables(spark, folder))
    warehouse_uri = warehouse.folder.uri
    assert rows_read(spark, trace_security(spark, warehouse_uri, "S05001", "MAIN")) == 0
    assert (
        0
        < rows_read(spark, trace_security(spark, warehouse_uri, "S05000", "MAIN"))
        < 8_000 / 4
    )


@pytest.mark.usefixtures("hostile_settings")
def test_skewed_security_is_split_across_sorted_files(spark, warehouse, tmp_path):
    rows = [feed_row("FLOOD", -1)] * 6_000 + [feed_row(f"S{n}", -1) for n in range(600)]
    folder = write_tables(tmp_path / "input", bond_main=rows)
    repartitioned = Warehouse(spark, str(tmp_path / "split"))
    draft = repartitioned.draft()
    Tables(spark, folder).note_as_input_of(draft)
    draft.replace("bond_main", Tables(spark, folder).read("bond_main").repartition(6))
    draft.publish()
    store = build_store(warehouse, repartitioned.folder.uri, shelves=2).removeprefix(
        "file:"
    )
    file_codes = duckdb.sql(
        f"""select list(securityid order by file_row_number) from read_parquet(
            '{store}/bond_main/*/*/*.parquet', filename=1, file_row_number=1) group by filename"""
    ).fetchall()
    assert all(
        codes == sorted(codes) and codes.count("FLOOD") <= 3_000
        for (codes,) in file_codes
    )


def test_build_rejects_existing_warehouse_folder(warehouse, odd_folder):
    create_tables(warehouse)
    with pytest.raises(SessionbookError, match="a folder of its own"):
        build_store(warehouse, odd_folder)
    assert warehouse.latest().read(HISTORY).isEmpty()


def test_refresh_is_incremental_and_detects_modified_files(spark, warehouse, tmp_path):
    landing = LandingZone(tmp_path / "input", generate_edge_case_tables())
    landing.deliver(bond_main=[feed_row(f"S{n}", -9) for n in range(5_000)])
    feed_dir = landing.path / "bond_main.parquet"
    assert (
        refresh_store(warehouse, landing.folder).keys() == DATE_COLUMN_BY_TABLE.keys()
    )

    write_rows(
        feed_dir / "late [1].parquet",
        "bond_main",
        [feed_row("S1", -9), feed_row("NEW", -30)],
    )
    with Usage().measuring(spark) as usage:
        results = refresh_lookup_store(warehouse, Tables(spark, landing.folder))
    assert ("bond_main", "extended", 2) in results and 2 <= usage.rows_read < 100
    assert look_up(spark, warehouse.folder.uri, "bond_main", "S1").count() == 2
    assert (
        refresh_store(warehouse, landing.folder) == {}
        and warehouse.latest().number == 2
    )

    write_rows(feed_dir / "next.parquet", "bond_main", [feed_row("S1", -1)])
    assert refresh_store(warehouse, landing.folder, max_writes=2) == {
        "bond_main": ("compacted", 5_003)
    }
    assert (
        len(Tables(spark, warehouse.folder.uri).near_security("S1").paths("bond_main"))
        == 1
    )

    write_rows(feed_dir / "1.parquet", "bond_main", [feed_row("S2", -9)])
    assert refresh_store(warehouse, landing.folder) == {"bond_main": ("replaced", 4)}


def test_failed_refresh_commits_nothing_and_retry_writes_rows_once(
    spark, warehouse, tmp_path
):
    landing = LandingZone(tmp_path / "input", {})
    store = build_store(warehouse, landing.folder)
    write_rows(
        landing.path / "bond_main.parquet/1.parquet", "bond_main", [feed_row("A", -1)]
    )
    invalid_file = landing.path / "share_main.parquet/1.parquet"
    duckdb.sql(f"copy (select 'B' as securityid) to '{invalid_file}'")

    with pytest.raises(SchemaMismatchError, match="share_main lacks"):
        refresh_store(warehouse, landing.folder)

    assert look_up(spark, store, "bond_main", "A").isEmpty()
    write_rows(invalid_file, "share_main", [feed_row("B", -1)])
    expected = dict.fromkeys(("bond_main", "share_main"), ("extended", 1))
    assert refresh_store(warehouse, landing.folder) == expected

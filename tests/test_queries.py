"""Compare deterministic named queries with reference SQL on sample, edge-case and empty tables."""

import re

import pytest

from sessionbook.catalog import get_named_queries
from sessionbook.clock import RunClock
from sessionbook.plain_sql import QUERIES_WITHOUT_NEW_IDS, has_plain_sql
from tests.support.compare import (
    assert_same_but_for_new_ids,
    assert_same_rows,
    get_expected_result,
)
from tests.support.rows import at

QUERIES = get_named_queries()
QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if has_plain_sql(name)]
UNWANTED_OPERATORS = "Cartesian|NestedLoop|Python|Pandas"


def check(spark, name, folder, **query_kwargs):
    assert_matches = (
        assert_same_but_for_new_ids
        if name in QUERIES_WITHOUT_NEW_IDS
        else assert_same_rows
    )
    expected = get_expected_result(name, folder, **query_kwargs)
    assert_matches(QUERIES[name](spark, folder, **query_kwargs), expected)
    return expected.num_rows


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_reference_on_sample_tables(spark, name, small_folder):
    check(spark, name, small_folder)


@pytest.mark.usefixtures("hostile_settings")
@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_reference_on_edge_cases_with_hot_keys_in_other_time_zone(
    spark, events, name, odd_folder
):
    assert check(spark, name, odd_folder) > 0
    assert not re.search(UNWANTED_OPERATORS, events.operators())


@pytest.mark.parametrize(
    "name",
    sorted(set(QUERIES) - set(QUERIES_WITH_REFERENCE_SQL) - {"scheduled_backfill"}),
)
def test_queries_without_reference_avoid_cross_joins_and_python_udfs(
    spark, events, name, odd_folder
):
    assert QUERIES[name](spark, odd_folder).collect()
    assert not re.search(UNWANTED_OPERATORS, events.operators())


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_reference_on_empty_tables(spark, name, empty_folder):
    check(spark, name, empty_folder)


@pytest.mark.parametrize(
    "name",
    sorted(
        set(QUERIES) - set(QUERIES_WITH_REFERENCE_SQL) - {"create_and_import_tables"}
    ),
)
def test_queries_without_reference_return_no_rows_on_empty_tables(
    spark, name, empty_folder
):
    assert QUERIES[name](spark, empty_folder).collect() == []


@pytest.mark.parametrize(
    "name",
    [
        "report_frozen_perpetuals",
        "session_activity_spells",
        "board_migrations",
        "stream_status_events",
    ],
)
def test_matches_reference_with_custom_run_time_and_inactivity_threshold(
    spark, name, odd_folder
):
    assert (
        check(spark, name, odd_folder, clock=RunClock(at(-1, 23.5), silence_days=4)) > 0
    )


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("report_updated_on_day", "update_date", True),
        ("report_history_on_day", "update_date", True),
        ("report_open_maturing", "matdate", False),
    ],
)
def test_reports_are_sorted(spark, odd_folder, name, column, descending):
    values = [row[column] for row in QUERIES[name](spark, odd_folder).collect()]
    assert len(set(values)) > 1 and values == sorted(values, reverse=descending)

"""SQL queries that reference tables by name always read the latest published version."""

import pytest
from sessionbook.errors import SessionbookError
from sessionbook.plans.tables import adopt_tables, create_tables
from sessionbook.schemas import FEEDS, HISTORY, REGISTER, SCHEMAS
from sessionbook.sources.sql import name_tables, run_sql
from sessionbook.sources.tables import Tables
from tests.support.compare import assert_same_rows
from tests.support.rows import day

VIEW_TABLES = (REGISTER, HISTORY, *FEEDS)


def assert_views_match_tables(spark, database, folder, tables=(REGISTER, HISTORY)):
    for table in tables:
        view_df = spark.sql(f"select * from {database}.{table}")
        assert_same_rows(view_df, Tables(spark, folder).read(table))


def test_describe_shows_declared_types_and_column_comments(spark, warehouse):
    create_tables(warehouse)
    database = name_tables(warehouse)
    for table in VIEW_TABLES:
        fields = SCHEMAS[table]
        expected = [
            (f.name, f.dataType.simpleString(), f.metadata["comment"]) for f in fields
        ]
        assert spark.sql(f"describe {database}.{table}").collect() == expected
        assert spark.table(f"{database}.{table}").isEmpty()


def test_run_sql_resolves_unqualified_names_without_catalog_entries(
    spark, warehouse, odd_folder
):
    adopt_tables(warehouse, Tables(spark, odd_folder))
    spark.sql(f"drop database {name_tables(warehouse)} cascade")
    statement = "select h.id from session_history h join session_register r on r.id = register_id"

    result_df = run_sql(spark.newSession(), warehouse.folder.uri, statement)

    assert not result_df.isEmpty()
    assert_same_rows(result_df, run_sql(spark, odd_folder, statement))
    assert spark.catalog.currentDatabase() == "default"


def test_run_sql_scans_only_queried_table_with_filter_pushdown(
    spark, odd_folder, capsys
):
    df = run_sql(
        spark, odd_folder, "select id from session_register where securityid = 'A'"
    )
    df.explain("formatted")
    assert "EqualTo(securityid,A)" in capsys.readouterr().out
    assert [REGISTER in file for file in df.inputFiles()] == [True]


@pytest.mark.parametrize("database", ["default", "taken", "no good"])
def test_rejects_database_not_owned_by_warehouse(spark, warehouse, database):
    spark.sql(
        "create database if not exists taken comment 'The published tables of another'"
    )
    with pytest.raises(SessionbookError, match=database):
        name_tables(warehouse, database)
    assert warehouse.latest().number == 0

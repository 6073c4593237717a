"""Compare Spark results with DuckDB over the same input folder."""

from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from sessionbook.clock import DEFAULT_CLOCK, RunClock
from sessionbook.plain_sql import render_plain_sql
from sessionbook.schemas import SCHEMAS


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory connection with a copy of each input table."""
    connection = duckdb.connect(config={"threads": 1})
    connection.execute("set timezone = 'UTC'")
    for table in SCHEMAS:
        connection.execute(f"create table {table} as from '{folder}/{table}.parquet'")
    return connection


def fetch(connection: duckdb.DuckDBPyConnection, sql: str) -> pa.Table:
    return pa.table(connection.sql(sql))


def get_expected_result(
    name: str, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> pa.Table:
    """Run the named query's plain SQL in DuckDB and return the result."""
    return fetch(connect(folder), render_plain_sql(name, clock))


def to_records(data: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries with timezone-aware timestamps."""
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table, wanted: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order but counting duplicates."""
    actual, wanted = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, wanted)
    )
    assert actual.column_names == wanted.column_names
    got = _to_multiset(actual)
    want = _to_multiset(wanted)
    assert (
        got == want
    ), f"unexpected {list(got - want)[:3]}, missing {list(want - got)[:3]}"


def assert_same_but_for_new_ids(
    actual: DataFrame, wanted: pa.Table, last_id: int = 0
) -> None:
    """Assert that rows match apart from newly generated IDs, which are null in `wanted`.

    Generated IDs must be unique and greater than `last_id` and every existing ID.
    """
    actual = actual.toArrow()
    last_id = max([last_id, *wanted["id"].drop_null().to_pylist()])
    ids = actual["id"].to_pylist()
    assert None not in ids and len(set(ids)) == len(ids)
    masked_ids = pa.array(
        [row_id if row_id <= last_id else None for row_id in ids], pa.int64()
    )
    assert_same_rows(
        actual.set_column(actual.column_names.index("id"), "id", masked_ids), wanted
    )


def _to_multiset(table: pa.Table) -> Counter:
    return Counter(tuple(map(_to_hashable, row.values())) for row in table.to_pylist())


def _to_hashable(value: object) -> object:
    if isinstance(value, float):
        return round(value, 9)
    return tuple(value) if isinstance(value, list) else value

"""A copy of the register, history and feeds optimized for point lookups by security.

Lookups avoid a full scan through four levels of data skipping, all built into Parquet or Spark:

1. Partition pruning: a hash of the security selects its bucket, and no other bucket is listed.
2. Files are range-partitioned and sorted, so min/max statistics skip most row groups.
3. Bloom filters skip row groups whose range covers a code or issue id they do not contain.
4. Pages are small, and the column index skips those before and after the security.
"""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, spark_partition_id

from sessionbook.errors import SessionbookError
from sessionbook.operators.observed import write_with_counts
from sessionbook.runtime import run_concurrently, shuffle_partitions
from sessionbook.schemas import (
    FEEDS,
    HISTORY,
    LISTING_KEY,
    REGISTER,
    SCHEMAS,
    SESSION_KEY,
)
from sessionbook.sources.columns import TableFiles
from sessionbook.sources.skipping import BLOOM_FILTERS, SHELF, SHELVES, bucket_column
from sessionbook.sources.tables import FILE_IDENTITY, Tables
from sessionbook.sources.warehouse import DraftVersion, Version, Warehouse

# Maps each table in the store to its trading day column.
DATE_COLUMN_BY_TABLE = {
    **dict.fromkeys(FEEDS, "dt"),
    **dict.fromkeys((REGISTER, HISTORY), "max_dayoftrade"),
}
# Metadata table that tracks the input files already ingested into the store.
COPIED_FILES = "copied_files"
MAX_WRITES = 16

_MAX_BUCKETS = 1_024
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.row.count.limit": 1_000,
}


class RefreshResult(NamedTuple):
    """The action a refresh took on a table and the number of rows it wrote."""

    table_name: str
    action: str
    written_rows: int


def build_lookup_store(
    store: Warehouse, inputs: Tables, shelves: int | None = None
) -> Version:
    """Rebuild all seven tables in full and publish them atomically, overwriting the store.

    ``shelves`` is the bucket count and defaults to the number of shuffle partitions, up to 1,024.
    Rows are range-partitioned, so a heavily skewed security is spread across many write tasks.
    """
    draft = _create_store_draft(store)
    _reset_store(draft, shelves)
    _ingest_new_files(draft, inputs, MAX_WRITES)
    return draft.publish()


def refresh_lookup_store(
    store: Warehouse, inputs: Tables, max_writes: int = MAX_WRITES
) -> list[RefreshResult]:
    """Incrementally update the store to match a full rebuild, reading only files not yet ingested.

    A table with no new files is ``kept``. New files are appended (``extended``), as happens to the
    feeds and history after a run. If an ingested file was modified or deleted, as the register's
    are in every run, the table is ``replaced``. A lookup opens one directory per write, so a table
    that would exceed ``max_writes`` is ``compacted``: re-sorted and rewritten with its new rows.

    All tables are published atomically, and only if something changed. A missing store is built.
    """
    draft = _create_store_draft(store)
    if COPIED_FILES not in draft.tables:
        _reset_store(draft, draft.notes.get(SHELVES))
    results = _ingest_new_files(draft, inputs, max_writes)
    if any(result.action != "kept" for result in results):
        draft.publish()
    return results


def look_up(
    spark: SparkSession,
    store: str,
    table: str,
    securityid: str,
    **key: str | int | None,
) -> DataFrame:
    """Return a table's rows for a security, optionally filtered on other session key columns.

    ``key`` accepts ``boardid``, ``tradingsession`` and ``id_iss``. Strings are matched exactly, and
    None matches nulls.
    """
    if table not in DATE_COLUMN_BY_TABLE or not key.keys() <= set(SESSION_KEY):
        raise SessionbookError(
            f"cannot look up {table} by {', '.join(['securityid', *key])}"
        )
    df = Tables(spark, store).near_security(securityid).read(table)
    for name, value in {"securityid": securityid, **key}.items():
        df = df.filter(isnull(name) if value is None else col(name) == value)
    return df


def summarize_store(store: Tables) -> DataFrame:
    """Return the row count, issue ids and date range for each table, security and board."""
    table_dfs = (
        store.read(name).selectExpr(
            f"'{name}' as table_name", *SESSION_KEY, f"{date_column} as day"
        )
        for name, date_column in DATE_COLUMN_BY_TABLE.items()
    )
    return (
        reduce(DataFrame.union, table_dfs)
        .groupBy("table_name", *LISTING_KEY, "id_iss")
        .agg(
            expr("count(*) as rows"),
            expr("min(day) as first"),
            expr("max(day) as last"),
        )
        .groupBy("table_name", *LISTING_KEY)
        .agg(
            expr("sum(rows) as row_count"),
            expr("sort_array(collect_list(id_iss)) as issue_ids"),
            expr("min(first) as first_day"),
            expr("max(last) as last_day"),
        )
    )


def build_refresh_report(store: Tables, results: Sequence[RefreshResult]) -> DataFrame:
    """Return each table's refresh result with its current row count as ``stored_rows``."""

    def build_report_row(result: RefreshResult) -> DataFrame:
        return store.read(result.table_name).agg(
            lit(result.table_name).alias("table_name"),
            lit(result.action).alias("action"),
            lit(result.written_rows).cast("long").alias("written_rows"),
            expr("count(*) as stored_rows"),
        )

    return reduce(DataFrame.union, map(build_report_row, results))


def _create_store_draft(store: Warehouse) -> DraftVersion:
    draft = store.draft()
    if draft.tables and SHELVES not in draft.notes:
        raise SessionbookError(
            f"{store.folder.uri} is in use; give the store a folder of its own"
        )
    return draft


def _reset_store(draft: DraftVersion, shelves: int | None) -> None:
    for table in (*DATE_COLUMN_BY_TABLE, COPIED_FILES):
        draft.tables.pop(table, None)
    draft.notes[SHELVES] = shelves or min(shuffle_partitions(draft.spark), _MAX_BUCKETS)


def _ingest_new_files(
    draft: DraftVersion, inputs: Tables, max_writes: int
) -> list[RefreshResult]:
    """Ingest from one snapshot of the file listing, leaving later arrivals for the next refresh."""
    tables = list(DATE_COLUMN_BY_TABLE)
    listing_df = inputs.feed_files(tables)
    ingested_df = (
        draft.read(COPIED_FILES)
        if COPIED_FILES in draft.tables
        else listing_df.filter("false")
    )
    current_df = draft.replace(COPIED_FILES, listing_df)
    join_keys = ["feed", *FILE_IDENTITY]
    changed_tables_df = (
        ingested_df.join(current_df, join_keys, "left_anti").select("feed").distinct()
    )
    stale_tables = {table for (table,) in changed_tables_df.collect()} | (
        DATE_COLUMN_BY_TABLE.keys() - draft.tables.keys()
    )
    retained_df = ingested_df.filter(~col("feed").isin(stale_tables))
    new_files = (
        current_df.join(retained_df, join_keys, "left_anti")
        .select("feed", "path")
        .collect()
    )

    def refresh_table(files: TableFiles) -> RefreshResult:
        table = files.table
        df = files.read(draft.spark, SCHEMAS[files.table])
        if table in stale_tables:
            action = "replaced"
        elif not files.paths:
            return RefreshResult(table, "kept", 0)
        elif (
            len({folder.rpartition("/")[0] for folder in draft.table(table).folders})
            < max_writes
        ):
            action = "extended"
        else:
            action = "compacted"
            df = draft.read(table).union(df.select(SCHEMAS[table].names))
        if action != "extended":
            draft.link(table, SCHEMAS[table])
        return RefreshResult(table, action, _append_to_buckets(draft, table, df))

    table_files = inputs.checked_feed_files(new_files, tables)
    return list(
        run_concurrently(
            draft.spark, *(partial(refresh_table, files) for files in table_files)
        )
    )


def _append_to_buckets(draft: DraftVersion, table: str, df: DataFrame) -> int:
    """Append rows to a table's buckets as sorted files and return the number of rows written."""
    sort_columns = (SHELF, *SESSION_KEY, DATE_COLUMN_BY_TABLE[table])
    # Salt with the input partition id: it splits even exact duplicates and is stable on task retry.
    extra_columns = {
        SHELF: bucket_column(draft.notes[SHELVES]),
        "origin": spark_partition_id(),
    }

    def write_sorted(partitioned_df: DataFrame) -> None:
        options = BLOOM_FILTERS | _PARQUET_WRITE_OPTIONS
        draft.append_partitions(
            table, partitioned_df.sortWithinPartitions(*sort_columns), SHELF, options
        )

    partitioned_df = df.withColumns(extra_columns).repartitionByRange(
        *sort_columns, "origin"
    )
    _, counts = write_with_counts(partitioned_df, {"rows": "true"}, write_sorted)
    return counts["rows"]

"""Spark catalog views that expose the published tables to SQL.

Each table is a view with column comments. The register and history views both select from a shared
view, ``published_rows``, so one catalog update switches both to the next run atomically. Views do
not cache file listings, so readers never need to refresh, even when new feed files arrive.
"""

import re
from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from sessionbook.errors import SessionbookError
from sessionbook.schemas import FEEDS, HISTORY, HISTORY_SCHEMA, REGISTER, SCHEMAS
from sessionbook.sources.files import Folder, escape_glob

_PUBLISHED_ROWS = "published_rows"


def get_database_name(warehouse_uri: str) -> str:
    """Return a database name that is unique to the warehouse."""
    return f"sessionbook_{_short_hash(warehouse_uri)}"


def ensure_database(spark: SparkSession, database: str, warehouse_uri: str) -> None:
    """Create the warehouse's database if needed. Raise if the name is used for something else."""
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise SessionbookError(f"{database!r} cannot name a database")
    description = f"The published tables of {warehouse_uri}"
    spark.sql(
        f"create database if not exists `{database}` comment {_quote_sql_string(description)}"
    )
    if spark.catalog.getDatabase(f"`{database}`").description != description:
        raise SessionbookError(
            f"the database {database} does not belong to {warehouse_uri}"
        )


def register_views(
    spark: SparkSession,
    database: str,
    warehouse_uri: str,
    get_paths: Callable[[str], Sequence[str]],
) -> None:
    """Create or update the register, history and feed views over the files from ``get_paths``."""
    ensure_database(spark, database, warehouse_uri)
    shared_view = f"`{database}`.{_PUBLISHED_ROWS}"
    union_query = " union all ".join(
        f"select '{table}' as table_name, * from"
        f" ({_build_select_query(spark, table, get_paths(table), warehouse_uri, HISTORY_SCHEMA)})"
        for table in (REGISTER, HISTORY)
    )
    ddl_command = "alter" if spark.catalog.tableExists(shared_view) else "create"
    spark.sql(f"{ddl_command} view {shared_view} as {union_query}")
    for table in (REGISTER, HISTORY):
        table_query = f"select {', '.join(SCHEMAS[table].names)} from {shared_view} where table_name = '{table}'"
        _create_or_replace_view(spark, database, table, table_query)
    for feed in FEEDS:
        _create_or_replace_view(
            spark,
            database,
            feed,
            _build_select_query(
                spark, feed, get_paths(feed), warehouse_uri, SCHEMAS[feed]
            ),
        )


def _create_or_replace_view(
    spark: SparkSession, database: str, table: str, query: str
) -> None:
    """Create or replace a table's view, unless its definition is unchanged."""
    view_name = f"`{database}`.{table}"
    hash_property = ("definition", _short_hash(query))
    if spark.catalog.tableExists(view_name):
        if hash_property in spark.sql(f"show tblproperties {view_name}").collect():
            return
    columns = (
        f"{f.name} comment {_quote_sql_string(f.metadata['comment'])}"
        for f in SCHEMAS[table]
    )
    spark.sql(
        f"create or replace view {view_name} ({', '.join(columns)})"
        f" tblproperties ({' = '.join(map(_quote_sql_string, hash_property))}) as {query}"
    )


def _build_select_query(
    spark: SparkSession,
    table: str,
    paths: Sequence[str],
    warehouse_uri: str,
    target_schema: StructType,
) -> str:
    """Build a query that selects a table as ``target_schema``, with nulls for missing columns."""
    root = f"{warehouse_uri}/"
    relative_paths = [
        escape_glob(path.removeprefix(root)) for path in paths if path.startswith(root)
    ]
    external_paths = (path for path in paths if not path.startswith(root))
    patterns = [
        escape_glob(path) for path in external_paths if Folder(spark, path).has("")
    ]
    if any(Folder(spark, path).has("") for path in paths if path.startswith(root)):
        # Use one glob so the table is a single scan, however many runs have written to it.
        patterns.append(f"{escape_glob(root)}{{{','.join(relative_paths)}}}")

    def build_projection(source_columns: Sequence[str]) -> str:
        return ", ".join(
            f"cast({f.name if f.name in source_columns else 'null'} as {f.dataType.simpleString()})"
            f" as {f.name}"
            for f in target_schema
        )

    scans = [
        f"select {build_projection(SCHEMAS[table].names)} from parquet.`{pattern.replace('`', '``')}`"
        for pattern in patterns
        if spark.read.schema(SCHEMAS[table]).parquet(pattern).inputFiles()
    ]
    return " union all ".join(scans) or f"select {build_projection(())} where false"


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


def _short_hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()[:16]

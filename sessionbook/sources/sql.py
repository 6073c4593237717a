"""Query warehouse tables by name with Spark SQL."""

from pyspark.sql import DataFrame, SparkSession

from sessionbook.sources.names import ensure_database, get_database_name, register_views
from sessionbook.sources.warehouse import SQL_DATABASE, Warehouse


def name_tables(warehouse: Warehouse, database: str | None = None) -> str:
    """Expose the register, history and feeds as catalog views and return the database name.

    From then on, every job that publishes updates the views, and a failed job leaves them as is.
    With a shared metastore this applies to all sessions; other sessions call ``register_tables``.
    """
    draft = warehouse.draft()
    warehouse_uri = warehouse.folder.uri
    database = (
        database or draft.notes.get(SQL_DATABASE) or get_database_name(warehouse_uri)
    )
    if draft.notes.get(SQL_DATABASE) != database:
        ensure_database(warehouse.spark, database, warehouse_uri)
        draft.notes[SQL_DATABASE] = database
        draft.publish()
    return register_tables(warehouse)


def register_tables(warehouse: Warehouse) -> str:
    """Register the latest version in this session's catalog and return the database name."""
    latest = warehouse.latest()
    warehouse_uri = warehouse.folder.uri
    database = latest.notes.get(SQL_DATABASE) or get_database_name(warehouse_uri)
    register_views(warehouse.spark, database, warehouse_uri, latest.paths)
    return database


def run_sql(spark: SparkSession, folder: str, statement: str) -> DataFrame:
    """Run a SQL statement against a warehouse or input directory using unqualified table names."""
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(f"`{register_tables(Warehouse(spark, folder))}`")
    try:
        return spark.sql(statement)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)

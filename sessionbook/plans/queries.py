"""Named queries that run the jobs on a folder of tables and return the published results.

The input folder is never modified. Jobs publish to ``output``, or to a new shared folder. They
start from the register in ``output`` if it exists, and otherwise from the one in the input folder.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from sessionbook.clock import DEFAULT_CLOCK, RunClock
from sessionbook.errors import RunFailedError
from sessionbook.functions.validity import is_valid
from sessionbook.plans.history_backfill import run_history_backfill
from sessionbook.plans.id_counters import last_id, reserve_ids
from sessionbook.plans.initial_load import run_initial_load
from sessionbook.plans.intake import upsert_session_bounds
from sessionbook.plans.repair import REPAIRED_ROWS, run_repair
from sessionbook.plans.run_log import read_run_log
from sessionbook.plans.runs import RunResult
from sessionbook.plans.sequences import run_backfill, run_rebuild
from sessionbook.plans.tables import (
    import_tables_if_absent,
    create_tables,
    describe_table,
    import_tables,
)
from sessionbook.quality.keys import count_source_violations
from sessionbook.register.bounds import partial_bounds
from sessionbook.register.suspensions import RESTORED_COLUMNS
from sessionbook.schemas import BOND, HISTORY, REGISTER, SHARE
from sessionbook.sources.lookup_store import refresh_lookup_store, build_refresh_report
from sessionbook.sources.scratch import materialize_for_session, get_output_warehouse
from sessionbook.sources.sql import name_tables
from sessionbook.sources.tables import Tables
from sessionbook.sources.warehouse import Version, Warehouse

_SHORT_NAMES = {REGISTER: "register", HISTORY: "history"}
_DAYS_PER_WEEK = 7


def create_and_import_tables(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Create the register and history tables, import existing rows, and describe every column."""
    published_version = import_tables(
        get_output_warehouse(spark, output), Tables(spark, folder)
    )
    descriptions = (
        describe_table(published_version, table).selectExpr(
            f"'{name}' as table_name", "*"
        )
        for table, name in _SHORT_NAMES.items()
    )
    return reduce(DataFrame.union, descriptions)


def initial_load(
    spark: SparkSession,
    folder: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Load an empty register from the feeds and listings, and return it."""
    warehouse_uri = get_output_warehouse(spark, output).folder.uri
    run_initial_load(spark, folder, warehouse_uri, clock)
    return Tables(spark, warehouse_uri).register()


def reset_and_reload(
    spark: SparkSession,
    folder: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the stored tables, with the daily run 30 minutes after the initial load."""
    warehouse_uri = _import_into_warehouse(spark, folder, output).folder.uri
    updates = run_rebuild(
        spark, folder, warehouse_uri, clock, clock.later(timedelta(minutes=30))
    )
    return updates.register


def scheduled_backfill(
    spark: SparkSession,
    folder: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Replay an initial load and a week of daily runs; return the register with archive counts."""
    warehouse_uri = get_output_warehouse(spark, output).folder.uri
    first_day = clock.days_back(_DAYS_PER_WEEK)
    run_backfill(
        spark, folder, warehouse_uri, first_day, clock.run_day, clock.silence_days
    )
    tables = Tables(spark, warehouse_uri)
    return _with_copy_counts(tables.register(), tables.history())


def register_repair(
    spark: SparkSession,
    folder: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Repair stored values that merges never correct; return the register with repair reasons."""
    warehouse = _import_into_warehouse(spark, folder, output)
    run_repair(spark, folder, warehouse.folder.uri, clock)
    tables = Tables(spark, warehouse.folder.uri)
    reasons_df = warehouse.latest().read(REPAIRED_ROWS)
    return _with_copy_counts(
        tables.register().join(reasons_df, "id", "left"), tables.history()
    )


def share_history_backfill(
    spark: SparkSession,
    folder: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Backfill past share suspensions missing from the history, and return the new rows."""
    warehouse = _import_into_warehouse(spark, folder, output)
    is_new = col("id") > last_id(warehouse.latest(), HISTORY)
    run_history_backfill(spark, folder, warehouse.folder.uri, clock)
    return (
        warehouse.latest().read(HISTORY).filter(is_new).select("id", *RESTORED_COLUMNS)
    )


def new_session_ids(
    spark: SparkSession,
    folder: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Reserve register ids for session keys that have none yet. The ids are never reissued."""
    return reserve_ids(
        _import_into_warehouse(spark, folder, output),
        Tables(spark, folder).feeds(),
        clock,
    )


def _import_into_warehouse(
    spark: SparkSession, folder: str, output: str | None
) -> Warehouse:
    warehouse = get_output_warehouse(spark, output)
    import_tables_if_absent(warehouse, Tables(spark, folder))
    return warehouse


def _count_rows_by_name(spark: SparkSession, database: str) -> DataFrame:
    def count_rows_per_day(table: str) -> DataFrame:
        columns = spark.sql(f"describe table {database}.{table}").collect()
        return spark.sql(f"""select '{_SHORT_NAMES[table]}' as table_name,
                    date '1970-01-01' + int(floor(unix_seconds(update_date) / 86400)) as update_day,
                    count(*) as row_count,
                    count_if(end_session_date is null) as open_rows,
                    count(distinct securityid) as security_count,
                    {sum(bool(column.comment) for column in columns)} as described_columns
                from {database}.{table}
                group by update_day""")

    return reduce(DataFrame.union, map(count_rows_per_day, _SHORT_NAMES))


def _with_copy_counts(register_df: DataFrame, history_df: DataFrame) -> DataFrame:
    archive_counts_df = (
        history_df.groupBy("register_id").count().toDF("id", "archived_copies")
    )
    return register_df.join(archive_counts_df, "id", "left").fillna(
        0, "archived_copies"
    )


def _summarize_table(version: Version, table: str, clock: RunClock) -> DataFrame:
    timestamp_col = col("update_date" if table == REGISTER else "dt")
    return version.read(table).agg(
        lit(_SHORT_NAMES[table]).alias("table_name"),
        expr("count(*) as row_count"),
        expr("count(distinct id) as distinct_ids"),
        expr("count_if(end_session_date is null) as open_rows"),
        count_if(timestamp_col == clock.run_time).alias("stamped_rows"),
    )

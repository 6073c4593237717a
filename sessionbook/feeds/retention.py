"""Archive old feed rows, keeping those that the daily run's result depends on."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit

from sessionbook.functions.validity import is_valid
from sessionbook.operators.joins import salted_join
from sessionbook.schemas import FEED_SESSION_KEY, FEEDS, SCHEMAS
from sessionbook.sources.tables import Tables
from sessionbook.sources.warehouse import Version, Warehouse

ARCHIVED_ROWS = "archived_feed_rows"

# Pack both dates into one bigint, so that max() picks the latest trade date, then the earliest day.
_DEAL_SORT_KEY_SQL = (
    "shiftleft(bigint(unix_date(lasttradedate)), 32) + (2147483647L - unix_date(dt))"
)
_LAST_DEAL_DAY_SQL = (
    f"date_from_unix_date(int(2147483647L - (max({_DEAL_SORT_KEY_SQL}) & 4294967295L)))"
)


def mark_live_rows(feed_rows: DataFrame, cutoff: date) -> DataFrame:
    """Add a ``live`` flag, false for rows before the cutoff that no session's bounds depend on.

    A session needs the valid rows from its first day, its last day, and the first day that
    reports its last trade date. Rows with a null ``dt`` stay live.
    """
    required_days = (
        feed_rows.filter(is_valid())
        .groupBy(*FEED_SESSION_KEY)
        .agg(expr(f"array(min(dt), max(dt), {_LAST_DEAL_DAY_SQL}) as needed_days"))
    )
    is_old = col("dt") < cutoff
    is_live = is_valid() & expr("array_contains(needed_days, dt) is true")
    old_rows = salted_join(
        feed_rows.filter(is_old), required_days, FEED_SESSION_KEY, "left"
    )
    recent_rows = feed_rows.filter(~is_old | isnull("dt")).withColumn("live", lit(True))
    return recent_rows.unionByName(
        old_rows.withColumn("live", is_live).drop("needed_days")
    )


def retain_feeds(warehouse: Warehouse, inputs: Tables, cutoff: date) -> Version:
    """Publish the live rows of each feed and the archive. Jobs can use the warehouse as input.

    If the input is the warehouse itself, its live rows are split again and the archive is appended
    to. For any other input both are overwritten. Either way a retry never archives a row twice.
    """
    inputs.require_columns(*FEEDS)
    draft = warehouse.draft()
    feed_rows = inputs.feeds().drop("asset_class")
    output_dir = draft.new_entry("retained_feeds")
    partition_col = expr("if(live, feed, 'archive_' || feed)")
    labeled_rows = (
        mark_live_rows(feed_rows, cutoff).withColumn("part", partition_col).drop("live")
    )
    labeled_rows.write.partitionBy("part").parquet(warehouse.folder.path(output_dir))

    new_folders = warehouse.folder.subfolders(output_dir)
    existing_archive = (
        draft.tables[ARCHIVED_ROWS].folders if ARCHIVED_ROWS in draft.tables else ()
    )
    archive_folders = []
    for feed in FEEDS:
        is_in_place = feed in draft.tables and draft.table(
            feed
        ).folders == inputs.paths(feed)
        candidate_folders = (
            [*existing_archive, *new_folders] if is_in_place else new_folders
        )
        archive_folders += [
            folder
            for folder in candidate_folders
            if folder.endswith(f"=archive_{feed}")
        ]
        draft.link(
            feed,
            SCHEMAS[feed],
            [path for path in new_folders if path.endswith(f"={feed}")],
        )
    draft.link(ARCHIVED_ROWS, feed_rows.schema, archive_folders)
    inputs.note_as_input_of(draft)
    return draft.publish()


def count_rows_by_retention(
    live_rows: DataFrame, archived_rows: DataFrame
) -> DataFrame:
    """Count live and archived rows per feed, board and day."""
    group_key = ("feed", "boardid", "dt")
    return (
        live_rows.selectExpr(*group_key, "true as live")
        .union(archived_rows.selectExpr(*group_key, "false"))
        .groupBy(*group_key)
        .agg(
            expr("count_if(live) as live_rows"),
            expr("count_if(not live) as archived_rows"),
        )
    )

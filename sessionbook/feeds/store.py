"""Store feeds partitioned by trading day, so that a day can be removed without a rewrite."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from sessionbook.schemas import SCHEMAS, SESSION_KEY
from sessionbook.sources.tables import Tables
from sessionbook.sources.warehouse import Warehouse

_PARTITION_COLUMN = "trading_day"


def store_feed(warehouse: Warehouse, inputs: Tables, feed: str) -> None:
    """Publish a copy of a feed. Jobs that take the warehouse as input then read the copy."""
    inputs.require_columns(feed)
    draft = warehouse.draft()
    entry = draft.new_entry(feed)
    # Rebalancing coalesces small days into one task and splits large ones across several.
    feed_df = (
        inputs.read(feed)
        .hint("rebalance", "dt")
        .withColumn(_PARTITION_COLUMN, col("dt"))
    )
    feed_df.write.partitionBy(_PARTITION_COLUMN).parquet(warehouse.folder.path(entry))
    draft.link(feed, SCHEMAS[feed], warehouse.folder.subfolders(entry))
    inputs.note_as_input_of(draft)
    draft.publish()


def withdraw_day(warehouse: Warehouse, feed: str, day: date) -> DataFrame:
    """Publish a new version of a stored feed without one trading day; return the removed rows.

    The partition's files are not deleted, so earlier versions remain readable.
    """
    draft = warehouse.draft()
    schema, paths = draft.table(feed)
    removed_paths = [
        path for path in paths if path.endswith(f"/{_PARTITION_COLUMN}={day}")
    ]
    draft.link(feed, schema, [path for path in paths if path not in removed_paths])
    draft.publish()
    return draft.spark.read.schema(schema).parquet(*removed_paths)


def find_affected_sessions(remaining_df: DataFrame, removed_df: DataFrame) -> DataFrame:
    """Return the sessions whose first day, last day or last trade date the removal changes."""
    columns = (*SESSION_KEY, "dt", "lasttradedate")
    df = remaining_df.selectExpr(*columns, "true as kept").union(
        removed_df.selectExpr(*columns, "false")
    )
    bounds = {
        "begin": "min(dt)",
        "last_day": "max(dt)",
        "last_deal": "max(lasttradedate)",
    }
    bound_aggregates = [
        expr(aggregate)
        for name, bound in bounds.items()
        for aggregate in (
            f"{bound} as old_{name}",
            f"{bound} filter (where kept) as new_{name}",
        )
    ]
    return (
        df.filter("dt is not null")
        .groupBy(*SESSION_KEY)
        .agg(*bound_aggregates, expr("count_if(not kept) as removed_rows"))
        .filter(
            " or ".join(f"old_{name} is distinct from new_{name}" for name in bounds)
        )
    )

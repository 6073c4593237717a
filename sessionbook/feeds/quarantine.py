"""Quarantine the feed rows that fail the register's validation checks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, split

from sessionbook.functions.validity import failed_check_names, is_valid
from sessionbook.runtime import run_concurrently
from sessionbook.sources.warehouse import Version, Warehouse

ACCEPTED_ROWS = "accepted_rows"
QUARANTINED_ROWS = "quarantined_rows"
QUARANTINE_COUNTS = "quarantine_counts"


def invalid_rows(feed_rows: DataFrame) -> DataFrame:
    """Return the invalid rows unchanged, with ``reasons`` listing every failed check."""
    return (
        feed_rows.filter(~is_valid())
        .drop("asset_class")
        .withColumn("reasons", failed_check_names())
    )


def count_by_reason(quarantined: DataFrame) -> DataFrame:
    """Count quarantined rows per feed and reason; a row counts under each of its reasons."""
    return (
        quarantined.select("feed", explode(split("reasons", ",")).alias("reason"))
        .groupBy("feed", "reason")
        .agg(count("*").alias("row_count"))
    )


def split_feeds(warehouse: Warehouse, feed_rows: DataFrame) -> Version:
    """Publish the accepted rows, the quarantined rows and the counts by reason as three tables."""
    draft = warehouse.draft()

    def write_quarantine_tables() -> None:
        quarantined = draft.replace(QUARANTINED_ROWS, invalid_rows(feed_rows))
        draft.replace(QUARANTINE_COUNTS, count_by_reason(quarantined))

    accepted = feed_rows.filter(is_valid())
    run_concurrently(
        draft.spark,
        write_quarantine_tables,
        lambda: draft.replace(ACCEPTED_ROWS, accepted),
    )
    return draft.publish()

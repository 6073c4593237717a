"""Ingest feed files into one table as they arrive, excluding invalid rows and exact duplicates."""

from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from sessionbook.feeds.quarantine import invalid_rows
from sessionbook.functions.validity import is_valid
from sessionbook.operators.hot_keys import find_hot_keys
from sessionbook.operators.joins import join_on
from sessionbook.operators.task_size import bounded_tasks
from sessionbook.runtime import run_concurrently
from sessionbook.schemas import FEEDS
from sessionbook.sources.warehouse import DraftVersion, Version
from sessionbook.streaming.arrivals import (
    append_arrivals,
    read_arrivals,
    count_rows_per_day,
)
from sessionbook.streaming.keyed_table import KeyedTable
from sessionbook.streaming.runner import FeedStream

INGESTED_ROWS = "ingested_rows"
INGEST_QUARANTINE = "ingest_quarantine"
_ARRIVALS = KeyedTable("ingest_arrivals", ("feed", "dt"))


def start_ingest(stream: FeedStream) -> StreamingQuery:
    """Start a stream that appends deduplicated valid rows and quarantines all invalid rows.

    Rows are deduplicated against the target table rather than stream state, which would have to
    retain every row forever. An exact duplicate has the same ``loaded_at`` as the original, so only
    stored rows within the batch's time range are compared.
    """
    return stream.start("ingest", FEEDS, _stage_batch)


def get_ingest_counts(version: Version) -> DataFrame:
    """Count stored, quarantined and dropped duplicate rows per feed and trading day."""
    valid_df = _ARRIVALS.read(version).selectExpr(
        "feed", "dt", "'valid' as kind", "rows"
    )
    stored_df = version.read(INGESTED_ROWS).selectExpr("feed", "dt", "'stored'", "1")
    quarantined_df = version.read(INGEST_QUARANTINE).selectExpr(
        "feed", "dt", "'quarantined'", "1"
    )
    kinds = ("stored", "quarantined", "valid")
    return (
        valid_df.union(stored_df)
        .union(quarantined_df)
        .groupBy("feed", "dt")
        .agg(
            *(
                expr(f"sum(if(kind = '{kind}', rows, 0)) as {kind}_rows")
                for kind in kinds
            )
        )
        .withColumn("repeated_rows", expr("valid_rows - stored_rows"))
        .drop("valid_rows")
    )


def _stage_batch(draft: DraftVersion, batch: DataFrame) -> None:
    valid_df = batch.filter(is_valid()).drop("asset_class")
    counts_df = valid_df.groupBy(*_ARRIVALS.key).agg(count("*").alias("rows"))
    with bounded_tasks(batch):
        run_concurrently(
            draft.spark,
            lambda: _store_new_rows(draft, batch, valid_df),
            lambda: _ARRIVALS.accumulate(draft, counts_df, {"rows": add}),
            lambda: draft.append(INGEST_QUARANTINE, invalid_rows(batch)),
        )


def _store_new_rows(draft: DraftVersion, batch: DataFrame, valid_df: DataFrame) -> None:
    """Append new rows, deduplicating in the write's shuffle. Only hot keys are deduplicated earlier."""
    day_counts = count_rows_per_day(batch)
    hot_keys = find_hot_keys(batch, ["securityid"])
    new_df = hot_keys.split(valid_df, for_hot=lambda hot_df: hot_df.distinct())
    if INGESTED_ROWS in draft.tables:
        bounds = valid_df.select(
            *(unix_micros(agg_fn("loaded_at")) for agg_fn in (F.min, F.max))
        ).first()
        in_range = col("loaded_at").between(
            *(timestamp_micros(lit(bound or 0)) for bound in bounds)
        )
        stored_df = read_arrivals(
            draft, INGESTED_ROWS, day_counts.keys() - {None}
        ).filter(in_range)
        new_df = join_on(new_df, stored_df, valid_df.columns, "left_anti")
    # Keep each security's rows in one file for better compression, unless too large for one task.
    salt = when(hot_keys.condition, xxhash64(*valid_df.columns)).otherwise(
        xxhash64("securityid")
    )
    append_arrivals(draft, INGESTED_ROWS, new_df, day_counts, salt, distinct=True)

"""Running aggregates over the feeds: session bounds, board counts and reopening alerts.

Aggregates that need a join are computed per micro-batch and merged into the stored results. In a
stateful streaming query, rows could not be pre-aggregated or salted before the join, so all rows
of a heavily skewed security would go to a single task.
"""

from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least
from pyspark.sql.streaming import StreamingQuery

from sessionbook.operators.joins import join_on, salted_join
from sessionbook.operators.task_size import bounded_tasks
from sessionbook.register.bounds import day_bound_aggregates
from sessionbook.schemas import BOND_FEEDS, FEEDS, LISTING_KEY, SESSION_KEY
from sessionbook.sources.warehouse import DraftVersion
from sessionbook.streaming.keyed_table import KeyedTable
from sessionbook.streaming.runner import FeedStream, dated

BOND_BOUNDS = KeyedTable("bond_bounds", SESSION_KEY)
BOARD_DAY_COUNTS = KeyedTable("board_day_counts", ("boardid", "dt"))
REOPENING_ALERTS = KeyedTable("reopening_alerts", ("id",))


def start_bond_bounds(stream: FeedStream) -> StreamingQuery:
    """Track each bond session's bounds in stream state and upsert the sessions each batch updates."""
    extra_aggs = (
        F.max("loaded_at").alias("last_loaded_at"),
        count("*").alias("row_count"),
    )

    def aggregate_bounds(df: DataFrame) -> DataFrame:
        return (
            df.filter("dt is not null")
            .groupBy(*SESSION_KEY)
            .agg(*day_bound_aggregates(), *extra_aggs)
        )

    return stream.start(
        BOND_BOUNDS.name, BOND_FEEDS, BOND_BOUNDS.upsert, aggregate_bounds, "update"
    )


def start_board_day_counts(stream: FeedStream) -> StreamingQuery:
    """Count total, unlisted and non-traded security rows per board and trading day."""
    listings = stream.inputs.listings().groupBy(*LISTING_KEY)
    listings = listings.agg(expr("any(is_traded <=> 1) as traded"))
    combiners = {
        "row_count": add,
        "unlisted_rows": add,
        "not_traded_rows": add,
        "last_loaded_at": greatest,
    }

    def stage_batch(draft: DraftVersion, batch: DataFrame) -> None:
        daily_counts_df = batch.groupBy(*LISTING_KEY, "dt").agg(
            count("*").alias("rows"), F.max("loaded_at").alias("loaded_at")
        )
        totals_df = (
            join_on(daily_counts_df, listings, LISTING_KEY, "left")
            .groupBy(*BOARD_DAY_COUNTS.key)
            .agg(
                expr("sum(rows) as row_count"),
                expr("sum(if(traded is null, rows, 0)) as unlisted_rows"),
                expr("sum(if(not traded, rows, 0)) as not_traded_rows"),
                expr("max(loaded_at) as last_loaded_at"),
            )
        )
        BOARD_DAY_COUNTS.accumulate(draft, totals_df, combiners)

    return stream.start(
        BOARD_DAY_COUNTS.name,
        FEEDS,
        stage_batch,
        dated(*LISTING_KEY, "dt", "loaded_at"),
    )


def start_reopening_alerts(stream: FeedStream) -> StreamingQuery:
    """Maintain one alert per closed register row that has feed rows after its last trading day."""
    closed_df = stream.inputs.register().filter("end_session_date is not null")
    closed_df = closed_df.select(
        *SESSION_KEY, "id", "end_session_date", "max_dayoftrade"
    )
    combiners = {
        "first_new_day": least,
        "last_new_day": greatest,
        "first_loaded_at": least,
        "new_rows": add,
    }

    def stage_batch(draft: DraftVersion, batch: DataFrame) -> None:
        # Most sessions have one row per day, so pre-aggregating by day would only add a shuffle.
        with bounded_tasks(batch):
            alerts_df = (
                salted_join(batch, closed_df, SESSION_KEY)
                .filter("dt > max_dayoftrade")
                .groupBy("id", "end_session_date")
                .agg(
                    F.min("dt").alias("first_new_day"),
                    F.max("dt").alias("last_new_day"),
                    F.min("loaded_at").alias("first_loaded_at"),
                    count("*").alias("new_rows"),
                )
            )
            REOPENING_ALERTS.accumulate(draft, alerts_df, combiners)

    return stream.start(
        REOPENING_ALERTS.name,
        FEEDS,
        stage_batch,
        dated(*SESSION_KEY, "dt", "loaded_at"),
    )

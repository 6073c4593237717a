"""Transformations at the grain of feed rows.

A window partitioned by session needs only one shuffle, but sends every row of a session that is
published all day long to one task. These hot keys use an aggregation and a salted join instead.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, rank, struct

from sessionbook.operators.day_sets import aggregate_first_day
from sessionbook.operators.hot_keys import find_hot_keys
from sessionbook.operators.joins import salted_join
from sessionbook.operators.prefilter import bloom_prefilter
from sessionbook.operators.sorting import led_by_hash
from sessionbook.operators.task_size import bounded_tasks
from sessionbook.register.bounds import DAY_BOUNDS, day_bound_aggregates
from sessionbook.schemas import (
    CLASS_SESSION_KEY,
    FEED_COLUMNS,
    FEED_SESSION_KEY,
    SESSION_KEY,
)
from sessionbook.sources.scratch import Scratch, materialize_for_session


def with_session_bounds(feed_rows: DataFrame) -> DataFrame:
    """Add the session's first day, last day and last trade date to every row, valid or not."""
    hot_keys = find_hot_keys(feed_rows, SESSION_KEY)
    base_columns = [*CLASS_SESSION_KEY, "dt", "loaded_at"]

    def add_bounds_by_join(df: DataFrame) -> DataFrame:
        bounds_df = df.groupBy(*CLASS_SESSION_KEY).agg(*day_bound_aggregates())
        return salted_join(
            df.select(*base_columns), bounds_df, CLASS_SESSION_KEY, hot=hot_keys
        )

    def add_bounds_by_window(df: DataFrame) -> DataFrame:
        df, partition_key = led_by_hash(df, CLASS_SESSION_KEY)
        window = Window.partitionBy(*partition_key)
        bound_columns = (
            expr(sql).over(window).alias(name) for name, sql in DAY_BOUNDS.items()
        )
        return df.select(*base_columns, *bound_columns)

    return hot_keys.split(
        feed_rows, for_hot=add_bounds_by_join, for_others=add_bounds_by_window
    )


def filter_first_day_rows(feed_rows: DataFrame) -> DataFrame:
    """Return all rows from each session's first day in each feed, with a ``tied_rows`` count.

    The first days are computed from the keys alone and used as a Bloom filter, so that few rows
    from later days have to be sorted.
    """
    dated_df = feed_rows.filter("dt is not null").select("feed", *FEED_COLUMNS)
    first_days_df = dated_df.groupBy(*FEED_SESSION_KEY).agg(F.min("dt").alias("dt"))
    with Scratch(dated_df.sparkSession) as scratch:
        candidates_df = scratch.store(
            bloom_prefilter(dated_df, first_days_df, first_days_df.columns)
        )
        with bounded_tasks(candidates_df):
            return materialize_for_session(_filter_earliest_rows(candidates_df))


def _filter_earliest_rows(dated_df: DataFrame) -> DataFrame:
    hot_keys = find_hot_keys(dated_df, SESSION_KEY)

    def filter_by_join(df: DataFrame) -> DataFrame:
        first_days_df = aggregate_first_day(df, FEED_SESSION_KEY, tied_rows=count("*"))
        return salted_join(df, first_days_df, [*FEED_SESSION_KEY, "dt"], hot=hot_keys)

    def filter_by_window(df: DataFrame) -> DataFrame:
        df, partition_key = led_by_hash(df, FEED_SESSION_KEY)
        window = Window.partitionBy(*partition_key).orderBy("dt")
        # Spark pushes the rank filter down to each input partition, before the shuffle.
        earliest_df = df.withColumn("place", rank().over(window)).filter("place = 1")
        return earliest_df.select(
            *dated_df.columns, count("*").over(window).alias("tied_rows")
        )

    return hot_keys.split(dated_df, for_hot=filter_by_join, for_others=filter_by_window)


def compacted(feed_rows: DataFrame) -> DataFrame:
    """Deduplicate to the latest row per feed, session and day; ties go to the greatest values."""
    latest = F.max(
        struct("loaded_at", "lasttradedate", "matdate", "shortname", "typecode")
    )
    hot_keys = find_hot_keys(feed_rows, SESSION_KEY)

    def deduplicate(df: DataFrame) -> DataFrame:
        df, group_key = led_by_hash(df, FEED_SESSION_KEY)
        return (
            df.groupBy(*group_key, "dt")
            .agg(
                latest.alias("latest"),
                count("*").alias("source_rows"),
                F.min("loaded_at").alias("first_loaded_at"),
            )
            .select("*", "latest.*")
            .select("feed", *FEED_COLUMNS, "source_rows", "first_loaded_at")
        )

    def repartition_and_deduplicate(df: DataFrame) -> DataFrame:
        # Most days have one row, so partial aggregation before the shuffle would only add a sort.
        # A session's rows also compress far better when they are colocated.
        return deduplicate(df.repartition(*FEED_SESSION_KEY))

    return hot_keys.split(
        feed_rows, for_hot=deduplicate, for_others=repartition_and_deduplicate
    )

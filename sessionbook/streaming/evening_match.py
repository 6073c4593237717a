"""Match each evening bond publication to the main feed's publication for the same trading day.

Spark's stream-stream outer join requires a watermark, drops late rows and buffers unmatched rows
until the watermark passes. This job instead publishes each evening row immediately, matched or
not, and updates it when a matching row arrives, however late.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from sessionbook.functions.times import utc_day
from sessionbook.operators.as_of import forward_as_of_join
from sessionbook.operators.hot_keys import HotKeys, find_hot_keys
from sessionbook.operators.joins import small_lookup_join
from sessionbook.operators.task_size import bounded_tasks
from sessionbook.runtime import run_concurrently
from sessionbook.schemas import BOND_FEEDS, LISTING_KEY
from sessionbook.sources.warehouse import DraftVersion
from sessionbook.streaming.arrivals import (
    append_arrivals,
    expand_days,
    get_arrival_days,
    read_arrivals,
)
from sessionbook.streaming.keyed_table import KeyedTable
from sessionbook.streaming.runner import FeedStream, dated

_DAY_KEY = (*LISTING_KEY, "dt")
_MAX_DISTANCE_MICROS = 24 * 3_600 * 1_000_000
_ARRIVALS = "bond_arrivals"

EVENING_MATCHES = KeyedTable("evening_matches", (*_DAY_KEY, "loaded_at"))


def start_evening_match(stream: FeedStream) -> StreamingQuery:
    """Start a stream that matches new evening rows and rematches stored rows a batch may affect."""
    transform = dated("feed", *_DAY_KEY, "loaded_at")
    return stream.start(EVENING_MATCHES.name, BOND_FEEDS, _stage_batch, transform)


def _stage_batch(draft: DraftVersion, batch: DataFrame) -> None:
    """Stage a batch and its matches, limiting the lookback to its keys and nearby arrival dates."""
    candidates_df, is_affected = batch, lit(True)
    if _ARRIVALS in draft.tables:
        days = get_arrival_days(batch)
        keys_df = batch.select(*_DAY_KEY).distinct()
        stored_df = read_arrivals(draft, _ARRIVALS, expand_days(days, 2))
        stored_df = small_lookup_join(stored_df, keys_df, _DAY_KEY)
        candidates_df, is_affected = batch.unionByName(stored_df), utc_day(
            "loaded_at"
        ).isin(*expand_days(days, 1))

    def upsert_matches() -> None:
        evening_df = (
            candidates_df.filter("feed = 'bond_evening'").filter(is_affected).distinct()
        )
        main_df = candidates_df.filter("feed = 'bond_main'")
        EVENING_MATCHES.upsert(
            draft, _matches(evening_df, main_df, find_hot_keys(candidates_df, _DAY_KEY))
        )

    with bounded_tasks(batch):
        run_concurrently(
            draft.spark,
            upsert_matches,
            lambda: append_arrivals(draft, _ARRIVALS, batch),
        )


def _matches(evening_df: DataFrame, main_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Join each evening row to the earliest main row loaded within 24 hours before or after it."""
    main_df = hot_keys.split(main_df, for_hot=lambda df: df.distinct())
    main_times_df = main_df.selectExpr(*_DAY_KEY, "struct(loaded_at as at) as mark")
    lower_bound = timestamp_micros(unix_micros("loaded_at") - _MAX_DISTANCE_MICROS)
    within_tolerance = (
        unix_micros("mark.at") - unix_micros("loaded_at") <= _MAX_DISTANCE_MICROS
    )
    return (
        forward_as_of_join(evening_df, main_times_df, _DAY_KEY, lower_bound, hot_keys)
        .select(
            *EVENING_MATCHES.key,
            when(within_tolerance, col("mark.at")).alias("main_loaded_at"),
        )
        .withColumn("matched", col("main_loaded_at").isNotNull())
    )

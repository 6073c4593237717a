"""Forward as-of join: match each row to its key's first event at or after its timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, shiftright, unix_micros, when

from sessionbook.operators.hot_keys import HotKeys
from sessionbook.operators.joins import join_on
from sessionbook.operators.sorting import led_by_hash

# A slice spans 2^20 microseconds, which bounds its distinct timestamps. A block spans 2^16 slices.
_SLICE_BITS, _BLOCK_BITS = 20, 16


def forward_as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    timestamp: Column,
    hot_keys: HotKeys,
) -> DataFrame:
    """Add ``mark`` to each row: its key's earliest event at or after ``timestamp``, or null.

    ``events_df`` holds the join keys and a ``mark`` struct whose first field, ``at``, is the event
    time; later fields break ties. Both inputs are unioned and scanned in a single window pass, so
    no row-event pairs are generated.

    Hot keys are partitioned into slices of about one second and processed in separate tasks. For
    those keys, the caller should first collapse rows and events that share a timestamp.
    """
    timeline_df = df.withColumn("_at", timestamp).unionByName(
        events_df.withColumn("_at", col("mark.at")), allowMissingColumns=True
    )
    partition_keys = list(keys)
    if hot_keys:
        slice_id = shiftright(unix_micros("_at"), _SLICE_BITS)
        timeline_df = timeline_df.withColumn(
            "_slice", when(hot_keys.condition, slice_id)
        )
        backfill_df = _backfill_slice_marks(
            timeline_df.filter(hot_keys.condition), keys
        )
        timeline_df = timeline_df.unionByName(backfill_df, allowMissingColumns=True)
        partition_keys.append("_slice")

    timeline_df, partition_keys = led_by_hash(timeline_df, partition_keys)
    desc_window = Window.partitionBy(*partition_keys).orderBy(desc("_at"))
    return (
        timeline_df.withColumn("_next", F.min("mark").over(desc_window))
        .filter("mark is null")
        .select(*df.columns, col("_next").alias("mark"))
    )


def _backfill_slice_marks(timeline_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each non-empty slice, return a copy of the first event after that slice, if any."""

    def next_mark(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*keys, *partition_cols).orderBy(desc(order_col))
        return F.min("mark").over(window.rowsBetween(Window.unboundedPreceding, -1))

    slices_df = timeline_df.groupBy(*keys, "_slice").agg(F.min("mark").alias("mark"))
    slices_df = slices_df.withColumn("_block", shiftright("_slice", _BLOCK_BITS))
    blocks_df = slices_df.groupBy(*keys, "_block").agg(F.min("mark").alias("mark"))
    blocks_df = blocks_df.select(*keys, "_block", next_mark("_block").alias("_beyond"))
    mark = least(next_mark("_slice", "_block"), "_beyond")
    return (
        join_on(slices_df, blocks_df, [*keys, "_block"])
        .select(*keys, "_slice", mark.alias("mark"))
        .filter("mark is not null")
        .withColumn("_at", col("mark.at"))
    )

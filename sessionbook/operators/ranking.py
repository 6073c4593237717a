"""Rank rows without sorting an entire group in a single task.

As with SQL ``RANK``, a rank is one plus the number of preceding rows, so ties share a rank. Ranks
are computed as a cumulative sum of the counts per distinct value, then joined back to the rows.
Null is treated as the largest value.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc_nulls_first,
    expr,
    shiftright,
)

from sessionbook.operators.hot_keys import HotKeys, find_hot_keys
from sessionbook.operators.joins import join_on, salted_join

# Caps a slice, which one task ranks, at 2^24 distinct values: about 17 seconds of microseconds.
_SLICE_BITS = 24


def rank_by_day(
    rows: DataFrame, date_col: str, name: str, descending: bool = False
) -> DataFrame:
    """Add each row's global rank by a date column.

    Dates have low cardinality, so the cumulative sum fits in a single task and the result is safe
    to broadcast.
    """
    ranks_df = (
        rows.groupBy(date_col)
        .count()
        .select(date_col, (_earlier([], date_col, descending) + 1).alias(name))
    )
    return join_on(rows, broadcast(ranks_df), [date_col])


def rank_by_number(
    rows: DataFrame,
    sort_value: Column,
    name: str,
    groups: Sequence[str] = (),
    descending: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add each row's rank by an integer expression, per group or globally if ``groups`` is empty.

    If ``hot`` is omitted, ``rows`` is scanned for skewed groups.
    """
    values_df = rows.withColumn("_number", sort_value)
    rank_sliced = partial(
        _rank_in_slices, name=name, groups=groups, descending=descending
    )
    if not groups:
        return rank_sliced(values_df).drop("_number")
    rank = F.rank().over(
        Window.partitionBy(*groups).orderBy(_sort_order("_number", descending))
    )
    if hot is None:
        hot = find_hot_keys(rows, groups)
    ranked_df = hot.split(
        values_df,
        rank_sliced,
        for_others=lambda df: df.withColumn(name, rank.cast("long")),
    )
    return ranked_df.drop("_number")


def _rank_in_slices(
    rows: DataFrame, name: str, groups: Sequence[str], descending: bool
) -> DataFrame:
    """Rank by cumulative count within each value range, offset by the rows in preceding ranges."""
    slice_key = [*groups, "_slice"]
    counts_df = (
        rows.groupBy(*groups, "_number")
        .count()
        .withColumn("_slice", shiftright("_number", _SLICE_BITS))
    )
    offsets_df = (
        counts_df.groupBy(*slice_key)
        .agg(F.sum("count").alias("count"))
        .select(*slice_key, _earlier(groups, "_slice", descending).alias("_offset"))
    )
    cumulative_df = counts_df.withColumn(
        "_earlier", _earlier(slice_key, "_number", descending)
    )
    ranks_df = join_on(cumulative_df, offsets_df, slice_key).select(
        *groups, "_number", expr("_offset + _earlier + 1").alias(name)
    )
    return salted_join(rows, ranks_df, [*groups, "_number"])


def _earlier(groups: Sequence[str], order_col: str, descending: bool) -> Column:
    """Return the cumulative sum of ``count`` within the group, excluding the current row."""
    window = Window.partitionBy(*groups).orderBy(_sort_order(order_col, descending))
    return F.sum("count").over(window) - col("count")


def _sort_order(order_col: str, descending: bool) -> Column:
    return desc_nulls_first(order_col) if descending else asc_nulls_last(order_col)

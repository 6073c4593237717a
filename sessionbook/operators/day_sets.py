"""Aggregations over the distinct days (``dt``) of each key. Rows with a null ``dt`` are skipped.

Days are encoded as 64-day bitmasks, which are combined by map-side hash aggregation before the
shuffle. The data left per key is bounded by its date range, regardless of its row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by

from sessionbook.runtime import shuffle_partitions


def collect_days_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with ``days``, its distinct days in ascending order."""
    days_expr = """
        flatten(transform(sort_array(collect_list(struct(start, mask))), block ->
            transform(filter(sequence(0, 63), bit -> getbit(block.mask, bit) = 1Y),
                      bit -> block.start + bit)))"""
    # Bitmasks are small but expensive to expand, so stop AQE from coalescing partitions by size.
    masks_df = _build_day_bitmasks(rows, keys).repartition(
        shuffle_partitions(rows.sparkSession), *keys
    )
    return masks_df.groupBy(*keys).agg(expr(days_expr).alias("days"))


def count_keys_per_day(
    rows: DataFrame, keys: Sequence[str], groups: Sequence[str]
) -> DataFrame:
    """Count distinct keys per group and day as ``key_count``. ``groups`` is a subset of ``keys``."""
    return (
        _build_day_bitmasks(rows, keys)
        .selectExpr(*groups, "start", "mask", "explode(sequence(0, 63)) as bit")
        .filter("getbit(mask, bit) = 1")
        .groupBy(*groups, expr("start + bit as dt"))
        .agg(count("*").alias("key_count"))
    )


def aggregate_first_day(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Return each key's first day as ``dt``, with aggregates over that day's rows only."""
    return (
        rows.filter("dt is not null")
        .groupBy(*keys, "dt")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .groupBy(*keys)
        .agg(
            F.min("dt").alias("dt"),
            *(min_by(name, "dt").alias(name) for name in aggregates),
        )
    )


def gaps(days_col: str) -> Column:
    """Return the calendar-day differences between adjacent dates in a non-empty ascending array."""
    return expr(
        f"transform(slice({days_col}, 2, size({days_col})), (d, i) -> datediff(d, {days_col}[i]))"
    )


def _build_day_bitmasks(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and 64-day block from ``start``, with a bit set per day present."""
    return (
        rows.filter("dt is not null")
        .groupBy(*keys, expr("date_sub(dt, unix_date(dt) & 63) as start"))
        .agg(expr("bit_or(shiftleft(1L, unix_date(dt) & 63)) as mask"))
    )

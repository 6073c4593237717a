"""Detect hot keys, which have too many rows for a single task, and process them separately."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, pmod, when, xxhash64

from sessionbook.runtime import shuffle_partitions

# Spark session config: the minimum row count for a key to be treated as hot.
MIN_HOT_ROWS_SETTING = "spark.sessionbook.minHotRows"
_MIN_HOT_ROWS = 10_000

# A share is the average row count per shuffle partition. Rows are counted in much finer hash slots.
_MIN_PARTITIONS = 8
_MIN_SLOTS, _SLOTS_PER_SHARE = 32_768, 16

_Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """The hash slots that contain hot keys for a set of key columns. Falsy if there are none.

    Keys that collide with a hot key are also treated as hot, which adds work but does not affect
    correctness.
    """

    slot: Column
    # Maps each hot slot to its size in shares (partitions' worth of rows).
    slots: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.slots)

    @property
    def condition(self) -> Column:
        """Whether a row's key is hot; never null."""
        return self.slot.isin(*self.slots)

    @property
    def shares(self) -> Column:
        """How many partitions' worth of rows a hot key has; null for other keys."""
        entries = ", ".join(f"{slot}L, {shares}" for slot, shares in self.slots.items())
        return when(self.condition, expr(f"map({entries})")[self.slot])

    def split(
        self, df: DataFrame, for_hot: _Transform, for_others: _Transform = lambda df: df
    ) -> DataFrame:
        """Apply ``for_hot`` to hot-key rows and ``for_others`` to the rest, then union the results.

        This lets non-skewed keys use a cheaper plan that processes each key in a single task.
        """
        if not self:
            return for_others(df)
        hot_condition = self.condition
        return for_others(df.filter(~hot_condition)).unionByName(
            for_hot(df.filter(hot_condition))
        )


def is_hot(spark: SparkSession, key_row_count: int, total_row_count: int) -> bool:
    """Return whether a key's row count exceeds the skew thresholds for its table."""
    min_rows, num_partitions = _get_skew_thresholds(spark)
    return (
        key_row_count >= min_rows and key_row_count > total_row_count / num_partitions
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Scan the key columns for keys with more rows than an average shuffle partition.

    Rows are counted by hash slot instead of by key, so the shuffle and its result scale with the
    partition count, regardless of key cardinality.
    """
    min_rows, num_partitions = _get_skew_thresholds(df.sparkSession)
    slot = pmod(xxhash64(*keys), max(_SLOTS_PER_SHARE * num_partitions, _MIN_SLOTS))
    slot_sizes = dict(
        df.groupBy(slot.alias("slot"))
        .count()
        .groupBy(expr(f"if(count >= {min_rows}, slot, null)"))
        .sum("count")
        .collect()
    )
    avg_partition_size = sum(slot_sizes.values()) / num_partitions
    slot_sizes.pop(None, None)
    return HotKeys(
        slot,
        {
            slot_id: ceil(size / avg_partition_size)
            for slot_id, size in slot_sizes.items()
            if size > avg_partition_size
        },
    )


def _get_skew_thresholds(spark: SparkSession) -> tuple[int, int]:
    """Return the minimum row count of a hot key and the partition count used to measure skew."""
    min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_MIN_HOT_ROWS)))
    return min_rows, max(shuffle_partitions(spark), _MIN_PARTITIONS)

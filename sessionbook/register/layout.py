"""Storage layouts for the register, with bucketing to avoid shuffling it on each run.

Spark cannot use bucketing for null-safe joins, so the register is bucketed on ``key_hash``, a
non-null hash of the session key. That column is the only equi-join key, and the session keys are
compared in a residual condition on the matched rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number, struct, xxhash64
from pyspark.sql.types import StructType

from sessionbook.operators.joins import salted_join
from sessionbook.runtime import shuffle_partitions
from sessionbook.schemas import REGISTER, REGISTER_SCHEMA, SESSION_KEY
from sessionbook.sources.buckets import BucketSpec
from sessionbook.sources.scratch import Scratch
from sessionbook.sources.skipping import BLOOM_FILTERS
from sessionbook.sources.warehouse import DraftVersion, Version

KEY_HASH = "key_hash"
# Flag column: true for every register row except the one with the lowest id per session key.
IS_DUPLICATE = "is_repeat"
# Metadata key: the register imported in place has a key with too many duplicates for one bucket.
HAS_HOT_KEYS = "register_has_hot_keys"

_BUCKETED_SCHEMA = StructType([*REGISTER_SCHEMA.toNullable()]).add(KEY_HASH, "long")


class PlainLayout:
    """Unbucketed layout. Joins shuffle the rows and salt hot keys."""

    key = SESSION_KEY

    def place(self, df: DataFrame) -> DataFrame:
        """Partition rows with a session key for this layout, as the other methods require."""
        return df

    def read(self, version: Version) -> DataFrame:
        """Read the register, partitioned for this layout."""
        return self.place(version.read(REGISTER))

    def join(self, register_df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        """Join the register to rows with unique keys, keeping one copy of the key columns."""
        return salted_join(register_df, other_df, SESSION_KEY, how)

    def mark_repeats(self, register_df: DataFrame) -> DataFrame:
        """Add the ``IS_DUPLICATE`` flag column."""
        min_ids_df = register_df.groupBy(*SESSION_KEY).agg(
            F.min("id").alias(IS_DUPLICATE)
        )
        joined_df = self.join(register_df, min_ids_df, "inner")
        return joined_df.withColumn(IS_DUPLICATE, col("id") > col(IS_DUPLICATE))

    def store(self, df: DataFrame, scratch: Scratch, sort_col: str) -> DataFrame:
        """Materialize rows to files sorted by ``sort_col`` and read them back in this layout."""
        return scratch.store(df.sortWithinPartitions(sort_col))

    def write(self, register_df: DataFrame, draft: DraftVersion) -> None:
        """Overwrite the draft's register with the given rows."""
        draft.replace(REGISTER, register_df)


class BucketedLayout(PlainLayout):
    """Layout bucketed by ``KEY_HASH``. Only ``place`` triggers a shuffle."""

    key = (KEY_HASH, *SESSION_KEY)

    def __init__(self, num_buckets: int):
        self._buckets = BucketSpec([KEY_HASH], num_buckets)
        self._subfolder = f"/buckets={num_buckets}"

    def place(self, df: DataFrame) -> DataFrame:
        return self._buckets.deal(df.withColumn(KEY_HASH, xxhash64(*SESSION_KEY)))

    def read(self, version: Version) -> DataFrame:
        match version.table(REGISTER).folders:
            case [folder] if folder.endswith(self._subfolder):
                return self._buckets.read(version.spark, _BUCKETED_SCHEMA, folder)
        return super().read(version)

    def join(self, register_df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        key_aliases = {name: f"_other_{name}" for name in self.key}
        left_key = struct(*SESSION_KEY)
        right_key = struct(
            *(col(key_aliases[name]).alias(name) for name in SESSION_KEY)
        )
        # Use between() because == would make the session key an equi-join key and force a shuffle.
        join_condition = (
            col(KEY_HASH) == col(key_aliases[KEY_HASH])
        ) & left_key.between(right_key, right_key)
        joined_df = register_df.join(
            other_df.withColumnsRenamed(key_aliases), join_condition, how
        )
        if how == "full":
            joined_df = joined_df.withColumns(
                {name: coalesce(name, key_aliases[name]) for name in key_aliases}
            )
        return joined_df.drop(*key_aliases.values())

    def mark_repeats(self, register_df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*self.key).orderBy("id")
        return register_df.withColumn(IS_DUPLICATE, row_number().over(key_window) > 1)

    def store(self, df: DataFrame, scratch: Scratch, sort_col: str) -> DataFrame:
        return scratch.store_in_buckets(df, self._buckets._replace(order=[sort_col]))

    def write(self, register_df: DataFrame, draft: DraftVersion) -> None:
        folder = (
            draft.warehouse.folder.path(draft.new_entry(REGISTER)) + self._subfolder
        )
        self._buckets.write(register_df.to(_BUCKETED_SCHEMA), folder, BLOOM_FILTERS)
        draft.link(REGISTER, REGISTER_SCHEMA, [folder])


def get_layout(version: Version) -> PlainLayout:
    """Return a layout with one bucket per shuffle partition, or a plain one if there are hot keys.

    Changing the number of shuffle partitions costs one shuffle to rebucket the register.
    """
    if version.notes.get(HAS_HOT_KEYS):
        return PlainLayout()
    return BucketedLayout(shuffle_partitions(version.spark))

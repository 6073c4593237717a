"""Null-safe equi-joins.

The listings and register grow with the feeds, so nothing is broadcast without a size check.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from sessionbook.operators.hot_keys import HotKeys, find_hot_keys

# Salts hash to arbitrary shuffle partitions, so use several per partition to balance the load.
_SALTS_PER_PARTITION = 8
_MAX_BROADCAST_ROWS = 200_000


def join_on(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on shared key columns, which appear once in the result.

    ``how`` is one of inner, left, full, left_semi and left_anti.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " and ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined_df = left_df.join(
        right_df.withColumnsRenamed(right_aliases), expr(condition), how
    )
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup with few rows per key, like ``join_on``.

    Hot-key rows are salted across many tasks, and their lookup rows are replicated for each salt.
    The salt includes the input partition ID so that even exact duplicates are distributed, and it
    is stable across task retries. If ``hot`` is omitted, ``df`` is scanned for hot keys.
    """
    if hot is None:
        hot = find_hot_keys(df, keys)
    if not hot:
        return join_on(df, lookup_df, keys, how)
    if how == "full":
        # Find unmatched lookup rows separately, so that unused replicas are not emitted as unmatched.
        unmatched_df = join_on(
            lookup_df, df.select(*keys).distinct(), keys, "left_anti"
        )
        left_joined_df = salted_join(df, lookup_df, keys, "left", hot)
        return left_joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    num_salts = coalesce(hot.shares * _SALTS_PER_PARTITION, lit(1))
    salt = pmod(F.hash(spark_partition_id(), *df.columns), num_salts)
    all_salts = sequence(lit(0), num_salts - 1)
    return join_on(
        df.withColumn("_salt", when(hot.condition, salt).otherwise(0)),
        lookup_df.withColumn("_salt", explode(all_salts)),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def small_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    max_rows: int = _MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join to a narrow lookup, using a broadcast up to ``max_rows`` and salting otherwise.

    The lookup is counted first, so it should be cheap to compute twice.
    """
    if lookup_df.count() <= max_rows:
        return join_on(df, broadcast(lookup_df), keys)
    return salted_join(df, lookup_df, keys)

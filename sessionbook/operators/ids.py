"""Assign consecutive row IDs without a global sort."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, split, xxhash64

from sessionbook.operators.joins import join_on
from sessionbook.runtime import shuffle_partitions

# Buckets hash to arbitrary shuffle partitions, so use several per partition to balance the load.
_BUCKETS_PER_PARTITION = 8


class IdAssignment(NamedTuple):
    """Rows with their IDs, and the highest ID assigned so far."""

    rows: DataFrame
    last_id: int


def assign_ids(
    df: DataFrame,
    unique_key: Sequence[str],
    last_id: int,
    existing_ids_df: DataFrame | None = None,
) -> IdAssignment:
    """Set ``id`` to consecutive integers starting at ``last_id + 1``.

    Rows are hashed into buckets by ``unique_key``, which must identify each row. Each bucket gets
    its own ID range and numbers its rows in sorted order, so the IDs are deterministic and stable
    across task retries. Rows found in ``existing_ids_df`` keep their existing ID. ``df`` is
    evaluated twice and should be cheap to read.
    """
    df = df.drop("id")
    if existing_ids_df is not None:
        joined_df = join_on(
            df, existing_ids_df.select(*unique_key, "id"), unique_key, "left"
        )
        assignment = assign_ids(joined_df.filter("id is null"), unique_key, last_id)
        return IdAssignment(
            joined_df.filter("id is not null").unionByName(assignment.rows),
            assignment.last_id,
        )

    num_buckets = _BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    bucketed_df = df.withColumn(
        "_bucket", pmod(xxhash64(*unique_key), num_buckets).cast("int")
    )
    bucket_sizes = dict(bucketed_df.groupBy("_bucket").count().collect())
    offsets = list(
        accumulate(
            (bucket_sizes.get(n, 0) for n in range(num_buckets)), initial=last_id
        )
    )
    offset = split(lit(",".join(map(str, offsets))), ",").cast("array<long>")[
        col("_bucket")
    ]
    row_number = F.row_number().over(Window.partitionBy("_bucket").orderBy(*unique_key))
    return IdAssignment(
        bucketed_df.withColumn("id", offset + row_number).drop("_bucket"), offsets[-1]
    )

"""Cheaper sorts for windows and aggregations over many rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def led_by_hash(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add a hash of the keys, and return the rows with the key list that starts with it.

    The groups stay the same. A sort only stays within the processor's cache while the first eight
    bytes of its first column decide, and feed names and security codes mostly begin alike.
    """
    return rows.withColumn("_hash", xxhash64(*keys)), ["_hash", *keys]

"""Partition pruning and data skipping conventions shared by readers and writers."""

from collections.abc import Iterable, Sequence
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# The history table is partitioned by the UTC date of ``dt``.
ARCHIVE_DAY = "archive_day"
# Warehouse metadata key: the last epoch second of an imported history, which is not so partitioned.
ADOPTED_HISTORY_END = "adopted_history_end"

# The lookup store's hash bucket partition column, and the metadata key for its bucket count.
SHELF, SHELVES = "shelf", "shelves"

# Parquet writer options. The writer sizes each Bloom filter to its row group, and omits it when the
# column is fully dictionary-encoded, since the dictionary serves the same purpose.
BLOOM_FILTERS = {
    "parquet.bloom.filter.enabled#securityid": True,
    "parquet.bloom.filter.enabled#id_iss": True,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.max.bytes": 2 << 20,
}


def prune_partitions(
    paths: Sequence[str], column: str, values: Iterable[object]
) -> list[str]:
    """Keep the paths that match one of ``values`` or are not partitioned by ``column``."""
    partitions = {f"{column}={value}" for value in values}
    basenames = {path: path.rpartition("/")[2] for path in paths}
    return [
        p
        for p, name in basenames.items()
        if name in partitions or not name.startswith(f"{column}=")
    ]


def bucket_column(num_buckets: int) -> Column:
    """Return an expression for the hash bucket of each row's security."""
    return F.crc32(col("securityid").cast("binary")) % num_buckets


def get_bucket(securityid: str, num_buckets: int) -> int:
    """Return the hash bucket of a single security."""
    return crc32(securityid.encode()) % num_buckets

"""Limit the rows that one task sorts or aggregates, so that task count scales with table size.

Spark sizes tasks by compressed bytes and never exceeds the configured number of shuffle partitions.
A feed row is about 20 times larger in memory than on disk, so tasks sized that way would spill.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from sessionbook.runtime import session_setting, shuffle_partitions

# Spark session config: approximate maximum number of feed rows a task should hold in memory.
MAX_TASK_ROWS_SETTING = "spark.sessionbook.maxTaskRows"
_MAX_TASK_ROWS = 500_000

_COMPRESSED_ROW_BYTES = 32
_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def max_task_rows(spark: SparkSession) -> int:
    """Return the configured maximum number of rows per task."""
    return int(spark.conf.get(MAX_TASK_ROWS_SETTING, str(_MAX_TASK_ROWS)))


@contextmanager
def bounded_reads(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file and shuffle partition sizes so that each task fits in memory."""
    max_bytes = max_task_rows(spark) * _COMPRESSED_ROW_BYTES
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with ExitStack() as stack:
        for config_key in _PARTITION_SIZE_SETTINGS:
            partition_bytes = min(parse_bytes(spark.conf.get(config_key)), max_bytes)
            stack.enter_context(
                session_setting(spark, config_key, str(partition_bytes))
            )
        yield


@contextmanager
def bounded_tasks(rows: DataFrame) -> Iterator[None]:
    """Apply ``bounded_reads`` and scale the number of shuffle partitions up to fit ``rows``.

    Triggers a count of ``rows`` first. Only actions that run within the block are affected.
    """
    spark = rows.sparkSession
    num_partitions = max(
        shuffle_partitions(spark), ceil(rows.count() / max_task_rows(spark))
    )
    with (
        bounded_reads(spark),
        session_setting(spark, "spark.sql.shuffle.partitions", str(num_partitions)),
    ):
        yield

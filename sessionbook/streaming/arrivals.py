"""Store feed rows partitioned by arrival date, so a batch's lookback scans only a few partitions."""

from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, floor, pmod, xxhash64

from sessionbook.functions.times import utc_day
from sessionbook.operators.task_size import max_task_rows
from sessionbook.sources.skipping import prune_partitions
from sessionbook.sources.warehouse import DraftVersion, Version

_ARRIVAL_DAY = "arrival_day"
# Dates are keyed by days since the Unix epoch; a null date maps to an out-of-range sentinel.
_FIRST_DAY, _NO_DAY = date(1970, 1, 1), 2**31 - 1
# Small batches are also spread across idle cores, subject to this minimum to avoid small files.
_MIN_TASK_ROWS = 20_000


def get_arrival_days(df: DataFrame) -> set[date]:
    """Return the distinct non-null arrival dates, which are few enough to collect to the driver."""
    return {
        day for (day,) in df.select(utc_day("loaded_at")).distinct().collect() if day
    }


def count_rows_per_day(df: DataFrame) -> dict[date | None, int]:
    """Count rows by arrival date."""
    return dict(df.groupBy(utc_day("loaded_at")).count().collect())


def expand_days(days: Iterable[date], margin: int) -> set[date]:
    """Return all dates within ``margin`` days of any of the given dates."""
    return {
        day + timedelta(days=offset)
        for day in days
        for offset in range(-margin, margin + 1)
    }


def append_arrivals(
    draft: DraftVersion,
    table: str,
    df: DataFrame,
    day_counts: Mapping[date | None, int] | None = None,
    salt: Column | None = None,
    distinct: bool = False,
) -> None:
    """Append feed rows to a table, partitioned by arrival date, using a single shuffle.

    ``day_counts`` is an optional precomputed ``count_rows_per_day`` of ``df`` or a superset of it.
    ``salt`` is the hash that distributes a large day across tasks, by default a hash of all columns.
    It must be equal for identical rows, so that ``distinct`` can deduplicate them.
    """
    day_counts = count_rows_per_day(df) if day_counts is None else day_counts
    salt = xxhash64(*df.columns) if salt is None else salt
    partitioned_df = _assign_tasks_by_day(
        df.withColumn(_ARRIVAL_DAY, utc_day("loaded_at")), day_counts, salt
    )
    if distinct:
        partitioned_df = partitioned_df.distinct()
    draft.append_partitions(table, partitioned_df.drop("_task"), _ARRIVAL_DAY)


def read_arrivals(version: Version, table: str, days: Iterable[date]) -> DataFrame:
    """Read a table's partitions for the given arrival dates without listing the other partitions."""
    schema, folders = version.table(table)
    return version.spark.read.schema(schema).parquet(
        *prune_partitions(folders, _ARRIVAL_DAY, days)
    )


def _assign_tasks_by_day(
    df: DataFrame, day_counts: Mapping[date | None, int], salt: Column
) -> DataFrame:
    """Repartition into equal-sized tasks, with ids in ``_task``, giving each day a contiguous range."""
    spark, day_counts = df.sparkSession, day_counts or {None: 1}
    total_rows = sum(day_counts.values())
    usable_cores = min(
        spark.sparkContext.defaultParallelism, total_rows // _MIN_TASK_ROWS
    )
    n_tasks = max(ceil(total_rows / max_task_rows(spark)), usable_cores)
    map_entries = ", ".join(
        f"{(day - _FIRST_DAY).days if day else _NO_DAY}, array({offset}L, {count}L)"
        for (day, count), offset in zip(
            day_counts.items(), accumulate(day_counts.values(), initial=0)
        )
    )
    day_range = expr(
        f"map({map_entries})[coalesce(unix_date({_ARRIVAL_DAY}), {_NO_DAY})]"
    )
    task_id = floor(
        (day_range[0] + pmod(salt, day_range[1])) / ceil(total_rows / n_tasks)
    )
    return df.withColumn("_task", task_id.cast("int")).repartitionById(n_tasks, "_task")

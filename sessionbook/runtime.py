"""SparkSession setup and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one lets timestamp filters skip Parquet row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A backfill reuses the same few hundred generated classes for every day.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Whole-stage codegen fuses the merge rules and their join into a method too large to JIT.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state has one row per trading session, which is too large for the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}

# Stack of previous values per (session, config key), one for each active ``session_setting`` block.
_overridden_settings: dict[tuple[int, str], list[str | None]] = {}
_settings_lock = Lock()


def start_spark(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a SparkSession tuned for these jobs. None of the settings affect results."""
    config = {**_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a config. If blocks overlap, the last to exit restores the original."""
    # Key on the JVM session, because streaming micro-batches get their own Python wrappers.
    key = (spark._jsparkSession.hashCode(), name)
    with _settings_lock:
        _overridden_settings.setdefault(key, []).append(spark.conf.get(name, None))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            previous_value = _overridden_settings[key].pop()
            if not _overridden_settings[key]:
                del _overridden_settings[key]
            if previous_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently so that straggler tasks do not leave the cluster idle.

    Returns the results in input order. Waits for all actions before raising the first error.
    """
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

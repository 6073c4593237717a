"""Every job run is recorded in the run log with its own resource usage and Spark session."""

from concurrent.futures import ThreadPoolExecutor
from time import monotonic, sleep

import pytest

from sessionbook.clock import DEFAULT_CLOCK as CLOCK
from sessionbook.plans.run_log import LoggedStart, Start, read_run_log
from sessionbook.plans.tables import create_tables
from sessionbook.plans.usage import Usage
from sessionbook.reports.runs import run_status
from sessionbook.runtime import run_concurrently
from sessionbook.streaming import runner
from sessionbook.streaming.register_upsert import run_register_stream
from sessionbook.streaming.runner import FeedStream
from tests.support.landing import LandingZone
from tests.support.rows import day, feed_row

JOB = Start("DESK", "REGISTER")


def work(spark, rows):
    return spark.range(0, rows, 1, 2).filter("sha2(string(id), 512) = ''").collect()


def test_usage_includes_own_threads_and_excludes_unrelated_threads(spark):
    with Usage().measuring(spark) as heavy_usage:
        run_concurrently(
            spark, lambda: work(spark, 1_000_000), lambda: work(spark, 1_000_000)
        )
    with Usage().measuring(
        spark
    ) as light_usage, ThreadPoolExecutor() as unrelated_pool:
        work(spark, 10)
        unrelated_pool.submit(work, spark, 2_000_000).result()
    assert (heavy_usage.spark_jobs, heavy_usage.rows_read) == (2, 2_000_000)
    assert (light_usage.spark_jobs, light_usage.rows_read) == (1, 10)
    assert 0 < light_usage.cpu_ns < heavy_usage.cpu_ns / 4
    assert not spark.sparkContext.getJobTags()


def test_usage_is_recorded_when_block_raises(spark):
    usage = Usage()
    with pytest.raises(OSError), usage.measuring(spark):
        work(spark, 10)
        raise OSError("stopped by the test")
    assert usage.rows_read == 10


def test_run_status_updates_while_stream_is_running(
    spark, warehouse, tmp_path, monkeypatch
):
    def get_status():
        return (
            run_status(read_run_log(warehouse))
            .select("last_status", "last_batches")
            .collect()
        )

    monkeypatch.setattr(runner, "_POLL_SECONDS", 1)
    landing = LandingZone(tmp_path / "landing", {})
    landing.deliver(share_main=[feed_row("A", -1)])
    create_tables(warehouse)
    stream = FeedStream(
        spark, landing.folder, warehouse.folder.uri, interval="1 second"
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(run_register_stream, stream, CLOCK)
        deadline = monotonic() + 120
        while (
            (status := get_status()) != [("RUNNING", 1)]
            and monotonic() < deadline
            and not future.done()
        ):
            sleep(0.5)
        for query in spark.streams.active:
            query.stop()
        future.result()
    assert (status, get_status()) == ([("RUNNING", 1)], [("SUCCEEDED", 1)])


def test_keyboard_interrupt_is_logged_as_stopped(warehouse):
    with pytest.raises(KeyboardInterrupt), LoggedStart(
        warehouse, "job", "batch", CLOCK, JOB
    ):
        raise KeyboardInterrupt
    assert read_run_log(warehouse).select("status").collect() == [("STOPPED",)]

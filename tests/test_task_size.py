"""Tests that task size stays bounded as feeds grow and that few rows are shuffled or sorted."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sessionbook.catalog import get_named_queries
from sessionbook.operators.prefilter import bloom_prefilter
from sessionbook.operators.sorting import led_by_hash
from sessionbook.operators.task_size import MAX_TASK_ROWS_SETTING, bounded_tasks
from sessionbook.plans.usage import Usage
from sessionbook.streaming.evening_match import EVENING_MATCHES
from sessionbook.streaming.ingest import INGESTED_ROWS
from tests.support.compare import assert_same_rows, get_expected_result
from tests.support.rows import at, day, feed_row, register_row, write_tables

TASK_ROWS = 200


@pytest.fixture(autouse=True)
def small_tasks(spark):
    settings = {
        MAX_TASK_ROWS_SETTING: str(TASK_ROWS),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def make_feed_rows(n_sessions, n_days, **overrides):
    return [
        feed_row(f"S{n}", -d, **overrides)
        for d in range(n_days)
        for n in range(n_sessions)
    ]


def max_rows_per_file(df):
    return df.groupBy("_metadata.file_path").count().agg(F.max("count")).first()[0]


def test_bounded_tasks_never_reduces_partitions_and_restores_config(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(OSError), bounded_tasks(spark.range(50 * TASK_ROWS)):
        with bounded_tasks(spark.range(1)):
            assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
        raise OSError("stopped by the test")
    assert spark.conf.getAll == original_conf


def test_compaction_writes_each_session_to_one_bounded_file(spark, tmp_path):
    rows = make_feed_rows(2_000, 3) + make_feed_rows(50, 2, shortname="corrected")
    input_dir = write_tables(tmp_path, bond_main=rows)

    compacted_df = get_named_queries()["feed_compaction"](spark, input_dir)

    assert_same_rows(compacted_df, get_expected_result("feed_compaction", input_dir))
    assert max_rows_per_file(compacted_df) < 2 * TASK_ROWS
    assert (
        compacted_df.select("securityid", "_metadata.file_path").distinct().count()
        == 2_000
    )


def test_ingest_shuffles_large_batch_once_in_bounded_tasks(spark, tmp_path, warehouse):
    rows = make_feed_rows(300, 20, loaded_at=at(1))
    input_dir = write_tables(tmp_path / "input", bond_main=rows + rows[::10])

    with Usage().measuring(spark) as usage:
        counts_df = get_named_queries()["stream_feed_ingest"](
            spark, input_dir, warehouse.folder.uri
        )

    assert_same_rows(counts_df, get_expected_result("stream_feed_ingest", input_dir))
    assert len(rows) < usage.rows_shuffled < 1.5 * len(rows)
    assert max_rows_per_file(warehouse.latest().read(INGESTED_ROWS)) < 3 * TASK_ROWS


def test_first_day_rows_avoids_sorting_later_days(spark, tmp_path, monkeypatch):
    rows = make_feed_rows(100, 40) + make_feed_rows(100, 40, tradingsession=None) * 2
    input_dir = write_tables(tmp_path, share_main=rows)
    sorted_row_counts = []

    def spy_led_by_hash(df, keys):
        sorted_row_counts.append(df.count())
        return led_by_hash(df, keys)

    monkeypatch.setattr("sessionbook.feeds.rows.led_by_hash", spy_led_by_hash)
    first_day_df = get_named_queries()["first_day_rows"](spark, input_dir)

    assert_same_rows(first_day_df, get_expected_result("first_day_rows", input_dir))
    assert 300 <= sum(sorted_row_counts) < 330


def test_bloom_prefilter_keeps_each_match_once_with_few_false_positives(spark):
    df = spark.range(400_000).selectExpr("id", "nullif(id, 0) as k")
    filtered_df = bloom_prefilter(df, df.filter("id % 2 = 0"), ["k"])
    counts = dict(filtered_df.groupBy(expr("id % 2")).count().collect())
    assert counts[0] == 200_000 and counts.get(1, 0) < 200


def test_evening_backlog_is_matched_in_bounded_tasks(spark, tmp_path, warehouse):
    rows = make_feed_rows(1_000, 3)
    input_dir = write_tables(
        tmp_path / "input", bond_main=rows[100:], bond_evening=rows
    )

    matches_df = get_named_queries()["stream_main_evening_match"](
        spark, input_dir, warehouse.folder.uri
    )

    assert_same_rows(
        matches_df, get_expected_result("stream_main_evening_match", input_dir)
    )
    assert max_rows_per_file(warehouse.latest().read(EVENING_MATCHES.name)) < TASK_ROWS


def test_reopened_session_alerts_shuffle_each_feed_row_once(spark, tmp_path):
    rows = make_feed_rows(200, 30)
    closed_fields = {"end_session_date": day(-9), "max_dayoftrade": day(-9)}
    register_rows = [
        register_row(n, f"S{n % 150}", **closed_fields) for n in range(160)
    ]
    input_dir = write_tables(
        tmp_path, share_main=rows + rows[:200], session_register=register_rows
    )

    with Usage().measuring(spark) as usage:
        alerts_df = get_named_queries()["stream_reopened_sessions"](spark, input_dir)

    assert_same_rows(
        alerts_df, get_expected_result("stream_reopened_sessions", input_dir)
    )
    assert len(rows) < usage.rows_shuffled < 1.5 * len(rows)

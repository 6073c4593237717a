"""Streaming jobs produce the same result as a single batch run, however the rows are delivered."""

from shutil import copytree, ignore_patterns

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from sessionbook.catalog import get_named_queries
from sessionbook.clock import RunClock
from sessionbook.errors import SessionbookError
from sessionbook.plans.run_log import read_run_log
from sessionbook.schemas import HISTORY, REGISTER
from sessionbook.sources.tables import Tables
from sessionbook.sources.warehouse import DraftVersion
from sessionbook.streaming import monitors, queries, register_upsert, status_events
from sessionbook.streaming.arrivals import (
    append_arrivals,
    get_arrival_days,
    read_arrivals,
)
from sessionbook.streaming.keyed_table import KeyedTable
from sessionbook.streaming.runner import FeedStream
from tests.support.compare import assert_same_rows, get_expected_result, to_records
from tests.support.landing import PARTS, LandingZone
from tests.support.odd_exchange import generate_edge_case_tables
from tests.support.rows import at, day, feed_row, register_row


@pytest.fixture
def landing(tmp_path):
    return LandingZone(tmp_path / "landing", generate_edge_case_tables())


def run_and_crash(run_query, monkeypatch, after_publishing):
    """Run a stream and make it fail before Spark commits the micro-batch to the checkpoint."""
    original_publish = DraftVersion.publish

    def failing_publish(draft):
        if after_publishing:
            original_publish(draft)
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DraftVersion, "publish", failing_publish)
        run_query()


@pytest.mark.usefixtures("hostile_settings")
@pytest.mark.parametrize(
    "name",
    [
        "stream_feed_ingest",
        "stream_session_bounds",
        "stream_board_day_counts",
        "stream_reopened_sessions",
        "stream_main_evening_match",
        "stream_status_events",
    ],
)
def test_result_is_unaffected_by_out_of_order_data_and_crashes(
    spark, warehouse, landing, odd_folder, monkeypatch, name
):
    def run_query():
        return get_named_queries()[name](
            spark, landing.folder, output=warehouse.folder.uri
        )

    landing.deliver_part(0)
    run_and_crash(run_query, monkeypatch, after_publishing=True)
    landing.deliver_part(1)
    run_and_crash(run_query, monkeypatch, after_publishing=False)
    landing.deliver_part(2)
    assert_same_rows(run_query(), get_expected_result(name, odd_folder))


@pytest.mark.parametrize(
    ("name", "column"),
    [("stream_register_upsert", "matdate"), ("stream_session_bounds", "dt")],
)
def test_stream_fails_on_missing_column_and_recovers_after_file_is_fixed(
    spark, warehouse, tmp_path, name, column
):
    landing = LandingZone(tmp_path / "landing", {})
    landing.deliver(bond_main=[feed_row("A", -1, matdate=day(90))])
    landing.deliver(bond_main=[feed_row("B", -1, matdate=day(90))])
    path = landing.path / "bond_main.parquet" / "2.parquet"
    original_table = pq.read_table(path)

    def run_query():
        return get_named_queries()[name](
            spark, landing.folder, output=warehouse.folder.uri
        )

    pq.write_table(original_table.drop_columns(column), path)
    error_pattern = f"lacks the columns {column} in .*/2.parquet"
    with pytest.raises(StreamingQueryException, match=error_pattern):
        run_query()
    pq.write_table(original_table, path)
    assert sorted(row.securityid for row in run_query().collect()) == ["A", "B"]


def test_later_clock_starts_new_streaming_run(spark, warehouse, tmp_path):
    landing = LandingZone(tmp_path / "landing", {})
    output = warehouse.folder.uri
    for offset, run_offset in ((-9, -1), (-1, 0)):
        landing.deliver(share_main=[feed_row("BACK", offset)])
        clock = RunClock.scheduled(day(run_offset))
        register_df = queries.stream_register_upsert(
            spark, landing.folder, clock, output
        )
    date_columns = ["begin_session_date", "end_session_date"]
    assert register_df.select(date_columns).collect() == [(day(-9), None)]
    history_df = Tables(spark, warehouse.folder.uri).history()
    assert history_df.select(date_columns).collect() == [(day(-9), day(-9))]


def test_session_closes_only_after_event_time_reaches_check_day(
    spark, warehouse, tmp_path
):
    landing = LandingZone(tmp_path / "landing", {})

    def ingest_and_get_events(*rows):
        landing.deliver(share_main=list(rows))
        stream = FeedStream(spark, landing.folder, warehouse.folder.uri)
        status_events.start_status_events(stream).awaitTermination()
        events_df = status_events.read_status_events(warehouse.latest()).filter(
            "securityid = 'A'"
        )
        return (
            events_df.orderBy("event_no").select("check_day", "session_state").collect()
        )

    opened = (day(-19), "open")
    closed = (day(-16), "closed")
    reopened = (day(-9), "open")
    assert ingest_and_get_events(feed_row("A", -20), feed_row("B", -17)) == [opened]
    assert ingest_and_get_events(feed_row("B", -16)) == [opened, closed]
    assert ingest_and_get_events(feed_row("A", -10), feed_row("B", -9)) == [
        opened,
        closed,
        reopened,
    ]


def test_evening_row_is_updated_by_matching_main_row_within_one_day(
    spark, warehouse, tmp_path
):
    landing = LandingZone(tmp_path / "landing", {})

    def ingest_and_get_matches(feed, *hours):
        landing.deliver(
            **{feed: [feed_row("A", -9, loaded_at=at(-9, hour)) for hour in hours]}
        )
        matches_df = queries.stream_main_evening_match(
            spark, landing.folder, warehouse.folder.uri
        )
        return [
            row["main_loaded_at"] for row in to_records(matches_df.orderBy("loaded_at"))
        ]

    assert ingest_and_get_matches("bond_evening", 24, 72) == [None, None]
    assert ingest_and_get_matches("bond_main", 0) == [at(-9), None]
    assert ingest_and_get_matches("bond_main", 48) == [at(-9), at(-9, 48)]
    assert ingest_and_get_matches("bond_main", 70) == [at(-9), at(-9, 48)]


def test_arrivals_table_hides_unpublished_rows_and_prunes_by_day(spark, warehouse):
    for offset, should_publish in (
        (-3, True),
        (-2, False),
        (-2, True),
        (-1, True),
        (-1, False),
    ):
        draft = warehouse.draft()
        df = spark.range(1).select(lit(at(offset, 23)).alias("loaded_at"))
        append_arrivals(draft, "arrivals", df)
        if should_publish:
            draft.publish()
    latest = warehouse.latest()
    assert get_arrival_days(latest.read("arrivals")) == {day(-3), day(-2), day(-1)}
    assert latest.read("arrivals").count() == 3
    assert len(read_arrivals(latest, "arrivals", [day(-3), day(-9)]).inputFiles()) == 1


@pytest.mark.parametrize(
    "name", [name for name in get_named_queries() if name.startswith("stream_")]
)
def test_stream_creates_empty_tables_before_first_file_arrives(spark, tmp_path, name):
    assert (
        get_named_queries()[name](spark, LandingZone(tmp_path, {}).folder).collect()
        == []
    )


def test_stream_fails_when_checkpoint_is_lost(spark, warehouse, tmp_path):
    landing = LandingZone(tmp_path / "landing", {})
    queries.stream_session_bounds(spark, landing.folder, warehouse.folder.uri)
    landing.deliver(bond_main=[feed_row("A", -1)])
    assert (
        queries.stream_session_bounds(
            spark, landing.folder, warehouse.folder.uri
        ).count()
        == 1
    )

    restored_path = tmp_path / "restored"
    copytree(tmp_path / "warehouse", restored_path, ignore=ignore_patterns("_streams"))
    with pytest.raises(SessionbookError, match="lost the checkpoint"):
        queries.stream_session_bounds(spark, landing.folder, str(restored_path))


def test_history_row_keeps_id_when_retracted_and_archived_again(
    spark, warehouse, tmp_path
):
    closed_fields = {
        "matdate": day(90),
        "end_session_date": day(-10),
        "max_dayoftrade": day(-10),
    }
    existing_rows = [register_row(n, f"B{n}", **closed_fields) for n in range(40)]
    landing = LandingZone(tmp_path / "landing", {"session_register": existing_rows})
    history_ids = []
    for offset in (-11, -10, -1):
        landing.deliver(bond_main=[feed_row("B0", offset, matdate=day(60))])
        register_df = queries.stream_register_upsert(
            spark, landing.folder, output=warehouse.folder.uri
        )
        history_ids.append(
            [row.id for row in warehouse.latest().read(HISTORY).collect()]
        )
    assert history_ids == [[1], [], [1]]
    assert register_df.count() == 40


def test_incremental_batch_evaluates_and_shuffles_only_changed_keys(
    spark, warehouse, tmp_path, monkeypatch
):
    landing = LandingZone(tmp_path / "landing", {})
    evaluated_keys = []
    store_plan = register_upsert.store_plan

    def store_plan_spy(*args):
        plan = store_plan(*args)
        evaluated_keys.append(sorted(row.securityid for row in plan.rows.collect()))
        return plan

    def ingest_and_get_tables(*rows):
        landing.deliver(share_main=list(rows))
        queries.stream_register_upsert(
            spark, landing.folder, output=warehouse.folder.uri
        )
        return [warehouse.latest().table(name) for name in (REGISTER, HISTORY)]

    monkeypatch.setattr(register_upsert, "store_plan", store_plan_spy)
    ingest_and_get_tables(
        *(feed_row(f"S{n}", offset) for n in range(2_000) for offset in (-9, -7))
    )
    updated_tables = ingest_and_get_tables(
        feed_row("S1", -1), feed_row("S2", -8), feed_row("NEW", -1)
    )
    assert (
        ingest_and_get_tables(feed_row("S1", -1), feed_row("S3", -8)) == updated_tables
    )

    assert evaluated_keys == [["NEW", "S1"]]
    assert (
        warehouse.latest().read(REGISTER).filter("end_session_date is null").count()
        == 2
    )
    runs = read_run_log(warehouse).orderBy("started_at").collect()
    initial_shuffled, *incremental_shuffled = (run.rows_shuffled for run in runs)
    assert max(incremental_shuffled) < 200 < 2_000 < initial_shuffled


def test_streaming_run_closes_inactive_sessions_without_new_files(
    spark, warehouse, tmp_path
):
    landing = LandingZone(tmp_path / "landing", {})
    output = warehouse.folder.uri
    landing.deliver(share_main=[feed_row("QUIET", -3)])
    end_dates = [
        queries.stream_register_upsert(
            spark, landing.folder, RunClock.scheduled(day(n)), output
        )
        .first()
        .end_session_date
        for n in (0, 1)
    ]
    assert end_dates == [None, day(-3)]


def test_files_per_batch_splits_backlog(spark, warehouse, landing, odd_folder):
    for part in range(PARTS):
        landing.deliver_part(part)
    stream = FeedStream(spark, landing.folder, warehouse.folder.uri, files_per_batch=1)
    monitors.start_bond_bounds(stream).awaitTermination()
    assert warehouse.latest().number == PARTS
    bounds_df = monitors.BOND_BOUNDS.read(warehouse.latest())
    assert_same_rows(
        bounds_df, get_expected_result("stream_session_bounds", odd_folder)
    )


def test_stream_with_trigger_interval_keeps_processing_new_files(
    spark, warehouse, landing, odd_folder
):
    landing.deliver_part(0)
    stream = FeedStream(
        spark, landing.folder, warehouse.folder.uri, interval="1 second"
    )
    query = monitors.start_board_day_counts(stream)
    try:
        for part in range(1, PARTS):
            query.processAllAvailable()
            landing.deliver_part(part)
        query.processAllAvailable()
    finally:
        query.stop()
    counts_df = monitors.BOARD_DAY_COUNTS.read(warehouse.latest())
    assert_same_rows(
        counts_df, get_expected_result("stream_board_day_counts", odd_folder)
    )


def test_keyed_table_returns_latest_rows_per_key_across_compactions(spark, warehouse):
    table = KeyedTable("groups", ["k"], max_parts=2)
    expected = {}
    for step, group_sizes in enumerate([{None: 3, 1: 1}, {None: 1}, {2: 2}, {1: 2}]):
        updates = {
            k: [(k, 10 * step + n) for n in range(size)]
            for k, size in group_sizes.items()
        }
        expected.update(updates)
        draft = warehouse.draft()
        table.upsert(
            draft, spark.createDataFrame(sum(updates.values(), []), "k int, value int")
        )
        version = draft.publish()
        assert len(version.table("groups").folders) <= 2
        assert set(table.read(version).collect()) == set(sum(expected.values(), []))

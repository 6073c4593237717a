"""Test reading inputs, publishing warehouse versions and using shared scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from sessionbook.errors import (
    PublishConflictError,
    SchemaMismatchError,
    SessionbookError,
)
from sessionbook.feeds.queries import feed_quarantine, feed_union
from sessionbook.plans.usage import Usage
from sessionbook.schemas import BOND_FEED_SCHEMA, SCHEMAS
from sessionbook.sources import columns
from sessionbook.sources.scratch import Scratch, get_shared_folder
from sessionbook.sources.tables import Tables
from sessionbook.sources.warehouse import Warehouse
from sessionbook.streaming.queries import stream_feed_ingest
from tests.support.compare import assert_same_rows
from tests.support.landing import LandingZone
from tests.support.rows import feed_row, write_tables


def test_draft_is_not_visible_until_published(spark, warehouse):
    warehouse.save("left", spark.range(1))
    draft = warehouse.draft()
    draft.append("left", spark.range(2))
    draft.replace("right", spark.range(5))
    assert list(warehouse.latest().tables) == ["left"]
    assert warehouse.latest().read("left").count() == 1

    draft.publish()

    assert [warehouse.latest().read(name).count() for name in ("left", "right")] == [
        3,
        5,
    ]
    assert warehouse.version(1).read("left").count() == 1


def test_second_concurrent_draft_raises_publish_conflict(spark, warehouse):
    first = warehouse.draft()
    second = warehouse.draft()
    first.replace("numbers", spark.range(1))
    second.replace("numbers", spark.range(2))
    first.publish()
    with pytest.raises(PublishConflictError):
        second.publish()
    assert warehouse.latest().read("numbers").count() == 1


def test_latest_returns_highest_version(warehouse):
    for version_number in range(20):
        assert warehouse.latest().number == version_number
        warehouse.draft().publish()


def test_unused_folders_lists_only_expired_versions_and_failed_jobs(spark, warehouse):
    def stage_table(table):
        draft = warehouse.draft()
        draft.replace(table, spark.range(1))
        return draft, draft.table(table).folders[0]

    warehouse.save("steady", spark.range(1))
    _, failed_folder = stage_table("changing")
    draft, replaced_folder = stage_table("changing")
    draft.publish()
    warehouse.save("changing", spark.range(2))
    stage_table("still_running")
    assert warehouse.unused_folders(kept_versions=2) == [failed_folder]
    assert warehouse.unused_folders(kept_versions=1) == sorted(
        [failed_folder, replaced_folder]
    )
    with pytest.raises(SessionbookError):
        warehouse.unused_folders(kept_versions=0)


def test_warehouse_is_relocatable(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "old place")).save("numbers", spark.range(4))
    (tmp_path / "old place").rename(tmp_path / "new place")
    assert (
        Warehouse(spark, str(tmp_path / "new place")).latest().read("numbers").count()
        == 4
    )


def test_rejects_feed_with_missing_column(spark, tmp_path):
    folder = write_tables(tmp_path, bond_evening=[feed_row("A", -1)])
    path = tmp_path / "bond_evening.parquet"
    pq.write_table(pq.read_table(path).drop_columns("matdate"), path)
    with pytest.raises(
        SchemaMismatchError, match="bond_evening lacks the columns matdate"
    ):
        feed_union(spark, folder)


@pytest.mark.parametrize(
    "column", ["securityid", "tradingsession", "id_iss", "dt", "loaded_at"]
)
def test_rejects_feed_when_one_file_is_missing_a_column(spark, tmp_path, column):
    landing = LandingZone(tmp_path, {})
    for _ in range(3):
        landing.deliver(bond_main=[feed_row("A", -1)])
    path = tmp_path / "bond_main.parquet" / "2.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    with pytest.raises(
        SchemaMismatchError, match=f"lacks the columns {column} in .*/2.parquet"
    ):
        feed_union(spark, landing.folder)


@pytest.mark.parametrize("session", [2_147_470_813, 2**31 - 1])
def test_out_of_range_session_is_quarantined_in_batch_and_streaming(
    spark, tmp_path, session
):
    folder = write_tables(
        tmp_path, share_main=[feed_row("A", -1, tradingsession=session)]
    )
    assert feed_quarantine(spark, folder).first().reasons == "tradingsession_range"
    assert stream_feed_ingest(spark, folder).first().quarantined_rows == 1


def test_sentinel_and_null_values_do_not_affect_missing_column_check(spark, tmp_path):
    sentinels = {
        f.name: columns._MISSING_COLUMN_SENTINELS[f.dataType.simpleString()]
        for f in BOND_FEED_SCHEMA
    }
    sentinel_df = spark.range(1).selectExpr(*sentinels.values()).toDF(*sentinels)
    feed_path = str(tmp_path / "bond_main.parquet")
    tables = Tables(spark, str(tmp_path))
    sentinel_df.withColumnRenamed("dt", "DT").write.parquet(feed_path)
    spark.range(1).to(BOND_FEED_SCHEMA).write.parquet(feed_path, "append")
    tables.require_columns("bond_main")

    sentinel_df.drop("typecode").write.parquet(feed_path, "append")
    with pytest.raises(SchemaMismatchError, match="lacks the columns typecode in"):
        tables.require_columns("bond_main")


def test_schema_check_of_valid_files_runs_one_job_and_reads_no_rows(
    spark, medium_folder
):
    with Usage().measuring(spark) as usage:
        Tables(spark, medium_folder).require_columns(*SCHEMAS)
    assert (usage.spark_jobs, usage.rows_read) == (1, 0)


def test_reads_date_partitioned_feed_with_reordered_columns(
    spark, tmp_path, odd_folder
):
    original_tables = Tables(spark, odd_folder)
    df = original_tables.read("bond_evening")
    reordered_df = df.selectExpr("'extra' as remark", *df.columns[::-1])
    reordered_df.write.partitionBy("dt").parquet(str(tmp_path / "bond_evening.parquet"))
    partitioned_tables = Tables(spark, str(tmp_path))
    partitioned_tables.require_columns("bond_evening")
    assert_same_rows(
        partitioned_tables.feeds(["bond_evening"]),
        original_tables.feeds(["bond_evening"]),
    )


def test_warehouse_falls_back_to_upstream_input_for_missing_tables(
    spark, tmp_path, odd_folder
):
    upstream, downstream = (
        Warehouse(spark, str(tmp_path / name)) for name in ("up", "down")
    )
    for warehouse, folder in (
        (upstream, odd_folder),
        (downstream, upstream.folder.uri),
    ):
        draft = warehouse.draft()
        Tables(spark, folder).note_as_input_of(draft)
        draft.publish()
    landing = Tables(spark, odd_folder)
    upstream.save("bond_main", landing.read("bond_main").filter("false"))
    tables = Tables(spark, downstream.folder.uri)
    assert tables.read("bond_main").isEmpty()
    assert tables.paths("share_main") == landing.paths("share_main")


def test_scratch_writes_to_shared_folder_and_deletes_only_own_files(spark):
    retained_df = Scratch(spark).store(spark.range(3))
    with Scratch(spark) as scratch:
        files = scratch.store(spark.range(3)).inputFiles()
        assert all(
            get_shared_folder(spark).removeprefix("file:") in file for file in files
        )
    assert not any(Path(file.removeprefix("file://")).exists() for file in files)
    assert retained_df.count() == 3


def test_overlapping_scratch_contexts_restore_spark_conf(spark):
    original_conf = spark.conf.getAll
    first = Scratch(spark)
    second = Scratch(spark)
    first.__enter__()
    with second:
        first.__exit__()
        assert spark.conf.getAll != original_conf
    assert spark.conf.getAll == original_conf


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SessionbookError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))

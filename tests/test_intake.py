"""Test which feed files a run ingests and that none are missed."""

import pyarrow.parquet as pq
import pytest
from sessionbook.feeds.quarantine import QUARANTINED_ROWS
from sessionbook.plans.sequences import run_backfill
from sessionbook.plans.tables import create_tables
from tests.support.events import QueryEventLog
from tests.support.landing import LandingZone
from tests.support.rows import day, feed_row


@pytest.fixture
def landing(tmp_path, warehouse):
    create_tables(warehouse)
    return LandingZone(tmp_path / "landing", {})


def read_security_ids(warehouse, table):
    return sorted(row.securityid for row in warehouse.latest().read(table).collect())


def test_backfill_scan_count_does_not_grow_with_date_range(spark, landing, tmp_path):
    landing.deliver(bond_main=[feed_row("A", offset) for offset in range(-4, 0)])
    scan_counts = []
    for days in (1, 3):
        event_log = QueryEventLog(spark)
        run_backfill(
            spark, landing.folder, str(tmp_path / f"days{days}"), day(1 - days), day(0)
        )
        scan_counts.append(sum("bond_main" in scan for scan in event_log.scans("dt")))
    assert scan_counts == [2, 2]

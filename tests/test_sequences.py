"""Compare multi-run sequences with the reference SQL for each run applied in order."""

import pytest
from pyspark.errors import AnalysisException

from sessionbook.clock import DEFAULT_CLOCK as CLOCK
from sessionbook.feeds.quarantine import QUARANTINED_ROWS
from sessionbook.plain_sql import render_plain_sql
from sessionbook.plans import queries
from sessionbook.plans.sequences import run_rebuild
from tests.support.compare import (
    connect,
)
from tests.support.rows import day


def apply_run(connection, job_name, clock):
    """Overwrite the register with the result of a run. New rows are not assigned an id."""
    connection.execute(
        f"create or replace table session_register as {render_plain_sql(job_name, clock)}"
    )


def test_rebuild_from_missing_folder_does_not_truncate_tables(
    spark, warehouse, tmp_path
):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_rebuild(
            spark, str(tmp_path / "mistyped"), warehouse.folder.uri, CLOCK, CLOCK
        )
    assert warehouse.latest().number == 0

"""Warehouse run log: one row per job attempt, batch or streaming, regardless of outcome."""

import json
import logging
from datetime import datetime, timezone
from time import monotonic
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sessionbook.clock import RunClock, as_utc
from sessionbook.plans.usage import Usage
from sessionbook.plans.writes import (
    HISTORY_ROWS,
    LIMIT_VIOLATIONS,
    REGISTER_ROWS,
    SIZES,
)
from sessionbook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_RUN_LOG = "run_log"
_RUN_LOG_SCHEMA = """
    start_id string, entry_no int, job string, run_kind string, owner string, job_name string,
    session_id string, planned_time timestamp, run_time timestamp, started_at timestamp,
    ended_at timestamp, status string, error string,
    run_ms bigint, cpu_ms bigint, spark_jobs bigint, rows_read bigint, rows_shuffled bigint,
    batches bigint, scanned_feed_rows bigint, slowest_batch_ms bigint,
    register_rows bigint, open_rows bigint, history_rows bigint,
    inserted_rows bigint, archived_rows bigint, limit_breaches map<string, bigint>,
    steps array<struct<step_no: int, step_name: string, source_rows: bigint, matched_rows: bigint,
                       inserted_rows: bigint, rows_after: bigint>>"""


class Start(NamedTuple):
    """Run log metadata for a job attempt: owner, job name and scheduled time.

    ``job_name`` defaults to the job type, and ``planned_time`` to the run time.
    """

    owner: str = "MARKETDATA"
    job_name: str | None = None
    planned_time: datetime | None = None


class LoggedStart:
    """Context manager that logs a job attempt as RUNNING on entry and logs its outcome on exit.

    Logging runs no Spark job, since Spark itself may have failed. Callers accumulate metrics in
    ``usage``, and may set ``status`` and provide additional log columns in ``facts``.
    """

    def __init__(
        self, warehouse: Warehouse, job: str, kind: str, clock: RunClock, start: Start
    ):
        self.usage = Usage()
        self.status = "SUCCEEDED"
        self.facts = {
            "start_id": uuid4().hex,
            "entry_no": 0,
            "job": job,
            "run_kind": kind,
            "owner": start.owner,
            "job_name": start.job_name or job,
            "session_id": session_id(warehouse.spark),
            "planned_time": as_utc(start.planned_time or clock.run_time).isoformat(),
            "run_time": clock.run_time.isoformat(),
            "started_at": _utc_now_iso(),
            "steps": [],
        }
        self._warehouse = warehouse
        self._began = monotonic()
        self._before = self._published_notes()

    def __enter__(self) -> "LoggedStart":
        self.report_progress()
        return self

    def __exit__(
        self, kind: type | None, error: BaseException | None, traceback: object
    ) -> None:
        if error is None:
            self._write(self.status, ended_at=_utc_now_iso())
        else:
            status = "FAILED" if isinstance(error, Exception) else "STOPPED"
            self._write(
                status, ended_at=_utc_now_iso(), error=str(error) or kind.__name__
            )

    def report_progress(self, **fields: object) -> None:
        """Update the given log fields and write a RUNNING entry."""
        self.facts |= fields
        self._write("RUNNING")

    def _write(self, status: str, **outcome: str) -> None:
        metadata = self._published_notes()
        row_count_deltas = {
            key: metadata.get(key, 0) - self._before.get(key, 0) for key in SIZES
        }
        self.facts["entry_no"] += 1
        entry = {
            **self.facts,
            **outcome,
            **{key: metadata.get(key) for key in SIZES},
            "status": status,
            "run_ms": round(1_000 * (monotonic() - self._began)),
            "cpu_ms": round(self.usage.cpu_ns / 1e6),
            "spark_jobs": self.usage.spark_jobs,
            "rows_read": self.usage.rows_read,
            "rows_shuffled": self.usage.rows_shuffled,
            "inserted_rows": row_count_deltas[REGISTER_ROWS],
            "archived_rows": row_count_deltas[HISTORY_ROWS],
            "limit_breaches": (
                metadata.get(LIMIT_VIOLATIONS) if status == self.status else None
            ),
        }
        line = json.dumps(entry)
        logger.info(line)
        entry_path = f"{_RUN_LOG}/{entry['start_id']}-{entry['entry_no']}.json"
        self._warehouse.folder.create_text(entry_path, line)

    def _published_notes(self) -> dict:
        try:
            return self._warehouse.latest().notes
        except Exception:
            logger.exception("the start is logged without the sizes of its tables")
            return {}


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Return the latest log entry for each job attempt.

    The status is SUCCEEDED, FAILED, STOPPED (manually), SKIPPED (already published) or RUNNING. An
    attempt whose process was killed stays RUNNING, with its last reported progress.
    """
    folders = (
        [warehouse.folder.path(_RUN_LOG)] if warehouse.folder.has(_RUN_LOG) else []
    )
    entries_df = warehouse.spark.read.json(
        folders, _RUN_LOG_SCHEMA, pathGlobFilter="*.json"
    )
    latest_entry_no = F.max("entry_no").over(Window.partitionBy("start_id"))
    flagged_df = entries_df.withColumn(
        "is_latest", col("entry_no").eqNullSafe(latest_entry_no)
    )
    return flagged_df.filter("is_latest").drop("is_latest", "entry_no")


def session_id(spark: SparkSession) -> str:
    """Return a Spark session identifier built from the application id and session UUID prefix."""
    return (
        f"{spark.sparkContext.applicationId}/{spark._jsparkSession.sessionUUID()[:8]}"
    )


def _utc_now_iso() -> str:
    return datetime.now(timezone.utc).isoformat()

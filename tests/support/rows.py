"""Build test rows and write them to input folders. All codes and names are synthetic."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from sessionbook.clock import DEFAULT_CLOCK, start_of_day
from sessionbook.schemas import SCHEMAS

RUN_TIME = DEFAULT_CLOCK.run_time
LONG_AGO = RUN_TIME - timedelta(days=400)


def day(offset: int | None) -> date | None:
    """Return the date `offset` days after the run date."""
    return None if offset is None else DEFAULT_CLOCK.days_back(-offset)


def at(offset: int, hours: float = 0, microseconds: int = 0) -> datetime:
    """Return a timestamp relative to midnight `offset` days after the run date."""
    return start_of_day(day(offset)) + timedelta(hours=hours, microseconds=microseconds)


def key(securityid: str) -> dict:
    return {
        "securityid": securityid,
        "boardid": "MAIN",
        "tradingsession": 1,
        "id_iss": 7,
    }


def feed_row(securityid: str, offset: int, **overrides) -> dict:
    """Return a valid feed row loaded early on the day after its trading date."""
    return {
        **key(securityid),
        "dt": day(offset),
        "loaded_at": at(offset + 1, 5),
        **overrides,
    }


def register_row(row_id: int, securityid: str, **overrides) -> dict:
    audit_timestamps = {"add_date": LONG_AGO, "update_date": LONG_AGO}
    return {"id": row_id, **key(securityid), **audit_timestamps, **overrides}


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(SCHEMAS[table].toNullable())
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to a folder; omitted tables are empty and omitted values are null."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)

"""Helpers for building small test corpora. All text in these tests is synthetic."""

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sessionbook.llm.settings import TABLE_SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "12 345 --- !!!",
    "no break spaces\x85here\x1c",
    "ÉCOLE École école İstanbul ß \U0001f600 漢字。",
    "nul\x00inside",
    "x" * 70_000,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    """_result text_hash kept rank size position root bands number serial block row seat
              high low score matches leaks n_words removed_runs removed_spans""".split()
)


def words(random: Random, count: int, letters: str = "abcdefghijklmnop") -> list[str]:
    return [
        "".join(random.choices(letters, k=random.randint(3, 11))) for _ in range(count)
    ]


def random_text(random: Random, count: int, letters: str = "abcdefghijklmnop") -> str:
    return " ".join(words(random, count, letters))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of (id, text) rows with a ``row_no`` index and ``CONFLICTING_COLUMNS``."""
    ids, texts = tuple(zip(*rows)) or ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    table = pa.table(columns | {"row_no": pa.array(range(len(ids)), pa.int64())})
    return spark.createDataFrame(table).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )


def collect_in_order(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` in ``row_no`` order, asserting that passthrough columns are unchanged."""
    rows = sorted(df.collect(), key=lambda row: row.row_no)
    assert [(row.row_no, row["_result"], row.text_hash) for row in rows] == [
        (row_no, "mine", "mine") for row_no in range(len(rows))
    ]
    return [tuple(row[name] for name in columns) for row in rows]


def write_corpus(folder: Path, **tables: list[dict]) -> str:
    """Write the corpus tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_sql(folder: str, statement: str) -> pa.Table:
    connection = duckdb.connect(config={"threads": 2})
    for name in TABLE_SCHEMAS:
        connection.execute(f"create table {name} as from '{folder}/{name}.parquet'")
    return pa.table(connection.sql(statement))

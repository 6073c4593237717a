"""Detect Parquet files missing a declared column, which Spark would silently read as nulls.

The file footer is authoritative, and footers are read on the executors. Inferring each file's
schema would take one job per file, so a single scan first selects the candidates: it reads all
files with a schema whose columns default to extreme sentinel values, and filters for a first row
containing one. Files with all columns are skipped on footer statistics, without reading any rows.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from sessionbook.errors import SchemaMismatchError
from sessionbook.functions.labels import all_matching_labels
from sessionbook.schemas import SCHEMAS
from sessionbook.sources.files import escape_glob

# Per type, a value greater than any in normal data. A file that contains one only slows the check.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010fffd absent column'",
    "int": "2147483647",
    "bigint": "9223372036854775807L",
    "date": "date '+99999-12-31'",
    "timestamp": "timestamp '+99999-12-31 00:00:00Z'",
}


class TableFiles(NamedTuple):
    """A table's files or directories. ``root`` is the base path for partition discovery."""

    table: str
    paths: Sequence[str]
    root: str | None = None

    def read(self, spark: SparkSession, schema: StructType | None) -> DataFrame:
        """Read the files with the given schema, or infer it from a footer if none is given."""
        reader = spark.read.schema(schema) if schema else spark.read
        if self.root and self.paths:
            reader = reader.option("basePath", self.root)
        return reader.parquet(*self.paths)


def require_columns(spark: SparkSession, tables: Sequence[TableFiles]) -> None:
    """Raise ``SchemaMismatchError`` if a non-empty file is missing a declared column."""
    files_by_table = {files.table: files for files in tables if files.paths}
    if not files_by_table:
        return
    candidates_df = reduce(
        DataFrame.union,
        (
            _find_missing_column_candidates(spark, files)
            for files in files_by_table.values()
        ),
    )
    for table, uri, candidate_columns in sorted(candidates_df.collect()):
        single_file = files_by_table[table]._replace(paths=[escape_glob(unquote(uri))])
        footer_columns = {
            name.lower() for name in single_file.read(spark, None).columns
        }
        if missing := [
            name for name in candidate_columns if name not in footer_columns
        ]:
            raise SchemaMismatchError(
                f"{table} lacks the columns {', '.join(missing)} in {uri}"
            )


def _find_missing_column_candidates(
    spark: SparkSession, files: TableFiles
) -> DataFrame:
    """Return the table, path and affected columns for each file with sentinels in its first row."""
    defaults = {
        field: _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        for field in SCHEMAS[files.table]
    }
    fields = [
        StructField(field.name, field.dataType, metadata={"EXISTS_DEFAULT": default})
        for field, default in defaults.items()
    ]
    predicates = {
        field.name: f"{field.name} = {default}" for field, default in defaults.items()
    }
    return (
        files.read(spark, StructType(fields))
        .filter(f"_metadata.row_index = 0 and ({' or '.join(predicates.values())})")
        .select(
            lit(files.table), "_metadata.file_path", all_matching_labels(predicates)
        )
    )

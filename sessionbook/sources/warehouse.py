"""A directory of Parquet tables with atomic multi-table commits.

A job only writes to new directories. It then commits by publishing a small version file, which
lists the directories of every table and holds metadata (``notes``) such as the last assigned id.
Readers resolve tables through the latest version file, so they never see uncommitted data from an
interrupted or failed job.
"""

import json
import logging
import re
from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import Any, NamedTuple
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sessionbook.errors import PublishConflictError, SessionbookError
from sessionbook.sources.files import Folder
from sessionbook.sources.names import register_views

logger = logging.getLogger(__name__)

# Warehouse metadata keys: the latest job's input directory and the database for the table views.
INPUT_FOLDER = "input_folder"
SQL_DATABASE = "sql_database"

_VERSION_DIR_PATTERN = re.compile(r"/v(?P<version>\d+)-\w+$")


class StoredTable(NamedTuple):
    """A table's schema and Parquet data directories."""

    schema: StructType
    folders: tuple[str, ...]


class Version:
    """A snapshot of a warehouse's tables and metadata. Version 0 is empty."""

    def __init__(
        self,
        warehouse: "Warehouse",
        number: int,
        tables: dict[str, StoredTable],
        notes: dict[str, Any],
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.number = number
        self.tables = tables
        self.notes = notes

    def table(self, name: str) -> StoredTable:
        """Return a table's definition, or raise if the table does not exist."""
        if name not in self.tables:
            raise SessionbookError(f"{self.warehouse.folder.uri} has no table {name}")
        return self.tables[name]

    def read(self, name: str) -> DataFrame:
        """Return all rows of a table."""
        schema, folders = self.table(name)
        return self.spark.read.schema(schema).parquet(*folders)

    @cached_property
    def upstream(self) -> "Version | None":
        """The latest version of the jobs' input directory, if one is recorded."""
        folder = self.notes.get(INPUT_FOLDER)
        return Warehouse(self.spark, folder).latest() if folder else None

    def paths(self, name: str) -> Sequence[str]:
        """Return a table's data paths, falling back to upstream and then to ``<table>.parquet``."""
        if name in self.tables:
            return self.tables[name].folders
        if self.upstream:
            return self.upstream.paths(name)
        return [self.warehouse.folder.path(f"{name}.parquet")]


class DraftVersion(Version):
    """The next, uncommitted version, visible only to the job that is writing it.

    Threads may write to a draft concurrently if they use disjoint tables and metadata keys.
    """

    def link(self, name: str, schema: StructType, folders: Sequence[str] = ()) -> None:
        """Point a table at zero or more existing directories without copying data."""
        self.tables[name] = StoredTable(schema, tuple(folders))

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the written rows."""
        schema, folders = self.tables.get(name) or StoredTable(rows.schema, ())
        folder = self.warehouse.folder.path(self.new_entry(name))
        rows.to(schema.toNullable()).write.parquet(folder)
        self.link(name, schema, [*folders, folder])
        return self.spark.read.schema(schema).parquet(folder)

    def append_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition_col: str,
        options: Mapping[str, object] | None = None,
    ) -> None:
        """Append rows partitioned by an extra column that is not part of the table's schema."""
        schema, folders = self.tables.get(name) or StoredTable(
            rows.drop(partition_col).schema, ()
        )
        subdir = self.new_entry(name)
        writer = rows.to(
            StructType([*schema, rows.schema[partition_col]]).toNullable()
        ).write
        writer.save(
            self.warehouse.folder.path(subdir),
            "parquet",
            None,
            partition_col,
            **(options or {}),
        )
        self.link(name, schema, [*folders, *self.warehouse.folder.subfolders(subdir)])

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return its new contents. ``rows`` may derive from that table."""
        self.link(
            name, self.tables[name].schema if name in self.tables else rows.schema
        )
        return self.append(name, rows)

    def new_entry(self, name: str) -> str:
        """Return a unique path, relative to the warehouse root, for a table's new data directory."""
        return f"{name}/v{self.number:06d}-{uuid4().hex[:12]}"

    def publish(self) -> Version:
        """Commit all changes atomically. Raise if another job has published since the draft began."""
        root = self.warehouse.folder
        tables = {
            name: {
                "schema": table.schema.jsonValue(),
                "folders": [
                    folder.removeprefix(root.path("")) for folder in table.folders
                ],
            }
            for name, table in self.tables.items()
        }
        manifest = json.dumps({"notes": self.notes, "tables": tables})
        if not root.create_text(_version_file_path(self.number), manifest):
            raise PublishConflictError(
                f"another job has published version {self.number} of {root.uri}"
            )
        published = Version(
            self.warehouse, self.number, dict(self.tables), dict(self.notes)
        )
        if database := self.notes.get(SQL_DATABASE):
            try:
                register_views(self.spark, database, root.uri, published.paths)
            except Exception:
                logger.exception(
                    "version %d is published, but %s lags", self.number, database
                )
        return published


class Warehouse:
    """The jobs' output directory, including all published versions."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)

    def latest(self) -> Version:
        """Return the latest published version."""
        number, step = 0, 1
        # Version numbers are contiguous, so an exponential search avoids listing thousands of files.
        while step:
            if self.folder.has(_version_file_path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return self.version(number)

    def version(self, number: int) -> Version:
        """Return a published version by its number."""
        if number == 0:
            return Version(self, 0, {}, {})
        manifest = json.loads(self.folder.read_text(_version_file_path(number)))
        tables = {
            name: StoredTable(
                StructType.fromJson(table["schema"]),
                tuple(map(self._locate, table["folders"])),
            )
            for name, table in manifest["tables"].items()
        }
        return Version(self, number, tables, manifest["notes"])

    def draft(self) -> DraftVersion:
        """Create a draft of the next version, initialized from the latest one."""
        latest = self.latest()
        return DraftVersion(self, latest.number + 1, latest.tables, latest.notes)

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite one table, publish the change and return the table's new contents."""
        draft = self.draft()
        draft.replace(name, rows)
        return draft.publish().read(name)

    def unused_folders(self, kept_versions: int) -> list[str]:
        """List directories not needed by the last ``kept_versions`` versions or by a running job."""
        if kept_versions < 1:
            raise SessionbookError("the latest version must be kept")
        latest = self.latest().number
        retained = [
            self.version(number) for number in range(latest, 0, -1)[:kept_versions]
        ]
        used_paths = [
            f"{path}/"
            for v in retained
            for table in v.tables.values()
            for path in table.folders
        ]
        return [
            folder
            for table_dir in self.folder.subfolders("")
            for folder in self.folder.subfolders(table_dir.rpartition("/")[2])
            if (version_match := _VERSION_DIR_PATTERN.search(folder))
            and int(version_match["version"]) <= latest
            and not any(path.startswith(f"{folder}/") for path in used_paths)
        ]

    def _locate(self, folder: str) -> str:
        return folder if urlparse(folder).scheme else self.folder.path(folder)


def _version_file_path(number: int) -> str:
    return f"_versions/{number:06d}.json"

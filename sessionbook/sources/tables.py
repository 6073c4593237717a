"""Read the input tables with their declared schemas, in batch or as file streams."""

from collections.abc import Iterable, Sequence
from copy import copy
from datetime import date
from functools import reduce
from math import inf

from pyspark.sql import DataFrame, SparkSession

from sessionbook.clock import start_of_day
from sessionbook.functions.times import is_on_utc_day
from sessionbook.schemas import (
    BOND,
    BOND_FEEDS,
    FEED_COLUMNS,
    FEEDS,
    HISTORY,
    HISTORY_COLUMNS,
    LISTINGS,
    REGISTER,
    REGISTER_COLUMNS,
    SCHEMAS,
    SHARE,
)
from sessionbook.sources.columns import TableFiles, require_columns
from sessionbook.sources.files import Folder, escape_glob
from sessionbook.sources.skipping import (
    ADOPTED_HISTORY_END,
    ARCHIVE_DAY,
    SHELF,
    SHELVES,
    prune_partitions,
    get_bucket,
)
from sessionbook.sources.warehouse import INPUT_FOLDER, DraftVersion, Warehouse

# The columns of ``Tables.feed_files`` that identify a file across listings.
FILE_IDENTITY = ["file", "size", "modified"]

# By default Spark ignores files a week older than the newest one, but late files must be processed.
_MAX_FILE_AGE = "36500d"


class Tables:
    """Reader for a directory with one Parquet file or subdirectory per table, ``<table>.parquet``.

    The directory may also be a warehouse. Its tables are then pinned to the latest version at
    construction time, and any other tables are read from the input directory of its jobs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        warehouse = Warehouse(spark, folder)
        self._folder = warehouse.folder
        self._published = warehouse.latest()
        self._shelf: int | None = None

    def note_as_input_of(self, draft: DraftVersion) -> None:
        """Record this directory as the fallback for tables missing from the draft's warehouse."""
        if self._folder.uri != draft.warehouse.folder.uri:
            draft.notes[INPUT_FOLDER] = self._folder.uri

    def landing(self) -> "Tables":
        """Return a reader for the feeds' landing directory: this one or the furthest upstream."""
        input_folder = self._published.notes.get(INPUT_FOLDER)
        return Tables(self.spark, input_folder).landing() if input_folder else self

    def near_security(self, securityid: str) -> "Tables":
        """Return a reader covering all rows of a security. Prunes a lookup store to one bucket."""
        pruned_tables = copy(self)
        if num_buckets := self._published.notes.get(SHELVES):
            pruned_tables._shelf = get_bucket(securityid, num_buckets)
        return pruned_tables

    def paths(self, name: str) -> Sequence[str]:
        """Return the file or directory paths of a table."""
        paths = self._published.paths(name)
        return (
            paths
            if self._shelf is None
            else prune_partitions(paths, SHELF, [self._shelf])
        )

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, ignoring any extra columns."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(*self.paths(name))

    def feeds(self, names: Sequence[str] = FEEDS) -> DataFrame:
        """Union the given feeds, adding ``feed`` and ``asset_class`` columns."""
        return _union_feeds({name: self.read(name) for name in names})

    def feed_stream(
        self, names: Sequence[str], files_per_batch: int | None = None
    ) -> DataFrame:
        """Like ``feeds``, but read the files in the landing directory as a stream."""
        landing = self.landing()
        return _union_feeds(
            {name: landing._stream(name, files_per_batch) for name in names}
        )

    def listings(self) -> DataFrame:
        """Read the listings, renaming ``secid`` to ``securityid`` to match the feeds."""
        return self.read(LISTINGS).withColumnRenamed("secid", "securityid")

    def register(self) -> DataFrame:
        """Read the register table."""
        return self.read(REGISTER).selectExpr(*REGISTER_COLUMNS)

    def history(self) -> DataFrame:
        """Read the history table of archived register rows."""
        return self.read(HISTORY).selectExpr(*HISTORY_COLUMNS)

    def history_of_day(self, day: date) -> DataFrame:
        """Read the history rows archived on a UTC date, pruning the partitions of other dates."""
        paths = prune_partitions(self.paths(HISTORY), ARCHIVE_DAY, [day])
        if start_of_day(day).timestamp() > self._published.notes.get(
            ADOPTED_HISTORY_END, inf
        ):
            paths = [path for path in paths if path.endswith(f"/{ARCHIVE_DAY}={day}")]
        df = self.spark.read.schema(SCHEMAS[HISTORY]).parquet(*paths)
        return df.filter(is_on_utc_day("dt", day)).selectExpr(*HISTORY_COLUMNS)

    def feed_files(self, names: Sequence[str] = FEEDS) -> DataFrame:
        """List each feed file's ``feed``, ``path``, ``file`` (URI), ``size`` and ``modified``."""
        listing_dfs = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(list(self.paths(name)))
            .selectExpr(
                f"'{name}' as feed",
                "path",
                "_metadata.file_path as file",
                "length as size",
                "modificationTime as modified",
            )
            for name in names
        )
        return reduce(DataFrame.union, listing_dfs)

    def rows_of_files(self, files_df: DataFrame) -> DataFrame:
        """Union the given ``feed_files``, adding a ``file`` column. Raise on missing columns.

        Only the paths are collected to the driver, which needs them for any scan anyway.
        """
        table_files = self.checked_feed_files(files_df.select("feed", "path").collect())
        feed_dfs = {
            feed.table: feed.read(self.spark, SCHEMAS[feed.table])
            for feed in table_files
        }
        return _union_feeds(feed_dfs, "_metadata.file_path as file")

    def checked_feed_files(
        self, files: Iterable[tuple[str, str]], names: Sequence[str] = FEEDS
    ) -> list[TableFiles]:
        """Group (feed, path) pairs by feed. Raise if any file is missing a declared column."""
        paths_by_feed = {name: [] for name in names}
        for name, path in files:
            paths_by_feed[name].append(escape_glob(path))
        table_files = [self._files(name, paths_by_feed[name]) for name in names]
        require_columns(self.spark, table_files)
        return table_files

    def require_columns(self, *names: str) -> None:
        """Raise ``SchemaMismatchError`` if any file of the tables is missing a declared column."""
        require_columns(
            self.spark, [self._files(name, self.paths(name)) for name in names]
        )

    def _files(self, name: str, paths: Sequence[str]) -> TableFiles:
        roots = self.paths(name)
        is_single_directory = len(roots) == 1 and not Folder(
            self.spark, roots[0]
        ).has_file("")
        return TableFiles(name, paths, roots[0] if is_single_directory else None)

    def _stream(self, name: str, files_per_batch: int | None) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        entry = f"{name}.parquet"
        if self._folder.has_file(entry):
            # The file stream source needs a directory or a glob, so wrap a single file in a glob.
            entry = "{" + entry + "}"
        return reader.parquet(self._folder.path(entry))


def _union_feeds(feed_dfs: dict[str, DataFrame], *extra_exprs: str) -> DataFrame:
    return reduce(
        DataFrame.union,
        (_to_common_schema(*feed, *extra_exprs) for feed in feed_dfs.items()),
    )


def _to_common_schema(name: str, df: DataFrame, *extra_exprs: str) -> DataFrame:
    source_columns = SCHEMAS[name].names
    return df.selectExpr(
        f"'{name}' as feed",
        f"'{BOND if name in BOND_FEEDS else SHARE}' as asset_class",
        *(
            column if column in source_columns else f"date(null) as {column}"
            for column in FEED_COLUMNS
        ),
        *extra_exprs,
    )

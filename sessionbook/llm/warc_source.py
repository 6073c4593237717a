"""PySpark data source for WARC files, with predicate pushdown on record headers."""

import io
import logging
import operator
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import UTC, datetime
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sessionbook.llm.warc_format import MalformedArchive, RecordReader, split_http
from sessionbook.sources.files import Folder

WARC_SCHEMA = """
    file string, record_type string, record_id string, target_uri string, date timestamp,
    content_type string, content_length long, payload_digest string, refers_to string,
    headers map<string, string>, http_status int, http_headers map<string, string>,
    payload binary"""

# Maps each column that supports predicate pushdown to its WARC header field.
_HEADER_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "content_length": "content-length",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_BLOCK_COLUMNS = ("http_status", "http_headers", "payload")

_COMPARISONS: dict[type, Callable[[Any, Any], bool]] = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, options: value in options,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}

_PARTITION_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20
_BYTES_PER_ROW = 1 << 10


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    where: Column | str = "true",
    ignore_corrupt_files: bool = False,
) -> DataFrame:
    """Read the records of a WARC file, or of all ``.warc`` and ``.warc.gz`` files in a folder.

    Predicates in ``where`` on the record type, id, target URI, date, content type and length,
    payload digest or referenced record are pushed down and evaluated on the header. Blocks are
    decoded only if ``columns`` includes an HTTP column or the payload. ``payload`` is the raw body
    for HTTP messages, and the whole block otherwise.

    Missing fields and unparseable dates are null, and an empty file or folder yields no rows. A
    corrupt file fails the job with an error that names the file. With ``ignore_corrupt_files`` the
    error is logged instead, and the records before the corruption are returned.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    schema = StructType.fromDDL(WARC_SCHEMA)
    read_schema = StructType([schema[name] for name in columns or schema.names])
    reader = spark.read.format(WarcSource.name()).schema(read_schema)
    uri = Folder(spark, path).uri
    parallelism = spark.sparkContext.defaultParallelism
    records_df = reader.load(
        uri, minPartitions=parallelism, ignoreCorruptFiles=ignore_corrupt_files
    )
    # The nondeterministic filter blocks pushdown of later filters; see ``WarcSource`` for why.
    return records_df.where(where).where("spark_partition_id() >= 0")


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or Arrow-supported URI to a file system and the path within it."""
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return fs.LocalFileSystem(), parsed.path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


class WarcSource(source.DataSource):
    """The ``warc`` format. Options: ``maxPartitionBytes``, ``minPartitions``, ``ignoreCorruptFiles``.

    Spark 4.1 caches the filters last pushed into a loaded Python source, and applies them to later
    queries on the same DataFrame that push none. Reload the source per query, or use ``read_warc``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return WARC_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"],
            schema,
            int(self.options.get("maxPartitionBytes", _PARTITION_BYTES)),
            int(self.options.get("minPartitions", 1)),
            self.options.get("ignoreCorruptFiles", "false").lower() == "true",
        )


class WarcReader(source.DataSourceReader):
    """Reader for a single scan of the WARC files under a path."""

    def __init__(
        self,
        path: str,
        schema: StructType,
        max_partition_bytes: int,
        min_partitions: int,
        ignore_corrupt_files: bool = False,
    ):
        self._path = path
        self._schema = to_arrow_schema(schema)
        self._max_partition_bytes = max_partition_bytes
        self._min_partitions = min_partitions
        self._ignore_corrupt_files = ignore_corrupt_files
        self._predicates: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        self._predicates = [
            predicate for predicate in filters if _is_header_predicate(predicate)
        ]
        return [
            predicate for predicate in filters if not _is_header_predicate(predicate)
        ]

    def partitions(self) -> list[source.InputPartition]:
        """Bin-pack whole files into partitions, largest first; WARC has no sync markers to split on."""
        file_system, root = resolve_file_system(self._path)
        files = file_system.get_file_info([root])
        if not files[0].is_file:
            listing = file_system.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                f
                for f in listing
                if f.is_file and _is_warc_file(f.path.removeprefix(root))
            ]
        target_bytes = min(
            self._max_partition_bytes, sum(f.size for f in files) / self._min_partitions
        )
        groups, group_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if group_bytes and group_bytes + file.size > target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(file.path)
            group_bytes += file.size
        return [source.InputPartition(group) for group in groups]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for path in partition.value:
            for row in self._readable_rows(path):
                rows.append(row)
                batch_bytes += _BYTES_PER_ROW + len(row.get("payload", b""))
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self._schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _readable_rows(self, path: str) -> Iterator[dict[str, Any]]:
        """Yield a file's rows, optionally stopping at corrupt content instead of failing.

        File system errors always propagate so that Spark retries the task.
        """
        try:
            yield from self._rows(path)
        except (MalformedArchive, zlib.error) as error:
            if not self._ignore_corrupt_files:
                raise MalformedArchive(f"{path}: {error}") from error
            logging.getLogger(__name__).warning(
                "skipped the rest of %s: %s", path, error
            )

    def _rows(self, path: str) -> Iterator[dict[str, Any]]:
        needs_block = any(name in self._schema.names for name in _BLOCK_COLUMNS)
        with resolve_file_system(self._path)[0].open_input_file(path) as file:
            reader = RecordReader(io.BufferedReader(file, 1 << 18))
            for fields in reader:
                row = {
                    column: fields.get(field)
                    for column, field in _HEADER_FIELDS.items()
                }
                row["content_length"] = int(row["content_length"])
                row["date"] = _parse_timestamp(row["date"] or "")
                if not all(
                    _evaluate_predicate(predicate, row)
                    for predicate in self._predicates
                ):
                    continue
                row.update(file=path, headers=fields)
                if needs_block and (row["content_type"] or "").startswith(
                    "application/http"
                ):
                    row |= zip(_BLOCK_COLUMNS, split_http(reader.block()))
                elif needs_block:
                    row["payload"] = reader.block()
                yield row


def _is_warc_file(relative_path: str) -> bool:
    is_hidden = any(part.startswith(("_", ".")) for part in relative_path.split("/"))
    return relative_path.endswith((".warc", ".warc.gz")) and not is_hidden


def _is_header_predicate(predicate: source.Filter) -> bool:
    if isinstance(predicate, source.Not):
        return _is_header_predicate(predicate.child)
    if isinstance(predicate, source.In) and None in predicate.value:
        return False
    is_supported = isinstance(
        predicate, (source.IsNull, source.IsNotNull, *_COMPARISONS)
    )
    return is_supported and predicate.attribute[0] in _HEADER_FIELDS


def _evaluate_predicate(predicate: source.Filter, row: dict[str, Any]) -> bool | None:
    """Evaluate a predicate with SQL three-valued logic: comparing a missing field returns None."""
    if isinstance(predicate, source.Not):
        child_result = _evaluate_predicate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (source.IsNull, source.IsNotNull)):
        return (value is None) == isinstance(predicate, source.IsNull)
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )


def _parse_timestamp(text: str) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)

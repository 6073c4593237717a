"""Archive web pages as WARC files, deduplicating identical payloads."""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    make_valid_utf8,
    sha2,
)

from sessionbook.llm.warc_format import encode_record
from sessionbook.llm.warc_source import resolve_file_system, read_warc
from sessionbook.llm.words import iter_chunk_slices
from sessionbook.operators.joins import salted_join
from sessionbook.sources.files import Folder
from sessionbook.sources.scratch import Scratch

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_UNKNOWN_TARGET = "about:blank"


def write_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    max_file_bytes: int = 1 << 30,
) -> list[str]:
    """Append one record per (``page_id``, ``url``, ``html``) row to a folder; return the new paths.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest
    id is written as a ``response`` and the rest as ``revisit`` records that refer to it. Rows tied
    on that id are all responses, and null ids sort last. Null html becomes an empty payload, a null
    url becomes ``about:blank``, and other columns are ignored.

    Tasks write to hidden files, and only the output of successful task attempts is committed by
    renaming, so failed or retried tasks never produce duplicate records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    # Without a URI scheme, each executor would resolve the path against its local disk.
    uri = Folder(pages.sparkSession, folder).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunk_slices(batch["payload"])
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        records = (_encode_page_record(date, **row) for row in rows)
        for first_record in records:
            name = _write_file(uri, chain([first_record], records), max_file_bytes)
            yield pa.record_batch({"name": [name]})

    file_system, root = resolve_file_system(uri)
    file_system.create_dir(root)
    with Scratch(pages.sparkSession) as scratch:
        deduped_df = _deduplicate_payloads(pages, min_revisit_bytes, scratch)
        names = sorted(
            row.name
            for row in deduped_df.mapInArrow(write_partition, "name string").collect()
        )
    for name in names:
        file_system.move(f"{root}/_{name}", f"{root}/{name}")
    return [f"{folder}/{name}" for name in names]


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pages archived by ``write_pages``, one row per record.

    For a response, ``payload_bytes`` and ``payload_digest`` are computed from the payload. For a
    revisit, both come from the headers, and ``refers_to`` is the id of the page that stores its
    ``payload``.
    """
    columns = [
        "record_type",
        "target_uri",
        "payload_digest",
        "headers",
        "http_headers",
        "payload",
    ]
    is_response = "record_type = 'response'"
    return read_warc(
        spark, folder, columns, "record_type in ('response', 'revisit')"
    ).selectExpr(
        "bigint(headers['page-id']) as page_id",
        f"if({is_response}, length(payload), bigint(http_headers['content-length']))"
        " as payload_bytes",
        f"if({is_response}, sha2(payload, 256), split_part(payload_digest, ':', 2))"
        " as payload_digest",
        "record_type",
        "bigint(headers['refers-to-page-id']) as refers_to",
        f"nullif(target_uri, '{_UNKNOWN_TARGET}') as url",
        f"if({is_response}, payload, null) as payload",
    )


def _deduplicate_payloads(
    pages: DataFrame, min_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return all pages, replacing each duplicate's payload with the id of its ``original`` page.

    Duplicates are grouped by digest without their payloads, then joined back by page. This avoids
    skew: a payload shared by a third of the pages would otherwise be shuffled to a single task.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_df = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    eligible_df = hashed_df.filter(length("payload") >= min_bytes)
    digests_df = scratch.store(eligible_df.select("page_id", "digest"))
    originals_df = (
        digests_df.groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    revisits_df = (
        salted_join(digests_df, originals_df, ["digest"])
        .filter("page_id is distinct from original")
        .selectExpr("page_id as copy_id", "digest as copy_digest", "original")
        .distinct()
    )
    join_condition = expr("page_id <=> copy_id and digest = copy_digest")
    return hashed_df.join(revisits_df, join_condition, "left").selectExpr(
        "page_id",
        "url",
        "digest",
        "original",
        "length(payload) as size",
        "if(original is null, payload, binary('')) as payload",
    )


def _write_file(folder: str, records: Iterator[bytes], max_bytes: int) -> str:
    """Write records to a new hidden file until it reaches ``max_bytes``; return its final name."""
    file_system, root = resolve_file_system(folder)
    name = f"pages-{uuid4().hex}.warc.gz"
    bytes_written = 0
    with file_system.open_output_stream(
        f"{root}/_{name}", compression=None, buffer_size=1 << 20
    ) as file:
        for record in records:
            bytes_written += file.write(record)
            if bytes_written >= max_bytes:
                break
    return name


def _encode_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    digest: str,
    original: int | None,
    size: int,
    payload: bytes,
) -> bytes:
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _make_record_id(date, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _UNKNOWN_TARGET if url is None else url,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page_id,
    }
    if original is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(date, original, digest)
        fields["Refers-To-Page-ID"] = original
    return encode_record(fields, _HTTP_HEADER.format(size).encode() + payload)


def _make_record_id(date: str, page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"

"""Test WARC round trips, predicate pushdown and payload skipping. Corrupt records are synthetic."""

import gzip
import io
from collections import Counter
from datetime import UTC, datetime
from email import message_from_bytes
from random import Random

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from sessionbook.llm.warc import read_pages, write_pages
from sessionbook.llm.warc_format import MalformedArchive, RecordReader, encode_record
from sessionbook.llm.warc_source import WarcReader, read_warc

RANDOM_BYTES = Random(0).randbytes(200_000)
NESTED_RECORD = encode_record({"WARC-Type": "nested"}, b"x", compress=False)
BLOCKS = [b"", b"\r\n\r\n", RANDOM_BYTES, NESTED_RECORD, b"a" * 10**6]


def archive(kind):
    uncompressed = [
        encode_record({"No": n}, block, compress=False)
        for n, block in enumerate(BLOCKS)
    ]
    return {
        "plain": b"".join(uncompressed),
        "sized members": b"".join(
            encode_record({"No": n}, b) for n, b in enumerate(BLOCKS)
        ),
        "members": b"".join(map(gzip.compress, uncompressed)),
        "one member": gzip.compress(b"".join(uncompressed)),
    }[kind]


@pytest.mark.parametrize("kind", ["plain", "sized members", "members", "one member"])
def test_reads_any_subset_of_blocks_and_rejects_truncated_file(kind):
    for mask in range(2 ** len(BLOCKS)):
        reader = RecordReader(io.BytesIO(archive(kind)))
        actual = [
            reader.block() if mask >> int(fields["no"]) & 1 else None
            for fields in reader
        ]
        assert actual == [
            block if mask >> n & 1 else None for n, block in enumerate(BLOCKS)
        ]
    with pytest.raises(MalformedArchive):
        list(RecordReader(io.BytesIO(archive(kind)[:-100])))


def test_written_members_are_standard_gzip():
    assert gzip.decompress(archive("sized members")) == archive("plain")


def test_skipped_payloads_are_not_decompressed(spark, tmp_path):
    corrupt_record = bytearray(encode_record({"WARC-Type": "resource"}, RANDOM_BYTES))
    corrupt_record[100_000:100_100] = bytes(100)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + encode_record({"WARC-Type": "metadata"}, b"ok")
    )
    folder = str(tmp_path)
    assert (
        read_warc(spark, folder, where="record_type = 'metadata'").first().payload
        == b"ok"
    )
    assert read_warc(spark, folder, ["record_type"]).count() == 2
    with pytest.raises(Exception, match="incorrect data check"):
        read_warc(spark, folder).collect()


@pytest.mark.usefixtures("hostile_settings")
def test_date_range_filter_is_evaluated_on_headers_only(spark, tmp_path):
    corrupt_record = bytearray(
        encode_record({"WARC-Date": "2024-02-29T11:59:59Z"}, RANDOM_BYTES)
    )
    corrupt_record[100_000:100_100] = bytes(100)
    dates = [
        "2024-02-29T12:00:00Z",
        "2024-02-29T12:30:00.5Z",
        "2024-02-29T13:00:00Z",
        "soon",
        None,
    ]
    records = (
        encode_record({"WARC-Date": date}, b"%d" % n) for n, date in enumerate(dates)
    )
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + b"".join(records))
    date_filter = "date >= timestamp '2024-02-29 12:00:00Z' and date < timestamp '2024-02-29 13:00:00Z'"
    filtered_df = read_warc(spark, str(tmp_path), where=date_filter)
    assert [row.payload for row in filtered_df.collect()] == [b"0", b"1"]


def test_corrupt_file_is_named_in_error_or_partially_read_when_ignored(spark, tmp_path):
    (tmp_path / "whole.warc.gz").write_bytes(encode_record({}, b"one"))
    truncated = encode_record({}, b"two") + encode_record({}, RANDOM_BYTES)[:-100]
    (tmp_path / "cut.warc.gz").write_bytes(truncated)
    with pytest.raises(Exception, match="cut.warc.gz: the file ends within"):
        read_warc(spark, str(tmp_path)).collect()
    (tmp_path / "other.warc").write_bytes(b"not an archive")
    readable_df = read_warc(spark, str(tmp_path), ignore_corrupt_files=True)
    assert sorted(row.payload for row in readable_df.collect()) == [b"one", b"two"]


def test_predicate_pushdown_matches_spark_filter_on_reused_dataframe(spark, tmp_path):
    targets = ["http://a.example/x", "https://b.example/é", None]
    records = (
        encode_record({"WARC-Type": record_type, "WARC-Target-URI": target}, b"x" * n)
        for n, target in enumerate(targets)
        for record_type in ("response", "request")
    )
    (tmp_path / "a.warc.gz").write_bytes(b"".join(records))
    path = str(tmp_path / "a.warc.gz")
    columns = ["record_type", "target_uri", "content_length"]
    unfiltered_df = read_warc(spark, path, columns)
    for condition, expected_count in {
        "record_type in ('response', 'revisit') and content_length >= 1": 2,
        "not startswith(target_uri, 'https') and record_type != 'request'": 1,
        "target_uri is null or content_length = 0": 4,
        "target_uri is null": 2,
        "true": 6,
    }.items():
        actual = set(read_warc(spark, path, columns, condition).collect())
        assert len(actual) == expected_count and actual == set(
            unfiltered_df.filter(condition).collect()
        )


def test_packs_files_into_partitions_and_ignores_hidden_files(tmp_path):
    sizes = {
        "a.warc": 90,
        "b.warc.gz": 40,
        "c.warc": 40,
        "_d.warc": 1,
        "e.txt": 1,
        "f.warc": 300,
    }
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = WarcReader(str(tmp_path), StructType(), 100, 1).partitions()
    names = [
        [path.rpartition("/")[2] for path in partition.value]
        for partition in partitions
    ]
    assert names == [["f.warc"], ["a.warc"], ["b.warc.gz", "c.warc"]]


@pytest.mark.usefixtures("hostile_settings")
def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path):
    duplicate_html = "é" * 50
    short_html = "x" * 99
    long_html = "<p>\r\n\r\nWARC/1.1\r\n" * 100_000
    rows = [(n, f"http://example.com/{n}", duplicate_html, 3) for n in range(4, 60)]
    rows += [
        (3, None, duplicate_html, None),
        (3, None, duplicate_html, None),
        (None, "u", duplicate_html, 3),
        rows[0],
    ]
    rows += [
        (n, "u", html, None)
        for n, html in enumerate([short_html, short_html, None, "", long_html], 70)
    ]
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string, original long"
    )
    folder = str(tmp_path / "odd name")
    captured_at = datetime(2024, 2, 29, 12, tzinfo=UTC)

    files = write_pages(
        pages.withColumn("digest", lit(1)), folder, captured_at, max_file_bytes=900
    )

    assert len(files) > 8
    columns = ("page_id", "url", "payload", "payload_bytes", "refers_to")
    assert Counter(read_pages(spark, folder).select(*columns).collect()) == Counter(
        (page_id, url, None if original_id else payload, len(payload), original_id)
        for page_id, url, html, original_id in rows
        for payload in [(html or "").encode()]
    )
    headers = (
        read_warc(spark, folder, ["record_id", "refers_to", "date"])
        .toArrow()
        .to_pydict()
    )
    assert set(headers["refers_to"]) - {None} < set(headers["record_id"])
    assert set(headers["date"]) == {captured_at}


def test_crlf_in_field_value_cannot_inject_header():
    record = encode_record({"WARC-Target-URI": "u\r\nWARC-Type: forged"}, b"")
    assert "warc-type" not in next(iter(RecordReader(io.BytesIO(record))))


def test_written_archive_is_parseable_with_standard_library(spark, tmp_path):
    htmls = [
        None,
        "",
        "short",
        "short",
        "é" * 50,
        "é" * 50,
        "\r\n\r\nWARC/1.1\r\n" * 20,
    ]
    rows = [(n, f"http://example.com/{n}", html) for n, html in enumerate(htmls)]
    write_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string"),
        str(tmp_path),
    )

    actual = {}
    remaining = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    while remaining:
        header, remaining = remaining.removeprefix(b"WARC/1.1\r\n").split(
            b"\r\n\r\n", 1
        )
        fields = message_from_bytes(header)
        size = int(fields["Content-Length"])
        payload = remaining[:size].split(b"\r\n\r\n", 1)[1]
        remaining = remaining[size + 4 :]
        actual[fields["WARC-Target-URI"]] = (fields["WARC-Type"], payload.decode())
    expected = {url: ("response", html or "") for _, url, html in rows}
    assert actual == expected | {"http://example.com/5": ("revisit", "")}

"""Read and write the records of uncompressed or gzipped WARC files (ISO 28500)."""

import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header whose only extra field is "sl": the member's compressed and uncompressed sizes.
_SIZED_HEADER = "<4s6x6sII"
_SIZED_HEADER_BYTES = struct.calcsize(_SIZED_HEADER)
_SIZED_START = _GZIP_MAGIC + b"\x08\x04"
_SIZE_FIELD = b"\x0c\x00sl\x08\x00"
_GZIP_WINDOW = 31

_BLANK_LINE = b"\r\n\r\n"
_HEADER_STEP, _READ_STEP = 1 << 10, 1 << 16
_MAX_HEADER_BYTES = 1 << 24
_FIELD_ESCAPES = {code: f"%{code:02X}" for code in range(0x20)}


class MalformedArchive(ValueError):
    """Raised when a file is not a valid WARC file or is truncated mid-record."""


def encode_record(
    fields: Mapping[str, object], block: bytes, compress: bool = True
) -> bytes:
    """Serialize a record, omitting None fields and percent-encoding header control characters."""
    all_fields = {**fields, "Content-Length": len(block)}
    lines = (
        f"{name}: {value}" for name, value in all_fields.items() if value is not None
    )
    header = "\r\n".join(
        ["WARC/1.1", *(line.translate(_FIELD_ESCAPES) for line in lines)]
    )
    record = b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    if not compress:
        return record
    body = zlib.compress(record, level=3, wbits=-15)
    uncompressed_size = len(record) & 0xFFFFFFFF
    trailer = struct.pack("<II", zlib.crc32(record), uncompressed_size)
    member_size = _SIZED_HEADER_BYTES + len(body) + len(trailer)
    return (
        struct.pack(
            _SIZED_HEADER, _SIZED_START, _SIZE_FIELD, member_size, uncompressed_size
        )
        + body
        + trailer
    )


def parse_fields(header: bytes) -> tuple[str, dict[str, str]]:
    """Parse a WARC or HTTP header into its start line and its fields, keyed by lowercase name."""
    text = header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    start_line, *lines = text.split("\r\n")
    fields = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if colon:
            name, value = name.lower(), value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return start_line, fields


def split_http(block: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """Split an HTTP message into its status code (None for a request), header fields and body."""
    header, _, body = block.partition(_BLANK_LINE)
    start_line, fields = parse_fields(header)
    code = start_line.partition(" ")[2][:3]
    return (
        (int(code) if start_line.startswith("HTTP/") and code.isdecimal() else None),
        fields,
        body,
    )


class RecordReader:
    """Iterate over the header fields of each record in a file, decoding blocks only on demand.

    Unread blocks are skipped with a seek in uncompressed files and in gzip members that declare
    their size. Other gzip data must be decompressed to find its end, and is discarded in chunks.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        self._size = file.seek(0, 2)
        file.seek(0)
        self._compressed = file.read(2) == _GZIP_MAGIC
        file.seek(0)
        self._plain = b""
        self._unread_block = 0
        self._inflater = None
        # End offset and remaining uncompressed bytes of the current gzip member, if declared.
        self._member_end, self._member_left = None, 0

    def __iter__(self) -> Iterator[dict[str, str]]:
        while header := self._next_header():
            version, fields = parse_fields(header)
            if (
                not version.startswith("WARC/")
                or not fields.get("content-length", "").isdecimal()
            ):
                raise MalformedArchive(
                    f"not the header of a WARC record: {header[:80]!r}"
                )
            self._unread_block = int(fields["content-length"])
            yield fields
            self._skip_block()

    def block(self) -> bytes:
        """Return the content block of the current record."""
        return b"".join(self._block_parts())

    def _block_parts(self) -> Iterator[bytes]:
        while self._unread_block:
            self._plain = self._plain or self._decode(_READ_STEP)
            if not self._plain:
                raise MalformedArchive("the file ends within a record")
            chunk, self._plain = (
                self._plain[: self._unread_block],
                self._plain[self._unread_block :],
            )
            self._unread_block -= len(chunk)
            yield chunk

    def _skip_block(self) -> None:
        undecoded_bytes = self._unread_block - len(self._plain)
        ends_member = self._member_end and self._member_left <= undecoded_bytes + len(
            _BLANK_LINE
        )
        if undecoded_bytes > 0 and (ends_member or not self._compressed):
            end = (
                self._member_end
                if self._compressed
                else self._file.tell() + undecoded_bytes
            )
            if end > self._size:
                raise MalformedArchive("the file ends within a record")
            self._file.seek(end)
            self._plain, self._unread_block, self._inflater = b"", 0, None
        for _ in self._block_parts():
            pass

    def _next_header(self) -> bytes:
        while True:
            self._plain = self._plain.lstrip(b"\r\n")
            header, separator, rest = self._plain.partition(_BLANK_LINE)
            if separator:
                self._plain = rest
                return header
            chunk = self._decode(max(len(self._plain), _HEADER_STEP))
            if self._plain and (not chunk or len(self._plain) > _MAX_HEADER_BYTES):
                raise MalformedArchive(f"a header does not end: {self._plain[:80]!r}")
            if not chunk:
                return b""
            self._plain += chunk

    def _decode(self, limit: int) -> bytes:
        """Read up to ``limit`` uncompressed bytes. The result is empty only at end of file."""
        if not self._compressed:
            return self._file.read(limit)
        decompressed = b""
        while not decompressed and (self._inflater or self._start_member()):
            compressed = self._inflater.unconsumed_tail or self._file.read(
                min(limit, 1 << 13)
            )
            decompressed = self._inflater.decompress(compressed, limit)
            self._member_left -= len(decompressed)
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), 1)
                self._inflater = None
            elif not compressed and not decompressed:
                raise MalformedArchive("the file ends within a gzip member")
        return decompressed

    def _start_member(self) -> bool:
        start = self._file.tell()
        header = self._file.read(_SIZED_HEADER_BYTES)
        if not header:
            return False
        self._file.seek(start)
        *signature, member_size, uncompressed_size = struct.unpack(
            _SIZED_HEADER, header.ljust(_SIZED_HEADER_BYTES)
        )
        has_sizes = signature == [_SIZED_START, _SIZE_FIELD] and self._ends_at(
            start + member_size, uncompressed_size
        )
        self._member_end, self._member_left = (
            (start + member_size, uncompressed_size) if has_sizes else (None, 0)
        )
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)
        return True

    def _ends_at(self, end: int, uncompressed_size: int) -> bool:
        """Check declared sizes against the gzip trailer, since writers disagree on their order."""
        if not 4 <= end <= self._size:
            return False
        saved_offset = self._file.tell()
        self._file.seek(end - 4)
        size_in_trailer = int.from_bytes(self._file.read(4), "little")
        self._file.seek(saved_offset)
        return size_in_trailer == uncompressed_size

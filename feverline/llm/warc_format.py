"""Serialize WARC 1.1 records (ISO 28500) as one gzip member each, and read them starting from any byte offset."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 20
_FEED_BYTES = 1 << 13
# Maximum number of bytes that deflate stores uncompressed before it must write another block header.
_STORED_BLOCK_BYTES = 65535


class WarcRecord(NamedTuple):
    """A parsed record and its byte range in the file. Header names are lowercase."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def format_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as one gzip member, omitting None headers and escaping control characters in the rest."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    if not all(map(str.isprintable, lines)):
        lines = [
            re.sub(r"[\x00-\x1f]", lambda match: f"%{ord(match[0]):02X}", line)
            for line in lines
        ]
    raw_headers = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        b"".join([raw_headers, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its parsed headers and body."""
    raw_headers, _, body = message.partition(_BLANK_LINE)
    unfolded = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


class WarcReader:
    """Reads records by byte range from an open WARC file."""

    def __init__(self, file: pa.NativeFile, name: str) -> None:
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer_offset, self._buffer = 0, b""

    def records(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield the records that start within a byte range, even if they extend past its end.

        Raises ValueError on corrupt data. The next range's reader would skip corrupt records as false positives, so
        this reader validates the record chain into that range for the full lookahead distance.
        """
        offset = (
            next(filter(self._starts_chain, self._candidates(start, end)), None)
            if start
            else 0
        )
        if offset is not None:
            while offset < min(end, self._size):
                record = self._record_at(offset)
                if record is None:
                    break
                yield record
                offset = record.end
            if not self._starts_chain(offset):
                raise ValueError(
                    f"{self._name} is damaged at or shortly after byte {offset}"
                )

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for offset in range(start, end, _FEED_BYTES):
            window = self._read(
                offset, min(_FEED_BYTES, end - offset) + len(_GZIP_MAGIC) - 1
            )
            yield from (
                offset + match.start()
                for match in re.finditer(re.escape(_GZIP_MAGIC), window)
            )

    def _starts_chain(self, offset: int) -> bool:
        """Return whether consecutive valid records from ``offset`` reach EOF or span more than one stored block.

        One valid record is not enough, because an archive nested in a payload may have been stored uncompressed.
        """
        limit = min(self._size, offset + _STORED_BLOCK_BYTES + 1)
        while offset < limit:
            record = self._record_at(offset)
            if record is None:
                return False
            offset = record.end
        return True

    def _record_at(self, offset: int) -> WarcRecord | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        position = offset
        while not decompressor.eof:
            chunk = self._read(position, _FEED_BYTES)
            position += len(chunk)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not _VERSION_PREFIX.startswith(
                content[: len(_VERSION_PREFIX)]
            ):
                return None
        headers, body = split_message(bytes(content))
        length = headers.get("content-length", "")
        if (
            "warc-type" not in headers
            or not length.isdecimal()
            or body[int(length) :] != _BLANK_LINE
        ):
            return None
        return WarcRecord(
            offset,
            position - len(decompressor.unused_data),
            headers,
            body[: int(length)],
        )

    def _read(self, offset: int, count: int) -> bytes:
        count = max(0, min(count, self._size - offset))
        if (
            count
            and not self._buffer_offset
            <= offset
            <= self._buffer_offset + len(self._buffer) - count
        ):
            self._buffer_offset, self._buffer = offset, self._file.read_at(
                _READ_BYTES, offset
            )
        return self._buffer[
            offset - self._buffer_offset : offset - self._buffer_offset + count
        ]

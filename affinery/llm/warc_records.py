"""Encode WARC 1.1 records, one per gzip member, and read them from a byte range."""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FORMAT = 16 + zlib.MAX_WBITS
VERSION_PREFIX = b"WARC/"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

READ_BYTES = 4 * 2**20
INFLATE_BYTES = 2**14

# Upper bound on a stored (uncompressed) deflate block. An archive nested in a payload appears
# verbatim for at most this many bytes, so a longer chain of records belongs to the outer file.
STORED_BLOCK_BYTES = 2**16


@dataclass(frozen=True)
class WarcRecord:
    """The record at bytes `[start, end)`: its headers, keyed by lower-case name, and its block."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


def encode_record(page: dict, date: str, level: int) -> bytes:
    """Encode a page as a gzip member: a revisit record if `refers_to` is set, else a response."""
    is_revisit = page["refers_to"] is not None
    digest = page["payload_digest"]
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['payload_bytes']}\r\n\r\n"
    ).encode() + (b"" if is_revisit else page["payload"])
    url = re.sub(
        r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), page["url"] or NO_URL
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(page["refers_to"], digest) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header_bytes + BLANK_LINE + block + BLANK_LINE, level, GZIP_FORMAT
    )


def split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields and body, skipping the start line."""
    header_bytes, _, body = message.partition(BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )
    fields = (line.partition(":") for line in lines[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, body


class WarcReader:
    """Random-access reader for an open `.warc.gz` file."""

    def __init__(self, file: pa.NativeFile, name: str) -> None:
        self.file = file
        self.name = name
        self.size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, stop: int) -> Iterator[WarcRecord]:
        """Yield the records that start in `[start, stop)`, even if the last one ends past `stop`.

        Raises `ValueError` on corrupt data. The check extends slightly past `stop`, because the next
        split's reader would mistake the records just before the corruption for payload and skip them.
        """
        offset = self._first_record(start, stop) if start else 0
        if offset is None:
            return
        while offset < min(stop, self.size) and (record := self._record_at(offset)):
            yield record
            offset = record.end
        if (corrupt_offset := self._break_after(offset)) is not None:
            raise ValueError(
                f"{self.name} has no valid WARC record at byte {corrupt_offset}"
            )

    def _first_record(self, start: int, stop: int) -> int | None:
        for chunk_start in range(start, stop, STORED_BLOCK_BYTES):
            length = min(STORED_BLOCK_BYTES, stop - chunk_start) + len(GZIP_MAGIC) - 1
            for match in re.finditer(GZIP_MAGIC, self._read(chunk_start, length)):
                if self._break_after(chunk_start + match.start()) is None:
                    return chunk_start + match.start()
        return None

    def _break_after(self, offset: int) -> int | None:
        """Return the first invalid record's offset within STORED_BLOCK_BYTES of `offset`, or None."""
        scan_end = min(offset + STORED_BLOCK_BYTES, self.size)
        while offset < scan_end:
            record = self._record_at(offset)
            if record is None:
                return offset
            offset = record.end
        return None

    def _record_at(self, start: int) -> WarcRecord | None:
        """Decode the gzip member at `start` if its checksum is valid and it has exactly one record."""
        decompressor = zlib.decompressobj(GZIP_FORMAT)
        content = bytearray()
        offset = start
        while not decompressor.eof:
            compressed = self._read(offset, INFLATE_BYTES)
            offset += len(compressed)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not VERSION_PREFIX.startswith(
                content[: len(VERSION_PREFIX)]
            ):
                return None
        headers, body = split_headers(bytes(content))
        length = headers.get("content-length", "")
        is_complete = length.isdecimal() and body[int(length) :] == BLANK_LINE
        if not is_complete or "warc-type" not in headers:
            return None
        return WarcRecord(
            start, offset - len(decompressor.unused_data), headers, body[: int(length)]
        )

    def _read(self, offset: int, length: int) -> bytes:
        stop = min(offset + length, self.size)
        if offset < self._buffer_start or stop > self._buffer_start + len(self._buffer):
            self._buffer = self.file.read_at(
                min(READ_BYTES, self.size - offset), offset
            )
            self._buffer_start = offset
        return self._buffer[offset - self._buffer_start : stop - self._buffer_start]


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"

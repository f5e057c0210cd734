"""Encode and decode WARC 1.1 records, with one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

from pyarrow import NativeFile
from pyarrow.fs import FileSystem

GZIP_MAGIC = b"\x1f\x8b\x08"

_VERSION_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 6
_FIRST_READ_BYTES = 4096


class Record(NamedTuple):
    """A WARC record's headers, keyed by lowercase name, and its content block."""

    headers: dict[str, str]
    block: bytes

    def payload(self) -> tuple[bytes | None, int | None, str | None]:
        """Return the payload, its length and its digest.

        For a revisit record, the payload is None and the length and digest are those of the
        original, if present in the headers.
        """
        http_headers, body = {}, self.block
        if self.headers.get("content-type", "").startswith("application/http"):
            http_headers, body = _split_message(self.block)
        if self.headers.get("warc-type") != "revisit":
            return body, len(body), payload_digest(body)
        digest = self.headers.get("warc-payload-digest")
        return (
            None,
            _content_length(http_headers),
            digest and digest.rpartition(":")[2].upper(),
        )


def payload_digest(payload: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize the header section of a WARC or HTTP message, omitting None values."""
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def encode_member(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one record as a gzip member. The output is deterministic."""
    header_bytes = encode_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
    return gzip.compress(
        header_bytes + block + _BLANK_LINE, _COMPRESSION_LEVEL, mtime=0
    )


def open_location(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    normalized_uri = re.sub(
        r"^s3[an]:", "s3:", f"file:{uri}" if uri.startswith("/") else uri
    )
    return FileSystem.from_uri(quote(normalized_uri, safe=":/@"))


class ArchiveFile:
    """Random-access reader for an open file's gzip members, with a buffer of ``buffer_bytes``."""

    def __init__(self, file: NativeFile, buffer_bytes: int = 2**20) -> None:
        self.size = file.size()
        self._file = file
        self._buffer_bytes = buffer_bytes
        self._buffer, self._buffered_from = b"", 0

    def next_magic(self, start: int, stop: int) -> int | None:
        """Return the offset of the first gzip magic bytes in ``[start, stop)``, or None."""
        while start < stop:
            chunk_size = min(stop - start, 4 * _FIRST_READ_BYTES)
            match_idx = self._read(start, chunk_size + len(GZIP_MAGIC) - 1).find(
                GZIP_MAGIC
            )
            if match_idx >= 0:
                return start + match_idx
            start += chunk_size
        return None

    def member(self, offset: int) -> tuple[Record, int] | None:
        """Return the record at ``offset`` and its end offset, or None if missing or corrupt."""
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        content, end = bytearray(), offset
        while not decompressor.eof:
            compressed = self._read(
                end, min(_FIRST_READ_BYTES + end - offset, self._buffer_bytes)
            )
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not _VERSION_START.startswith(
                content[: len(_VERSION_START)]
            ):
                return None
            end += len(compressed) - len(decompressor.unused_data)
        headers, body = _split_message(bytes(content))
        length = _content_length(headers)
        if length is None or len(body) < length or body[length:].strip(b"\r\n"):
            return None
        return Record(headers, body[:length]), end

    def _read(self, offset: int, n_bytes: int) -> bytes:
        buffer_offset = offset - self._buffered_from
        if buffer_offset < 0 or buffer_offset + min(n_bytes, self.size - offset) > len(
            self._buffer
        ):
            self._buffer = self._file.read_at(max(n_bytes, self._buffer_bytes), offset)
            self._buffered_from, buffer_offset = offset, 0
        return self._buffer[buffer_offset : buffer_offset + n_bytes]


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(_BLANK_LINE)
    unfolded = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, body


def _content_length(headers: Mapping[str, str]) -> int | None:
    raw_length = headers.get("content-length", "")
    return int(raw_length) if re.fullmatch("[0-9]{1,18}", raw_length) else None

"""Encode WARC records (ISO 28500) as gzip members and read them sequentially from a file."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

CHUNK_BYTES = 16 << 10
MAX_HEADER_BYTES = 16 << 20
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A WARC record and the byte range of its gzip member. Header names are lowercased; `error` is set if it is invalid."""

    offset: int
    length: int
    headers: dict[str, str]
    payload: bytes | None
    error: str | None


class _CorruptRecordError(Exception):
    pass


def labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_gzip_member(headers: dict[str, str], block: bytes) -> bytes:
    """Encode a record as a gzip member, adding its content length and block digest. The output is deterministic."""
    fields = headers | {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return gzip.compress(
        b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        compresslevel=3,
        mtime=0,
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield every record in a file, holding only one in memory at a time.

    A member that is truncated, malformed or fails to decompress yields a record with an `error` and no payload, and
    reading resumes at the next member. A record that fails digest validation has an `error` but keeps its payload.
    """
    offset = 0
    while _has_more_bytes(stream, offset):
        reader = _GzipMemberReader(stream, offset)
        headers = {}
        try:
            headers = _parse_headers(reader.read_head())
            block = reader.read(_parse_content_length(headers))
            if (
                reader.read(len(_BLANK_LINE)) != _BLANK_LINE
                or not reader.is_exhausted()
            ):
                raise _CorruptRecordError(
                    "the record does not end where Content-Length says"
                )
        except _CorruptRecordError as exc:
            end = _find_next_member(stream, offset + 1)
            yield Record(offset, end - offset, headers, None, str(exc))
        else:
            end, payload = reader.end(), _extract_payload(headers, block)
            yield Record(
                offset,
                end - offset,
                headers,
                payload,
                _digest_error(headers, block, payload),
            )
        offset = end


class _GzipMemberReader:
    """Reader that lazily decompresses a single gzip member."""

    def __init__(self, stream: BinaryIO, offset: int):
        stream.seek(offset)
        self._stream = stream
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        self._inflated = bytearray()

    def read_head(self) -> bytes:
        """Return the header bytes before the first blank line, and consume that line."""
        search_start = 0
        while (end := self._inflated.find(_BLANK_LINE, search_start)) < 0:
            search_start = max(len(self._inflated) - len(_BLANK_LINE), 0)
            if search_start > MAX_HEADER_BYTES or not self._inflate():
                raise _CorruptRecordError("the header has no end")
        return self.read(end + len(_BLANK_LINE))[:end]

    def read(self, size: int) -> bytes:
        while len(self._inflated) < size:
            if not self._inflate():
                raise _CorruptRecordError(
                    "the record is shorter than Content-Length says"
                )
        content = bytes(memoryview(self._inflated)[:size])
        del self._inflated[:size]
        return content

    def is_exhausted(self) -> bool:
        while not self._inflated and self._inflate():
            pass
        return not self._inflated

    def end(self) -> int:
        return self._stream.tell() - len(self._inflater.unused_data)

    def _inflate(self) -> bool:
        """Decompress a bounded chunk. Return False once the member has ended and zlib has verified its CRC."""
        if self._inflater.eof:
            return False
        compressed = self._inflater.unconsumed_tail or self._stream.read(CHUNK_BYTES)
        if not compressed:
            raise _CorruptRecordError("the file ends within a gzip member")
        try:
            self._inflated += self._inflater.decompress(compressed, 16 * CHUNK_BYTES)
        except zlib.error as exc:
            raise _CorruptRecordError(f"the gzip member is corrupt: {exc}") from exc
        return True


def _has_more_bytes(stream: BinaryIO, offset: int) -> bool:
    stream.seek(offset)
    return bool(stream.read(1))


def _find_next_member(stream: BinaryIO, offset: int) -> int:
    """Return the offset of the next gzip member that starts with a WARC version line, or of EOF if there is none."""
    while True:
        stream.seek(offset)
        chunk = stream.read(CHUNK_BYTES)
        magic_pos = chunk.find(_GZIP_MAGIC)
        if magic_pos >= 0 and _is_record_start(stream, offset + magic_pos):
            return offset + magic_pos
        if magic_pos < 0 and len(chunk) < len(_GZIP_MAGIC):
            return offset + len(chunk)
        offset += magic_pos + 1 if magic_pos >= 0 else len(chunk) - len(_GZIP_MAGIC) + 1


def _is_record_start(stream: BinaryIO, offset: int) -> bool:
    try:
        return _GzipMemberReader(stream, offset).read(5) == b"WARC/"
    except _CorruptRecordError:
        return False


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    if not version.startswith("WARC/"):
        raise _CorruptRecordError("the member is no WARC record")
    return {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_content_length(headers: dict[str, str]) -> int:
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit() and len(length) < 19):
        raise _CorruptRecordError("Content-Length is missing or no number")
    return int(length)


def _extract_payload(headers: dict[str, str], block: bytes) -> bytes:
    """Return the raw body if the block is an HTTP message, otherwise the whole block."""
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    return block.partition(_BLANK_LINE)[2] if is_http else block


def _digest_error(headers: dict[str, str], block: bytes, payload: bytes) -> str | None:
    checks = {"warc-block-digest": block}
    # Skip the payload digest for revisit and truncated records, since they do not contain the content it covers.
    if headers.get("warc-type") != "revisit" and "warc-truncated" not in headers:
        checks["warc-payload-digest"] = payload
    for name, content in checks.items():
        if name in headers:
            algorithm, _, expected = (
                headers[name].lower().replace("-", "").partition(":")
            )
            if algorithm not in _DIGEST_ALGORITHMS:
                return f"{name} uses an unknown algorithm"
            digest = hashlib.new(algorithm, content).digest()
            if expected.rstrip("=") not in (
                digest.hex(),
                base64.b32encode(digest).decode().lower().rstrip("="),
            ):
                return f"{name} does not match"
    return None

"""Encode and decode WARC/1.1 records one at a time, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

GZIP_WBITS = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

READ_BYTES = 1 << 15
MAX_HEADER_BYTES = 1 << 24
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecord(ValueError):
    """Raised when a record is truncated, has invalid framing or fails digest verification."""


@dataclass(frozen=True)
class WarcRecord:
    """The record or read error at byte ``offset`` in an archive. Header names are lowercase."""

    offset: int
    headers: Mapping[str, str] = field(default_factory=dict)
    http_headers: Mapping[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used by WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode(headers: Mapping[str, str], block: bytes) -> bytes:
    """Encode a record as one gzip member, adding the content length and block digest headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        header_text.encode() + BLANK_LINE + block + BLANK_LINE, wbits=GZIP_WBITS
    )


def decode(archive: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of a seekable archive in order, holding only one in memory at a time.

    A corrupt record or a run of unparseable bytes yields one :class:`WarcRecord` with ``error``
    set, and reading resumes at the next gzip member.
    """
    lookahead, resyncing = b"", False
    while lookahead := lookahead or archive.read(READ_BYTES):
        offset = archive.tell() - len(lookahead)
        member = _GzipMemberReader(archive, lookahead)
        try:
            headers, block = _read_framed_record(io.BufferedReader(member))
        except (CorruptRecord, zlib.error) as exc:
            if not resyncing:
                yield WarcRecord(offset, error=str(exc))
            lookahead, resyncing = _seek_next_member(archive, offset + 1), True
        else:
            yield _build_verified_record(offset, headers, block)
            lookahead, resyncing = member.beyond, False


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, archive: BinaryIO, lookahead: bytes):
        self._archive, self._ahead = archive, lookahead
        self._inflater = zlib.decompressobj(GZIP_WBITS)

    @property
    def beyond(self) -> bytes:
        """The bytes read from the archive past the end of this member."""
        return self._inflater.unused_data

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._ahead or self._archive.read(READ_BYTES)
            content = self._inflater.decompress(compressed, len(buffer))
            self._ahead = self._inflater.unconsumed_tail
            if content:
                buffer[: len(content)] = content
                return len(content)
            if not compressed:
                raise CorruptRecord("the archive ends inside a record")
        return 0


def _read_framed_record(member: BinaryIO) -> tuple[dict[str, str], bytes]:
    """Read the headers, exactly ``Content-Length`` bytes of content, and the record terminator."""
    if not member.readline(16).startswith(b"WARC/"):
        raise CorruptRecord("no WARC version line")
    headers = _read_headers(member)
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit() and len(length) < 20):
        raise CorruptRecord("no valid Content-Length")
    # Read in chunks rather than preallocating, so an invalid length cannot exhaust memory.
    block = io.BytesIO()
    while chunk := member.read(min(int(length) - block.tell(), READ_BYTES)):
        block.write(chunk)
    if member.read(len(BLANK_LINE) + 1) != BLANK_LINE:
        raise CorruptRecord("the gzip member does not end where Content-Length says")
    return headers, block.getvalue()


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to a blank line, unfolding folded lines and comma-joining repeated ones."""
    headers: dict[str, str] = {}
    name, remaining_bytes = None, MAX_HEADER_BYTES
    while line := stream.readline(remaining_bytes).rstrip(b"\r\n"):
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if name is not None and text[0] in " \t":
            headers[name] += " " + text.strip(" \t")
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _build_verified_record(
    offset: int, headers: Mapping[str, str], block: bytes
) -> WarcRecord:
    stream, http_headers = io.BytesIO(block), {}
    if headers.get("content-type", "").startswith("application/http"):
        stream.readline()
        http_headers = _read_headers(stream)
    payload = stream.read()
    digest_inputs = {"warc-block-digest": block}
    # The payload digest of a revisit or truncated record covers content not stored in the record.
    if headers.get("warc-type") != "revisit" and "warc-truncated" not in headers:
        digest_inputs["warc-payload-digest"] = payload
    mismatches = [
        name
        for name, data in digest_inputs.items()
        if not _digest_matches(headers.get(name), data)
    ]
    error = f"wrong {' and '.join(mismatches)}" if mismatches else None
    return WarcRecord(offset, headers, http_headers, payload, error)


def _digest_matches(expected: str | None, content: bytes) -> bool:
    """Check a base32 or hex digest against ``content``. Digests are optional, so None passes."""
    if expected is None:
        return True
    label, _, value = expected.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in DIGEST_ALGORITHMS:
        return False
    actual = hashlib.new(algorithm, content).digest()
    encoded_digests = (
        base64.b32encode(actual).decode().rstrip("="),
        actual.hex().upper(),
    )
    return value.upper().rstrip("=") in encoded_digests


def _seek_next_member(archive: BinaryIO, start: int) -> bytes:
    """Scan from ``start`` for the next gzip header and return the buffered bytes starting at it."""
    archive.seek(start)
    buffer = b""
    while chunk := archive.read(READ_BYTES):
        buffer = buffer[-len(GZIP_MAGIC) :] + chunk
        if GZIP_MAGIC in buffer:
            return buffer[buffer.index(GZIP_MAGIC) :]
    return b""

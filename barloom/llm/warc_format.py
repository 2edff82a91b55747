"""Parse and serialize WARC 1.1 records (ISO 28500) and the HTTP/1.1 messages they contain (RFC 9112)."""

import base64
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"

_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_MAX_LINE_BYTES = 1 << 24
_READ_BYTES = 1 << 24


class FramingError(ValueError):
    """Raised when a WARC record or HTTP message is malformed."""


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used for WARC payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(name: str) -> str:
    """Derive a deterministic record ID from ``name``, so that a retried task writes the same ID."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def build_http_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build a chunked HTTP response, or only its header section if ``payload`` is None."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if payload is None:
        return header
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return header + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP body, decoding any chunked transfer encoding. Chunk extensions and trailers are ignored."""
    header_end = _HEADER_END_PATTERN.search(message)
    if not header_end:
        raise FramingError("unfinished HTTP head")
    offset = header_end.end()
    if not _CHUNKED_ENCODING_PATTERN.search(message, 0, offset):
        return message[offset:]
    chunks = []
    while chunk_header := _CHUNK_HEADER_PATTERN.match(message, offset):
        offset = chunk_header.end() + int(chunk_header[1], 16)
        if offset == chunk_header.end():
            return b"".join(chunks)
        if message[offset : offset + len(CRLF)] != CRLF:
            break
        chunks.append(message[chunk_header.end() : offset])
        offset += len(CRLF)
    raise FramingError("broken chunk framing")


def measure_payload(blocks: Iterable[bytes], is_http: bool) -> tuple[int, str]:
    """Compute the payload length and :func:`payload_digest` from consecutive ``blocks`` without buffering them all."""
    length, digest = 0, hashlib.sha1()
    for part in (
        _iter_http_payload(io.BufferedReader(_BlockStream(blocks)))
        if is_http
        else blocks
    ):
        length += len(part)
        digest.update(part)
    return length, base64.b32encode(digest.digest()).decode()


def format_records(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one serialized record, or a first segment and its continuations if ``block`` exceeds ``segment_bytes``."""
    if len(block) <= segment_bytes:
        yield _format_record(fields, block)
        return
    yield _format_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    origin_id = fields["WARC-Record-ID"]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(f"{origin_id} {segment_number}"),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield _format_record(continuation, block[start : start + segment_bytes])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (with lowercase names) and content block, buffering one record at a time."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise FramingError("not a WARC record")
        fields = _read_fields(stream)
        if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
            raise FramingError("no valid Content-Length")
        remaining = int(fields["content-length"])
        parts = []
        while remaining and (part := stream.read(min(remaining, _READ_BYTES))):
            parts.append(part)
            remaining -= len(part)
        if remaining:
            raise FramingError("truncated record")
        yield fields, b"".join(parts)


class _BlockStream(io.RawIOBase):
    """A read-only stream over an iterable of byte blocks."""

    def __init__(self, blocks: Iterable[bytes]) -> None:
        self._blocks = filter(None, blocks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._current.readinto(buffer):
            return bytes_read
        self._current = io.BytesIO(next(self._blocks, b""))
        return self._current.readinto(buffer)


def _iter_http_payload(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the HTTP body incrementally. This is the streaming version of :func:`extract_http_payload`."""
    is_chunked, previous_line = False, b""
    while (line := stream.readline(_MAX_LINE_BYTES)) not in (
        b"\n",
        CRLF,
    ) or not previous_line.endswith(b"\n"):
        if not line:
            raise FramingError("unfinished HTTP head")
        is_chunked = is_chunked or bool(_CHUNKED_ENCODING_PATTERN.match(line))
        previous_line = line
    if not is_chunked:
        yield from iter(lambda: stream.read(_READ_BYTES), b"")
        return
    while chunk_header := _CHUNK_HEADER_PATTERN.match(stream.readline(_MAX_LINE_BYTES)):
        if not (remaining := int(chunk_header[1], 16)):
            return
        while remaining and (part := stream.read(min(remaining, _READ_BYTES))):
            yield part
            remaining -= len(part)
        if stream.read(len(CRLF)) != CRLF:
            break
    raise FramingError("broken chunk framing")


def _format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header_lines.encode(),
        len(block),
        block,
    )


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields

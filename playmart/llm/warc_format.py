"""Serialise and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

_LINE_END = b"\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_FIELD = re.compile(r"^([^\s:]+)[ \t]*:[ \t]*([^\r\n]*)", re.MULTILINE)
_LINE_FOLD = re.compile(r"\r?\n[ \t]+")
_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_GZIP_MAGIC = b"\x1f\x8b"

# Spark's maximum value size. A record that declares a larger block is corrupt or should have been segmented.
_MAX_BLOCK_BYTES = 2**31 - 1


class FramingError(ValueError):
    """Raised when an HTTP message has unterminated headers or malformed chunked encoding."""


def serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting header ``fields`` whose value is ``None``."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""])
    return header.encode() + block + 2 * _LINE_END


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield ``(fields, block)`` for each record in a plain or gzipped archive, with field names lowercased.

    A corrupt section yields one entry whose block is ``None``. Parsing resumes at the next record, unless the
    gzip stream itself is corrupt.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    in_corrupt_section = False
    try:
        for line in stream:
            if line.startswith(b"WARC/1."):
                fields = _parse_header_fields(b"".join(_read_header_lines(stream)))
                length = parse_int64(fields.get("content-length"))
                block = (
                    stream.read(length)
                    if length is not None and 0 <= length <= _MAX_BLOCK_BYTES
                    else None
                )
                in_corrupt_section = block is None or len(block) != length
                yield fields, None if in_corrupt_section else block
            elif line.strip() and not in_corrupt_section:
                in_corrupt_section = True
                yield {}, None
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {}, None


def parse_int64(text: str | None) -> int | None:
    """Parse a field as a signed 64-bit integer, returning ``None`` if it is missing, invalid or out of range."""
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


def build_http_response(payload: bytes, chunk_bytes: int | None) -> bytes:
    """Build an HTTP response for a UTF-8 HTML payload, using chunked encoding if ``chunk_bytes`` is set."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if chunk_bytes is None:
        return header + b"Content-Length: %d\r\n\r\n%b" % (len(payload), payload)
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    chunked_body = b"".join(
        [b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]]
    )
    return header + b"Transfer-Encoding: chunked\r\n\r\n" + chunked_body


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message with chunk framing removed. Content encoding is not decoded."""
    separator = _BLANK_LINE.search(message)
    if not separator:
        raise FramingError("the head does not end")
    transfer_encoding = _parse_header_fields(message[: separator.start()]).get(
        "transfer-encoding", ""
    )
    if transfer_encoding.rpartition(",")[2].strip().lower() != "chunked":
        return message[separator.end() :]
    chunks, position = [], separator.end()
    while chunk_header := _CHUNK_HEADER.match(message, position):
        chunk_end = chunk_header.end() + int(chunk_header[1], 16)
        if chunk_end == chunk_header.end():
            return b"".join(chunks)
        position = chunk_end + len(_LINE_END)
        if message[chunk_end:position] != _LINE_END:
            break
        chunks.append(message[chunk_header.end() : chunk_end])
    raise FramingError("a chunk is cut off or has no size")


def _read_header_lines(stream: io.BufferedIOBase) -> Iterator[bytes]:
    while (line := stream.readline()).strip(_LINE_END):
        yield line


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = _LINE_FOLD.sub(" ", header.decode(errors="replace"))
    return {
        name.lower(): value.rstrip(" \t") for name, value in _FIELD.findall(unfolded)
    }

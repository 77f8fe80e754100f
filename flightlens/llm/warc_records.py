"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import base64
import binascii
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from uuid import NAMESPACE_URL, uuid5

# Every record starts with this prefix, followed by the minor version.
RECORD_MARKER = b"WARC/1."

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

_BLANK_LINE = b"\r\n\r\n"
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")
_IS_CHUNKED = re.compile(rb"\ntransfer-encoding:[^\r\n]*chunked", re.IGNORECASE)


def encode_chunked(payload: bytes, chunk_size: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[pos : pos + chunk_size] for pos in range(0, len(payload), chunk_size)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(body: bytes) -> bytes | None:
    """Decode a chunked body, dropping extensions and trailers. Return None if it is malformed."""
    chunks, pos = [], 0
    while size_match := _CHUNK_SIZE.match(body, pos):
        size = int(size_match[1], 16)
        if not size:
            return b"".join(chunks)
        pos = size_match.end() + size + 2
        if body[pos - 2 : pos] != b"\r\n":
            break
        chunks.append(body[size_match.end() : pos - 2])
    return None


def http_payload(block: bytes) -> bytes | None:
    """Return the payload of an HTTP message, or None if its chunked encoding is malformed.

    Non-HTTP blocks are returned unchanged.
    """
    if not block.startswith(b"HTTP/"):
        return block
    raw_headers, _, body = block.partition(_BLANK_LINE)
    return decode_chunked(body) if _IS_CHUNKED.search(raw_headers) else body


def format_sha1_digest(sha1_hex: str) -> str:
    """Format a hex SHA-1 digest in the conventional WARC form, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def parse_sha1_digest(labelled_digest: str) -> str | None:
    """Parse a labelled base32 or base16 SHA-1 digest into lowercase hex; otherwise return None."""
    algorithm, _, value = labelled_digest.lower().partition(":")
    try:
        digest = (
            bytes.fromhex(value) if len(value) == 40 else base64.b32decode(value, True)
        )
    except (binascii.Error, ValueError):
        return None
    return digest.hex() if algorithm == "sha1" else None


def segment_record(
    headers: dict[str, str], block: bytes, max_bytes: int
) -> Iterator[tuple[dict, bytes]]:
    """Split a record into a first segment and continuations if its block exceeds ``max_bytes``.

    Otherwise, yield the record unchanged.
    """
    if len(block) <= max_bytes:
        yield headers, block
        return
    origin_id = headers["WARC-Record-ID"]
    yield {**headers, "WARC-Segment-Number": 1}, block[:max_bytes]
    for segment_number, start in enumerate(range(max_bytes, len(block), max_bytes), 2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, f'{origin_id}{segment_number}').urn}>",
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + max_bytes >= len(block) else None
            ),
        }
        yield continuation_headers, block[start : start + max_bytes]


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    raw_headers = f"1\r\n{lines}Content-Length: {len(block)}".encode()
    return b"".join([RECORD_MARKER, raw_headers, _BLANK_LINE, block, _BLANK_LINE])


def gzip_member(record: bytes) -> bytes:
    """Compress a record as its own gzip member so that readers can seek to it.

    The output always ends with a zero byte.
    """
    member = zlib.compress(record, level=1, wbits=31)
    # The last byte is the high byte of the uncompressed size. In the rare case that it is nonzero
    # (records of 16 MiB or more), append an empty member.
    return member + zlib.compress(b"", wbits=31) if member[-1] else member


def parse_records(
    fragments: Iterable[bytes],
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield ``(headers, block)`` for each record of a file split on ``RECORD_MARKER``.

    Header names are lowercased. The marker can also occur inside a record, so Content-Length
    determines record boundaries. The block is None for truncated records, records without a valid
    length, and non-record data.
    """
    fragments = iter(fragments)
    for fragment in fragments:
        if fragment[1:3] != b"\r\n":
            if fragment:
                yield {}, None
            continue
        while (
            _BLANK_LINE not in fragment
            and (next_fragment := next(fragments, None)) is not None
        ):
            fragment += RECORD_MARKER + next_fragment
        raw_headers, _, block = fragment.partition(_BLANK_LINE)
        unfolded = (
            raw_headers.decode(errors="replace")
            .replace("\r\n ", " ")
            .replace("\r\n\t", " ")
        )
        fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        length = parse_int64(headers.get("content-length"))
        if length is None or length < 0:
            yield headers, None
            continue
        parts, bytes_read = [block], len(block)
        while (
            bytes_read < length and (next_fragment := next(fragments, None)) is not None
        ):
            parts.append(next_fragment)
            bytes_read += len(RECORD_MARKER) + len(next_fragment)
        yield headers, (
            RECORD_MARKER.join(parts)[:length] if bytes_read >= length else None
        )


def parse_int64(value: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer. Return None if invalid or out of range."""
    if (
        value
        and re.fullmatch("-?[0-9]{1,19}", value)
        and -(2**63) <= int(value) < 2**63
    ):
        return int(value)
    return None

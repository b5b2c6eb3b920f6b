"""Streaming reader and writer for WARC 1.1 records, buffering at most one payload chunk."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

_END_OF_RECORD = b"\r\n\r\n"
_GZIP_MEMBER = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
# A header section larger than this indicates a corrupt or non-WARC stream.
_MAX_HEADER_BYTES = 2**24


class WarcError(ValueError):
    """Raised when an archive is malformed or truncated."""


class Chunk(NamedTuple):
    """A payload chunk. Size and digest are cumulative through the end of this chunk."""

    record_id: str
    chunk_no: int
    is_last: bool
    headers: dict[str, str]
    data: bytes
    payload_bytes: int
    payload_sha1: str
    # Whether the payload matches its declared SHA-1. Set only on the last chunk, if both exist.
    intact: bool | None


def labelled_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def write_record(
    stream: BinaryIO,
    headers: Mapping[str, str],
    block: Sequence[memoryview],
    chunk_bytes: int,
) -> None:
    """Append a record as a separate gzip member, adding block length and digest headers."""
    digest = hashlib.sha1()
    for part in block:
        digest.update(part)
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(digest.digest()),
        "Content-Length": sum(map(len, block)),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        "",
        "",
    ]
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_MEMBER)
    stream.write(compressor.compress("\r\n".join(lines).encode()))
    for part in block:
        for start in range(0, len(part), chunk_bytes):
            stream.write(compressor.compress(part[start : start + chunk_bytes]))
    stream.write(compressor.compress(_END_OF_RECORD) + compressor.flush())


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield payload chunks from a decompressed archive, skipping HTTP headers.

    An empty payload yields one empty chunk.
    """
    while version := stream.readline(_MAX_HEADER_BYTES):
        if not version.startswith(b"WARC/"):
            raise WarcError(f"expected a record, found {version[:40]!r}")
        headers, _ = _read_headers(stream, _MAX_HEADER_BYTES)
        if (
            "warc-record-id" not in headers
            or not headers.get("content-length", "").isdecimal()
        ):
            raise WarcError("a record lacks its id or its length")
        size = int(headers["content-length"])
        if headers.get("content-type", "").startswith("application/http"):
            size -= _read_headers(stream, size)[1]
        yield from _payload_chunks(stream, headers, size, chunk_bytes)
        if stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD:
            raise WarcError(
                f"record {headers['warc-record-id']} does not end where it says"
            )


def _read_headers(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse up to the first blank line and return (headers by lowercase name, bytes read)."""
    headers, name, bytes_read = {}, None, 0
    while line := stream.readline(min(max_bytes, _MAX_HEADER_BYTES) - bytes_read):
        bytes_read += len(line)
        if not line.rstrip(b"\r\n"):
            break
        if bytes_read == _MAX_HEADER_BYTES:
            raise WarcError("a header section does not end")
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            headers[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    return headers, bytes_read


def _payload_chunks(
    stream: BinaryIO, headers: dict[str, str], size: int, chunk_bytes: int
) -> Iterator[Chunk]:
    record_id = headers["warc-record-id"]
    digest = hashlib.sha1()
    expected_digest = headers.get("warc-payload-digest", "").lower()
    can_verify = (
        expected_digest.startswith("sha1:") and headers.get("warc-type") != "revisit"
    )
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise WarcError(f"record {record_id} is cut short")
        digest.update(data)
        sha1, intact = digest.hexdigest(), None
        if end == size and can_verify:
            intact = expected_digest in (
                labelled_digest(digest.digest()).lower(),
                f"sha1:{sha1}",
            )
        yield Chunk(record_id, chunk_no, end == size, headers, data, end, sha1, intact)

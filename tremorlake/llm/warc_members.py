"""Rewrite a WARC file with one gzip member per record, and read individual members.

Files are streamed in chunks, so neither a file nor a record has to fit in memory while it is rewritten.
"""

import gzip
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem

INDEX_SUFFIX = ".index.jsonl"

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = zlib.MAX_WBITS | 16
_END_OF_RECORD = b"\r\n\r\n"
_BLANK_LINE = re.compile(rb"\n\r?\n")
_CHUNK_BYTES = 1 << 20
_INDEXED_FIELDS = {
    "record_type": b"warc-type",
    "record_id": b"warc-record-id",
    "url": b"warc-target-uri",
}


class CorruptArchiveError(ValueError):
    """Raised when a file contains malformed or truncated WARC records."""


def normalize_file(source: str, target: str, level: int) -> tuple[int, str | None]:
    """Rewrite the archive at the URI `source` to `target` and write a sidecar index.

    Returns the record count and an error message if the file is corrupt. Records before the corruption are kept
    and indexed. Storage errors propagate so that Spark retries the task.
    """
    n_records = 0
    with _open_decompressed(source) as stream, _published(
        target + INDEX_SUFFIX
    ) as index, _published(target) as archive:
        try:
            while header := _read_header(stream):
                fields, offset = _fields(header), archive.tell()
                _write_member(header, _content_length(fields), stream, archive, level)
                index.write(_format_index_line(offset, archive.tell() - offset, fields))
                n_records += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            return n_records, str(error)
    return n_records, None


def open_archive(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def read_member(
    archive: pa.NativeFile, offset: int, length: int
) -> tuple[str, str | None, bytes]:
    """Return a gzip member's WARC header, HTTP header (None for non-HTTP records) and payload."""
    header, block = _split_header(
        zlib.decompress(archive.read_at(length, offset), _GZIP_FORMAT)
    )
    block = block[: -len(_END_OF_RECORD)]
    if not _fields(header).get(b"content-type", b"").startswith(b"application/http"):
        return header.decode(errors="replace"), None, block
    http_header, payload = _split_header(block)
    return header.decode(errors="replace"), http_header.decode("latin-1"), payload


@contextmanager
def _open_decompressed(uri: str) -> Iterator[BinaryIO]:
    """Open a plain, single-member gzip or multi-member gzip file as an uncompressed byte stream."""
    with open_archive(uri) as file:
        stream = io.BufferedReader(file, _CHUNK_BYTES)
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(_GZIP_MAGIC)
            else stream
        )


@contextmanager
def _published(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so task attempts cannot corrupt each other's output."""
    file_system, path = FileSystem.from_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/.unfinished-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as file:
        yield file
    file_system.move(temp_path, path)


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including the terminating blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_CHUNK_BYTES)) and not line.strip():
        pass
    if line and not line.startswith(b"WARC/"):
        raise CorruptArchiveError("A record does not start with a WARC version.")
    lines = [line]
    while line not in (b"", b"\n", b"\r\n"):
        lines.append(line := stream.readline(_CHUNK_BYTES))
    if lines[0] and not line:
        raise CorruptArchiveError("The file ends inside a header.")
    return b"".join(lines)


def _fields(header: bytes) -> dict[bytes, bytes]:
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(b":") for line in header.split(b"\n"))
    }


def _content_length(fields: dict[bytes, bytes]) -> int:
    length = fields.get(b"content-length", b"")
    if not length.isdigit():
        raise CorruptArchiveError("A record has no valid Content-Length.")
    return int(length)


def _write_member(
    header: bytes,
    remaining_bytes: int,
    stream: BinaryIO,
    archive: pa.NativeFile,
    level: int,
) -> None:
    """Write a record as one gzip member. A truncated record writes nothing unless it was too large to buffer."""
    compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
    buffer = compressor.compress(header)
    while remaining_bytes:
        chunk = stream.read(min(remaining_bytes, _CHUNK_BYTES))
        if not chunk:
            raise CorruptArchiveError("The file ends inside a record.")
        buffer = buffer + compressor.compress(chunk)
        remaining_bytes = remaining_bytes - len(chunk)
        if len(buffer) > _CHUNK_BYTES:
            archive.write(buffer)
            buffer = b""
    archive.write(buffer + compressor.compress(_END_OF_RECORD) + compressor.flush())


def _format_index_line(offset: int, length: int, fields: dict[bytes, bytes]) -> bytes:
    entry = {
        name: fields[key].decode(errors="replace")
        for name, key in _INDEXED_FIELDS.items()
        if key in fields
    }
    return json.dumps({"offset": offset, "length": length, **entry}).encode() + b"\n"


def _split_header(content: bytes) -> tuple[bytes, bytes]:
    blank_line = _BLANK_LINE.search(content)
    return (
        (content[: blank_line.end()], content[blank_line.end() :])
        if blank_line
        else (content, b"")
    )

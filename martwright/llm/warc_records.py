"""WARC record (ISO 28500) parsing and serialisation, and executor-side archive file I/O."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO

from pyarrow import fs

_END_OF_RECORD = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 24
_BUFFER_BYTES = 1 << 20


class MalformedArchiveError(ValueError):
    """Raised when the stream cannot be parsed as a WARC record."""


@dataclass(frozen=True)
class Header:
    """A record's raw header bytes and its parsed fields, keyed by lower-case name."""

    raw: bytes
    fields: Mapping[str, str]


def serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a complete WARC record, omitting fields that are None."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + _END_OF_RECORD
    )


def read_header(stream: BinaryIO) -> Header | None:
    """Return the next record's header, or None at the end of the stream. Blank lines between records are skipped."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise MalformedArchiveError(f"expected a record, found {line[:40]!r}")
    raw, fields, name = bytearray(line), {}, ""
    while not line.isspace():
        if not (line := stream.readline(_MAX_HEADER_BYTES - len(raw))):
            raise MalformedArchiveError("a header does not end")
        raw += line
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        elif ":" in text:
            name, value = text.split(":", 1)
            fields[name := name.strip().lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise MalformedArchiveError("a record has no Content-Length")
    return Header(bytes(raw), fields)


def read_block(stream: BinaryIO, header: Header) -> Iterator[bytes]:
    """Yield the content block after `header` in bounded chunks. Only Content-Length determines where it ends."""
    remaining_bytes = int(header.fields["content-length"])
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, _BUFFER_BYTES))):
            raise MalformedArchiveError("a record is cut short")
        remaining_bytes -= len(chunk)
        yield chunk


def copy_record(stream: BinaryIO, header: Header) -> Iterator[bytes]:
    yield header.raw
    yield from read_block(stream, header)
    yield _END_OF_RECORD


def extract_payload(header: Header, block: bytes) -> bytes:
    """Strip the HTTP header, if any, from the block. Transfer and content encodings are not decoded."""
    is_http = header.fields.get("content-type", "").startswith("application/http")
    return block.partition(b"\r\n\r\n")[2] if is_http else block


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    if scheme == "file" or not rest.startswith("/"):
        return fs.LocalFileSystem(), os.path.abspath(rest if scheme == "file" else uri)
    return fs.FileSystem.from_uri(uri)


def open_file(uri: str) -> BinaryIO:
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it on success, so failed or retried tasks leave no partial file at `uri`."""
    filesystem, path = _resolve_uri(uri)
    folder = path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)

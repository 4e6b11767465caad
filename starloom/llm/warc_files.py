"""Streaming reader and writer for WARC 1.1 files on any file system that PyArrow supports."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Self
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem

_BLANK_LINE = b"\r\n\r\n"
_GZIP_LEVEL, _GZIP_FORMAT = 3, 31


class InvalidArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


@dataclass(frozen=True)
class WarcRecord:
    """A record's ordered header fields and content block. Field names are case-insensitive and may repeat."""

    fields: list[tuple[str, str]]
    block: bytes

    def get(self, name: str) -> str | None:
        name = name.lower()
        return next(
            (value for field_name, value in self.fields if field_name.lower() == name),
            None,
        )

    def updated(
        self, fields: Mapping[str, str | None], block: bytes | None = None
    ) -> Self:
        """Return a copy with the given fields set, and optionally a new block. A value of None removes the field."""
        updated_names = {name.lower() for name in fields}
        unchanged_fields = [
            (name, value)
            for name, value in self.fields
            if name.lower() not in updated_names
        ]
        new_fields = [
            (name, value) for name, value in fields.items() if value is not None
        ]
        return type(self)(
            unchanged_fields + new_fields, self.block if block is None else block
        )

    def split_block(self) -> tuple[bytes, bytes]:
        """Split the block into HTTP header and payload. The header is empty if the block is not an HTTP message."""
        if not (self.get("Content-Type") or "").startswith("application/http"):
            return b"", self.block
        header, separator, payload = self.block.partition(_BLANK_LINE)
        return header + separator, payload


def labelled_sha1(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def hex_sha1(labelled_digest: str | None) -> str | None:
    """Normalize a Base32 or hex digest field to lowercase hex. Return None if it is not a SHA-1 digest."""
    algorithm, _, value = (labelled_digest or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(value, casefold=True).hex()
        if len(value) == 32
        else value.lower()
    )


def format_timestamp(timestamp: datetime) -> str:
    return f"{timestamp.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"


def read_records(location: str) -> Iterator[WarcRecord]:
    """Yield the records of a `.warc` or `.warc.gz` file. Blocks are read by length, so they may contain any bytes."""
    file_system, path = _resolve_filesystem(location)
    with io.BufferedReader(file_system.open_input_stream(path), 2**20) as stream:
        for version_line in filter(bytes.strip, stream):
            if not version_line.startswith(b"WARC/"):
                raise InvalidArchiveError(
                    f"{location} has a record that starts with {version_line[:40]!r}."
                )
            fields = _read_fields(stream)
            length = WarcRecord(fields, b"").get("Content-Length") or ""
            if not length.isdecimal() or len(block := stream.read(int(length))) < int(
                length
            ):
                raise InvalidArchiveError(
                    f"{location} has a record that is cut off or has no length."
                )
            yield WarcRecord(fields, block)


def write_records(
    folder: str, records: Iterable[WarcRecord], archive_bytes: int
) -> Iterator[str]:
    """Write records to new files of about `archive_bytes`, one gzip member per record, and yield the file locations.

    File names are random, so retried or speculative task attempts never write to the same file.
    """
    records = iter(records)
    file_system, path = _resolve_filesystem(folder)
    for first_record in records:
        name = f"{uuid4().hex}.warc.gz"
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{name}", compression=None, buffer_size=2**20
        ) as stream:
            bytes_written = stream.write(
                _encode_gzip_member(_build_warcinfo_record(name))
                + _encode_gzip_member(first_record)
            )
            while bytes_written < archive_bytes and (record := next(records, None)):
                bytes_written += stream.write(_encode_gzip_member(record))
        yield f"{folder}/{name}"


def _read_fields(stream: io.BufferedReader) -> list[tuple[str, str]]:
    fields = []
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}".strip())
        else:
            name, _, value = line.partition(":")
            fields.append((name, value.strip()))
    return fields


def _encode_gzip_member(record: WarcRecord) -> bytes:
    block_fields = {
        "WARC-Block-Digest": labelled_sha1(record.block),
        "Content-Length": str(len(record.block)),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in record.updated(block_fields).fields
            ),
        ]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + record.block + _BLANK_LINE,
        _GZIP_LEVEL,
        _GZIP_FORMAT,
    )


def _build_warcinfo_record(filename: str) -> WarcRecord:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": format_timestamp(datetime.now(UTC)),
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return WarcRecord(
        list(fields.items()), b"software: starloom\r\nformat: WARC File Format 1.1\r\n"
    )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the file system and path for a Hadoop-style location, which has a scheme but is not percent-encoded."""
    return FileSystem.from_uri(quote(location, safe=":/@"))

"""Record reader for WARC files (ISO 28500), either uncompressed or gzip-compressed per file or per record."""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem

# Maps output column names to WARC header field names.
HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
}
RECORD_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in HEADER_FIELDS),
        ("concurrent_to", pa.list_(pa.string())),
        ("head", pa.string()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
    ]
)
DAMAGED = "damaged"
GZIP_MAGIC = b"\x1f\x8b"
READ_BYTES = 1024**2
BATCH_BYTES, BATCH_RECORDS = 8 * 1024**2, 5_000


def _read_header_fields(stream: BinaryIO) -> list[list[str]]:
    fields: list[list[str]] = []
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and fields:
            fields[-1][1] = f"{fields[-1][1]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields.append([name.lower(), value.strip()])
    return fields


def _block(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length cannot allocate more memory than the file has data."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise EOFError("the file ends within a record")
    return b"".join(chunks)


def _parse_record(stream: BinaryIO, with_payload: bool) -> dict:
    fields = _read_header_fields(stream)
    headers = dict(fields)
    block = _block(stream, int(headers.get("content-length", "")))
    head, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
    elif headers.get("content-type") == "application/warc-fields":
        head, payload = block, b""
    return {
        **{column: headers.get(name) for column, name in HEADER_FIELDS.items()},
        "concurrent_to": [
            value for name, value in fields if name == "warc-concurrent-to"
        ],
        "head": head.decode(errors="replace"),
        "payload": payload if with_payload else None,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
    }


def open_archive(uri: str) -> BinaryIO:
    """Open the file as a buffered binary stream on any file system that Arrow supports."""
    filesystem, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return io.BufferedReader(
        filesystem.open_input_stream(path, compression=None), READ_BYTES
    )


def iter_records(path: str, stream: BinaryIO, with_payload: bool) -> Iterator[dict]:
    """Yield each record. On corrupt input, stop after yielding a 'damaged' record with the file path and error."""
    if stream.peek(len(GZIP_MAGIC)).startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline(READ_BYTES):
            if line.startswith(b"WARC/"):
                yield _parse_record(stream, with_payload)
            elif line.strip():
                raise ValueError("a record does not start with the format's version")
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {
            "record_type": DAMAGED,
            "target_uri": path,
            "head": str(error),
            "payload_bytes": 0,
        }


def record_batches(
    files: Iterator[pa.RecordBatch], with_payload: bool
) -> Iterator[pa.RecordBatch]:
    """Yield record batches of a few megabytes, reading each file from ``content`` if present, else from ``path``."""
    buffer, buffered_bytes = [], 0
    for file in (file for batch in files for file in batch.to_pylist()):
        has_content = "content" in file
        with (
            io.BufferedReader(io.BytesIO(file["content"]))
            if has_content
            else open_archive(file["path"])
        ) as stream:
            for record in iter_records(file["path"], stream, with_payload):
                buffer.append(record)
                buffered_bytes += record["payload_bytes"]
                if buffered_bytes >= BATCH_BYTES or len(buffer) >= BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)

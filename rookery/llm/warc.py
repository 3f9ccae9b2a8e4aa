"""WARC archives: written from a table of pages, read back as a table of chunks.

A page whose payload equals an earlier one's is written as a revisit that names
it. Reading returns a record as rows of a record id, a chunk number and at most
``CHUNK_BYTES`` of payload, with the length and digest up to there, so a record
of any size takes no more memory than a chunk. The last chunk's row carries the
whole payload's length and digest.

Each writing task makes one archive under a name of its own and reports it; only
archives reported by tasks that ended well are read, so a repeated task does no
harm. Archives are opened with Arrow's file systems (local, HDFS, S3, GCS).
"""

from __future__ import annotations

import hashlib
import io
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.common import stored

CHUNK_BYTES = 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_SCHEMA = (
    "archive string, record_id string, record_type string, target_uri string, refers_to string, declared_digest string, "
    "declared_bytes bigint, chunk int, last boolean, payload_bytes bigint, payload_digest string, data binary"
)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _digest(sha1: bytes) -> str:
    return b32encode(sha1).decode()


def mark_revisits(pages: DataFrame, id_col: str, payload_col: str, min_bytes: int = 0) -> DataFrame:
    """``pages`` with ``sha1`` of the payload and ``first_id``, the smallest id with an equal payload.

    ``first_id`` is null for that page itself and for payloads under ``min_bytes``.
    """
    marked = pages.withColumn("sha1", F.sha1(payload_col))
    shared = marked.where(F.octet_length(payload_col) >= min_bytes).groupBy("sha1").agg(F.min(id_col).alias("first_id"), F.max(id_col).alias("last_id"))
    shared = stored(shared.where("first_id < last_id").drop("last_id"), "shared-payloads")
    later = marked.select(id_col, "sha1").join(shared, "sha1").where(F.col(id_col) != F.col("first_id")).select(id_col, "first_id")
    return marked.join(stored(later, "revisits"), id_col, "left")


def write_archives(records: DataFrame, path: str) -> DataFrame:
    """Write records to new WARC files in a folder; returns ``archive, records, bytes``.

    Columns: ``record_id`` (a URI), ``url``, ``payload`` (binary), ``sha1`` (hex)
    and ``refers_to`` (the record id that a revisit refers to, or null). A null
    url is written as the record's id, and characters that no URI may hold are
    escaped.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _open(path)
        store.create_dir(folder)
        context = TaskContext.get()
        name = f"{folder}/{context.partitionId():06d}-{context.taskAttemptId()}-{uuid.uuid4().hex[:8]}.warc"
        count = 0
        with store.open_output_stream(name) as out:
            for batch in batches:
                for key, url, payload, sha1, refers in zip(*batch.columns):
                    data = memoryview(payload.as_buffer()) if payload.is_valid else memoryview(b"")
                    revisit = refers.as_py()
                    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(data)}\r\n\r\n".encode()
                    head = [
                        "WARC/1.1",
                        f"WARC-Type: {'revisit' if revisit else 'response'}",
                        f"WARC-Record-ID: <{key.as_py()}>",
                        f"WARC-Date: {date}",
                        f"WARC-Target-URI: {quote(url.as_py() or key.as_py(), safe=':/?#[]@!$&()*+,;=%~')}",
                        f"WARC-Payload-Digest: sha1:{_digest(bytes.fromhex(sha1.as_py()))}",
                        "Content-Type: application/http; msgtype=response",
                        f"Content-Length: {len(http) + (0 if revisit else len(data))}",
                    ]
                    head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <{revisit}>"] if revisit else []
                    out.write("\r\n".join(head).encode() + b"\r\n\r\n" + http)
                    for at in range(0, 0 if revisit else len(data), CHUNK_BYTES):
                        out.write(data[at : at + CHUNK_BYTES])
                    out.write(b"\r\n\r\n")
                    count += 1
            size = out.tell()
        if count:
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": [count], "bytes": [size]})

    rows = records.select("record_id", "url", F.col("payload").cast("binary"), "sha1", "refers_to")
    written = stored(rows.mapInArrow(run, "archive string, records bigint, bytes bigint"), "archives")
    scheme = path.split(":", 1)[0] + ":" if "://" in path and not path.startswith("file:") else ""
    return written.withColumn("archive", F.concat(F.lit(scheme + "//" if scheme else ""), "archive"))


def _header(source: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Fields up to the empty line, names in lower case, and the bytes read."""
    fields: dict[str, str] = {}
    size = 2
    while (line := source.readline()) not in (b"\r\n", b""):
        size += len(line)
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            fields[name.strip().lower()] = value.strip()
    return fields, size


def _records(archive: str) -> Iterator[dict]:
    store, name = _open(archive)
    with io.BufferedReader(store.open_input_stream(name), CHUNK_BYTES) as source:
        while version := source.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"{archive}: no record starts at {version[:40]!r}")
            head, _ = _header(source)
            left = int(head["content-length"])
            http: dict[str, str] = {}
            if head.get("content-type", "").startswith("application/http"):
                http, size = _header(source)
                left -= size
            row = {
                "archive": archive,
                "record_id": head["warc-record-id"].strip("<>"),
                "record_type": head["warc-type"],
                "target_uri": head.get("warc-target-uri"),
                "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
                "declared_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                "declared_bytes": int(http["content-length"]) if "content-length" in http else None,
            }
            digest, done, chunk = hashlib.sha1(), 0, 0
            while True:
                data = source.read(min(CHUNK_BYTES, left))
                if left and not data:
                    raise ValueError(f"{archive}: {row['record_id']} is cut off")
                left -= len(data)
                done += len(data)
                digest.update(data)
                yield row | {"chunk": chunk, "last": not left, "payload_bytes": done, "payload_digest": _digest(digest.digest()), "data": data}
                chunk += 1
                if not left:
                    break
            source.read(4)


def read_chunks(archives: DataFrame) -> DataFrame:
    """The records of uncompressed WARC files (column ``archive``) as chunk rows.

    Every record has at least one row; one without a payload has an empty chunk.
    ``declared_digest`` and ``declared_bytes`` are what the record's headers say
    of its payload, which for a revisit is the earlier one's. A damaged archive
    is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                for row in _records(archive):
                    rows.append(row)
                    held += len(row["data"]) + 500
                    if held >= 4 * CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, CHUNK_SCHEMA.split(", "))])
    count = max(1, archives.count())
    return archives.select("archive").repartition(count).mapInArrow(run, CHUNK_SCHEMA)

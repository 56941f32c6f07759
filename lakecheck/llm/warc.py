"""Seekable Zstandard bundles of WARC records.

A bundle is a valid ``.warc.zst`` file: independent frames, each holding some whole
records, then a skippable frame that maps record identifiers to a frame and the offset
in it, then the seek table of the Zstandard seekable format.  A record is read by
decompressing its frame alone.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKIPPABLE, SEEK_TABLE, SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
IDENTIFIER = "urn:record:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def mark_revisits(records: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``digest`` (SHA-1 of ``payload``) and ``refers_to`` to records with ``id`` and ``payload``.

    Of records with equal payloads of at least ``least_bytes`` bytes, the one with the
    largest id keeps the payload and the others refer to it; ``refers_to`` is null for
    all else.  A record without an id can only refer to another.
    """
    rows = records.withColumn("digest", F.sha1("payload"))
    long = F.octet_length("payload") >= least_bytes
    copies = rows.where(long).groupBy("digest").agg(F.max("id").alias("keeper"), F.count("*").alias("n")).where("n > 1")
    refers = F.when(long & ~F.col("id").eqNullSafe(F.col("keeper")), F.col("keeper"))
    return rows.join(copies, "digest", "left").withColumn("refers_to", refers).drop("keeper", "n")


def _uri(text: str | None) -> str:
    """A header value: white space and control characters are percent-encoded."""
    return "".join(f"%{ord(c):02X}" if ord(c) <= 32 or ord(c) == 127 else c for c in text or "")


def warc_record(name, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> tuple[str, bytes]:
    """Build one response or revisit record; returns its identifier and bytes."""
    identifier = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{digest} {url}')}" if name is None else f"{IDENTIFIER}{_uri(str(name))}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{identifier}>",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {_uri(url)}"] if url is not None else []),
        *([f"WARC-Refers-To: <{IDENTIFIER}{_uri(str(refers_to))}>", f"WARC-Profile: {REVISIT_PROFILE}"] if refers_to is not None else []),
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return identifier, "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class BundleWriter:
    """Collects records into frames and frames into a bundle."""

    def __init__(self, frame_bytes: int, level: int = 3):
        self.frame_bytes, self.compressor = frame_bytes, zstandard.ZstdCompressor(level=level)
        self.frames: list[bytes] = []
        self.entries: list[tuple[int, int]] = []
        self.places: list[str] = []
        self.open = bytearray()
        self.size = 0

    def add(self, identifier: str, record: bytes) -> None:
        self.places.append(f"{len(self.frames)} {len(self.open)} {len(record)} {identifier}")
        self.open += record
        if len(self.open) >= self.frame_bytes:
            self._close_frame()

    def _close_frame(self) -> None:
        frame = self.compressor.compress(bytes(self.open))
        self.frames.append(frame)
        self.entries.append((len(frame), len(self.open)))
        self.size += len(frame)
        self.open.clear()

    def finish(self) -> bytes:
        """The bundle's bytes."""
        if self.open:
            self._close_frame()
        places = self.compressor.compress("\n".join(self.places).encode())
        self.frames.append(struct.pack("<II", SKIPPABLE, len(places)) + places)
        self.entries.append((len(places) + 8, 0))
        table = b"".join(struct.pack("<II", *entry) for entry in self.entries)
        footer = struct.pack("<IBI", len(self.entries), 0, SEEK_END)
        return b"".join([*self.frames, struct.pack("<II", SEEK_TABLE, len(table) + len(footer)), table, footer])


class BundleReader:
    """Finds records of a bundle through its seek table."""

    def __init__(self, content: bytes):
        self.content = memoryview(content)
        count, _, end = struct.unpack("<IBI", self.content[-9:])
        if end != SEEK_END:
            raise ValueError("the file does not end in a seek table")
        entries = list(struct.iter_unpack("<II", self.content[-9 - 8 * count : -9]))
        self.starts = [0]
        for size, _ in entries:
            self.starts.append(self.starts[-1] + size)
        lines = zstandard.ZstdDecompressor().decompress(self.content[self.starts[-2] + 8 : self.starts[-1]]).decode()
        self.places = [(int(f), int(o), int(n), name) for f, o, n, name in (line.split(" ", 3) for line in lines.split("\n") if line)]

    def frame(self, number: int) -> bytes:
        return zstandard.ZstdDecompressor().decompress(self.content[self.starts[number] : self.starts[number + 1]])

    def records(self, wanted: frozenset[str] | None = None) -> Iterator[tuple[str, bytes]]:
        """Identifier and bytes of all records, or of the wanted ones, opening each needed frame once."""
        number, data = None, b""
        for frame, offset, length, name in self.places:
            if wanted is None or name in wanted:
                if frame != number:
                    number, data = frame, self.frame(frame)
                yield name, data[offset : offset + length]


def parse_record(record: bytes) -> dict:
    """Type, target, reference, digest (hexadecimal) and payload of a record."""
    head, _, block = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    length = int(next(line.split(b": ")[1] for line in http.split(b"\r\n") if line.startswith(b"Content-Length: ")))
    response = headers["WARC-Type"] == "response"
    known = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    return {
        "record_type": headers["WARC-Type"],
        "target_uri": headers.get("WARC-Target-URI"),
        "refers_to": headers["WARC-Refers-To"][1:-1].removeprefix(IDENTIFIER) if "WARC-Refers-To" in headers else None,
        "payload_digest": hashlib.sha1(payload).hexdigest() if response else base64.b32decode(known).hex(),
        "payload_bytes": len(payload) if response else length,
        "payload": payload if response else None,
    }


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    frame_bytes: int = 1 << 18,
    bundle_bytes: int = 8 << 20,
    date: str | None = None,
) -> None:
    """Write every page as a WARC record into seekable bundles in a new folder.

    Equal payloads of 1000 bytes or more are stored once (see :func:`mark_revisits`).
    A task keeps one open frame and one bundle in memory.  Bundles pass through Spark's
    text writer, one row and file each, so they are committed like any table, on any file
    system, and a repeated task replaces its own files.  The writer ends every row with
    a separator of its caller's choice: here the four bytes that end a seek table.

    A null payload is empty, a null URL leaves out the target, repeated rows are
    all archived, a record with a null id gets an identifier made from its content, an
    empty table gives a folder without bundles, and other columns are not stored.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.coalesce(payload_column, F.lit("")).alias("payload")
    )
    rows = mark_revisits(records).select("id", "url", "payload", "digest", "refers_to")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = BundleWriter(frame_bytes)
        for batch in batches:
            for name, url, payload, digest, refers_to in zip(*(_scalars(c) for c in batch.columns)):
                writer.add(*warc_record(name, url, payload.encode(), digest, refers_to, date))
                if writer.size >= bundle_bytes:
                    yield pa.RecordBatch.from_pydict({"bundle": [writer.finish()[:-4]]})
                    writer = BundleWriter(frame_bytes)
        if writer.places:
            yield pa.RecordBatch.from_pydict({"bundle": [writer.finish()[:-4]]})

    bundles = rows.mapInArrow(bundle, "bundle binary").select(F.col("bundle").cast("string"))
    end = struct.pack("<I", SEEK_END).decode("latin-1")
    bundles.write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", end).text(folder)


def _scalars(column: pa.Array) -> Iterator:
    return (value.as_py() for value in column)


def read_archives(spark: SparkSession, folder: str, identifiers: list | None = None, with_payload: bool = True) -> DataFrame:
    """Read the records of a folder of bundles, or only those with the given ids.

    Returns ``id`` (text; null if the record had none), ``archive``, ``record_type``,
    ``target_uri``, ``refers_to``, ``payload_digest`` (hexadecimal SHA-1, recomputed for
    responses), ``payload_bytes`` and ``payload`` (null for revisits, or if not asked for).
    """
    wanted = None if identifiers is None else frozenset(IDENTIFIER + _uri(str(i)) for i in identifiers)
    schema = ("id string, archive string, record_type string, target_uri string, refers_to string, "
              "payload_digest string, payload_bytes long, payload binary")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*(_scalars(c) for c in batch.columns)):
                rows = []
                for name, record in BundleReader(content).records(wanted):
                    row = parse_record(record) | {"archive": path}
                    row["id"] = name.removeprefix(IDENTIFIER) if name.startswith(IDENTIFIER) else None
                    rows.append(row if with_payload else row | {"payload": None})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, ARCHIVE_ROWS)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, ARCHIVE_ROWS)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(read, schema)


ARCHIVE_ROWS = pa.schema([
    ("id", pa.string()), ("archive", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
    ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])

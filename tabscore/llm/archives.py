"""WARC records in seekable Zstandard bundles, and the way back."""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.llm.tables import saved
from tabscore.session import fresh_dir

#: Records share a frame up to this size, so that reading one record unpacks little else.
FRAME_BYTES = 1 << 20
#: A bundle is closed when it has grown to this size.
BUNDLE_BYTES = 128 << 20
#: Payloads from this size on are stored once.
SHARED_PAYLOAD_BYTES = 100

# Seekable format: a skippable frame with the sizes of all frames, then their number, a descriptor and a magic number.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "record_id string, bundle string, frame int, offset long, length long"
RECORD = ("record_id string, record_type string, refers_to string, target_uri string, "
          "payload_bytes long, payload_digest string, payload binary")


def record_bytes(row: dict, date: str) -> bytes:
    """One WARC 1.1 record. A revisit keeps the HTTP head, with the payload's length, but not the payload."""
    revisit = row["refers_to"] is not None
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['payload'])}\r\n\r\n".encode()
    block = head if revisit else head + row["payload"]
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{row['record_id']}>", f"WARC-Date: {date}"]
    if row["target_uri"] is not None:
        lines.append("WARC-Target-URI: " + quote(row["target_uri"], safe="%/:?#[]@!$&'()*+,;=~"))
    lines.append(f"WARC-Payload-Digest: sha256:{row['payload_digest']}")
    if revisit:
        lines += [f"WARC-Refers-To: <{row['refers_to']}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, start: int = 0) -> tuple[dict, int]:
    """The record at ``start`` and where the next one begins."""
    end = data.index(b"\r\n\r\n", start)
    lines = data[start:end].decode().split("\r\n")[1:]
    fields = dict(line.split(": ", 1) for line in lines)
    block_start = end + 4
    block_end = block_start + int(fields["Content-Length"])
    body = data.index(b"\r\n\r\n", block_start, block_end) + 4
    http = dict(line.split(": ", 1) for line in data[block_start:body - 4].decode().split("\r\n")[1:])
    kind = fields["WARC-Type"]
    payload = None if kind == "revisit" else data[body:block_end]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
    refers_to = fields.get("WARC-Refers-To")
    return {
        "record_id": fields["WARC-Record-ID"][1:-1], "record_type": kind,
        "refers_to": refers_to and refers_to[1:-1], "target_uri": fields.get("WARC-Target-URI"),
        "payload_bytes": int(http["Content-Length"]), "payload_digest": digest, "payload": payload,
    }, block_end + 4


class BundleWriter:
    """Appends records to independent frames and closes the bundle with its seek table."""

    def __init__(self, filesystem: fs.FileSystem, path: str):
        self.filesystem, self.path = filesystem, path
        self.part = f"{path}.part"
        self.out = filesystem.open_output_stream(self.part, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.buffer: list[bytes] = []
        self.filled = self.size = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Number of the frame that holds the record, and its offset there once unpacked."""
        if self.filled and self.filled + len(record) > FRAME_BYTES:
            self.flush()
        place = len(self.frames), self.filled
        self.buffer.append(record)
        self.filled += len(record)
        return place

    def flush(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.buffer))
        self.out.write(packed)
        self.frames.append((len(packed), self.filled))
        self.size += len(packed)
        self.buffer, self.filled = [], 0

    def close(self) -> None:
        """The bundle gets its name only when it is whole."""
        if self.filled:
            self.flush()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table) + len(footer)) + table + footer)
        self.out.close()
        self.filesystem.move(self.part, self.path)


class BundleReader:
    """Frames of a bundle, found by the seek table at its end."""

    def __init__(self, uri: str):
        filesystem, path = fs.FileSystem.from_uri(uri)
        self.file = filesystem.open_input_file(path)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{uri} has no seek table")
        table = self.file.read_at(8 * count, size - 9 - 8 * count)
        self.frames, at = [], 0
        for packed, unpacked in struct.iter_unpack("<II", table):
            self.frames.append((at, packed, unpacked))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, unpacked = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=unpacked)

    def record(self, frame: int, offset: int) -> dict:
        """The record at a place that the index names."""
        return parse_record(self.frame(frame), offset)[0]


def write_bundles(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``record_id, target_uri, payload, payload_digest, refers_to`` as WARC bundles below ``folder``.

    Returns the saved index: for each record its bundle, frame, offset within the unpacked frame and length. Each
    task writes its own bundles under new names. Only bundles of tasks that ended well are in the index, so one left
    by a lost executor is never read. A record with ``refers_to`` becomes a revisit.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = fs.FileSystem.from_uri(folder)
        filesystem.create_dir(path, recursive=True)
        names = ["record_id", "bundle", "frame", "offset", "length"]
        writer, rows, name = None, [], ""

        def close() -> pa.RecordBatch:
            writer.close()
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([f"{folder}/{name}"] * len(rows), pa.string()),
                 pa.array([r[1] for r in rows], pa.int32()), pa.array([r[2] for r in rows], pa.int64()),
                 pa.array([r[3] for r in rows], pa.int64())], names=names)

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                for row in batch.slice(at, 256).to_pylist():
                    if writer is None:
                        name = f"{uuid.uuid4().hex}.warc.zst"
                        writer, rows = BundleWriter(filesystem, f"{path}/{name}"), []
                    record = record_bytes(row, date)
                    rows.append((row["record_id"], *writer.add(record), len(record)))
                    if writer.size >= BUNDLE_BYTES:
                        yield close()
                        writer = None
        if writer is not None:
            yield close()

    columns = records.select("record_id", "target_uri", "payload", "payload_digest", "refers_to")
    return saved(columns.mapInArrow(write, INDEX), "warc-index")


def read_bundles(index: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the bundles that ``index`` names; every payload is checked against its digest."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                bundle = BundleReader(uri)
                for number in range(len(bundle.frames)):
                    data, at, rows = bundle.frame(number), 0, []
                    while at < len(data):
                        row, at = parse_record(data, at)
                        rows.append(row if payloads else row | {"payload": None})
                    yield pa.RecordBatch.from_pylist(rows, schema=_RECORD_SCHEMA)

    bundles = index.select("bundle").distinct()
    # a stated number of partitions, as Spark would merge so few names into one task
    return bundles.repartition(max(bundles.count(), 1)).mapInArrow(read, RECORD)


_RECORD_SCHEMA = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                            ("target_uri", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("payload", pa.binary())])


def page_records(pages: DataFrame) -> DataFrame:
    """WARC records of pages (``page_id, url, html``): of equal payloads, all but one refer to the first.

    The payload is the page's ``html`` in UTF-8; null is an empty one. Of pages with equal payloads of at least 100
    bytes, that with the smallest ``page_id`` keeps the payload. Rows that repeat this id keep it too, and so do
    pages without an id. A url may be null. Other columns are left out.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = (pages.select("page_id", F.col("url").cast("string").alias("target_uri"), payload.alias("payload"))
            .withColumn("payload_digest", F.sha2("payload", 256)))
    large = F.octet_length("payload") >= SHARED_PAYLOAD_BYTES
    keepers = (rows.where(large).groupBy("payload_digest").agg(F.min("page_id").alias("_keeper"), F.count("*").alias("_n"))
               .where("_n > 1").select(F.col("payload_digest").alias("_key"), "_keeper"))
    # small payloads never match; a key of their own keeps equal ones apart
    key = F.when(large, F.col("payload_digest")).otherwise(F.xxhash64("page_id", "target_uri").cast("string"))
    urn = lambda column: F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")))
    return (rows.withColumn("_key", key).join(keepers, "_key", "left")
            .select(urn("page_id").alias("record_id"), "target_uri", "payload", "payload_digest",
                    F.when(F.col("page_id") > F.col("_keeper"), urn("_keeper")).alias("refers_to")))


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write all pages to bundles below ``folder`` (default: a new one in the shared work folder); returns the index."""
    return write_bundles(page_records(pages), folder or fresh_dir(pages.sparkSession, "warc"))

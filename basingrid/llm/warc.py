"""WARC archives in seekable Zstandard bundles.

Records are grouped into independent Zstandard frames of about a megabyte, so that one record is read by
decompressing one frame. A bundle ends with a seek table in the public seekable format: a skippable frame with
each frame's sizes. The index maps every record id to its bundle, frame and place in the frame. Pages with the
payload of an earlier page are written as ``revisit`` records that refer to it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.llm.scratch import Scratch
from basingrid.sources.files import filesystem, qualified

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
TASK_BYTES = 128 << 20
LEAST_REVISIT_BYTES = 100
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:page:"

INDEX = "page_id long, bundle string, frame_offset long, frame_bytes long, record_offset long, record_bytes long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP head only, and the digest and length of the payload it refers to."""
    address = (url or f"{ID_PREFIX}{page_id}").replace("\r", "%0D").replace("\n", "%0A")
    block = HTTP_HEAD if refers_to is not None else HTTP_HEAD + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{ID_PREFIX}{page_id}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
            f"X-Payload-Length: {len(payload)}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{ID_PREFIX}{refers_to}>"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def records(frame: bytes) -> Iterator[tuple]:
    """The records of a decompressed frame, as rows of RECORDS; digests and lengths of stored payloads are taken anew."""
    at = 0
    number = lambda value: int(value[len(ID_PREFIX) + 1:-1]) if value and value[len(ID_PREFIX) + 1:-1] != "None" else None
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in frame[at:end].decode().split("\r\n")[1:])
        block = frame[end + 4:end + 4 + int(fields["Content-Length"])]
        at = end + 4 + len(block) + 4
        payload = block[block.index(b"\r\n\r\n") + 4:] if fields["WARC-Type"] == "response" else None
        digest, size = fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(fields["X-Payload-Length"])
        if payload is not None:
            digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
        yield (number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"], number(fields.get("WARC-Refers-To")),
               digest, size, payload)


class Bundle:
    """Writes one file of frames and its seek table."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, inner = filesystem(self.path)
        store.create_dir(inner.rpartition("/")[0], recursive=True)
        self.file, self.sizes, self.offset = store.open_output_stream(inner, compression=None), [], 0
        self.waiting: list[tuple[int | None, bytes]] = []
        self.held = 0

    def add(self, page_id: int | None, data: bytes) -> list[tuple]:
        """Take a record; returns the index rows of the frame if that is full now."""
        self.waiting.append((page_id, data))
        self.held += len(data)
        return self.close_frame() if self.held >= FRAME_BYTES else []

    def close_frame(self) -> list[tuple]:
        if not self.waiting:
            return []
        frame = zstandard.ZstdCompressor(level=3).compress(b"".join(data for _, data in self.waiting))
        rows, at = [], 0
        for page_id, data in self.waiting:
            rows.append((page_id, self.path, self.offset, len(frame), at, len(data)))
            at += len(data)
        self.file.write(frame)
        self.sizes.append((len(frame), at))
        self.offset += len(frame)
        self.waiting, self.held = [], 0
        return rows

    def close(self) -> list[tuple]:
        rows = self.close_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE_MAGIC)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.file.close()
        return rows


def seek_table(path: str) -> list[tuple[int, int]]:
    """(offset, length) of every frame of a bundle, from its last bytes."""
    store, inner = filesystem(path)
    with store.open_input_file(inner) as file:
        size = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        entries = list(struct.iter_unpack("<II", file.read_at(8 * count, size - 9 - 8 * count)))
    offsets, at = [], 0
    for length, _ in entries:
        offsets.append((at, length))
        at += length
    return offsets


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)


_INDEX = pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), *((n, pa.int64()) for n in (
    "frame_offset", "frame_bytes", "record_offset", "record_bytes"))])
_RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                      ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def revisits(pages: DataFrame, scratch: Scratch) -> DataFrame:
    """page_id and refers_to of every page whose payload a page with a smaller id has."""
    payload = F.coalesce("html", F.lit(""))
    digests = scratch.store("digests", pages.where(F.octet_length(payload) >= LEAST_REVISIT_BYTES).select(
        "page_id", F.unhex(F.sha2(payload, 256)).alias("digest")))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies"))
    firsts = scratch.store("firsts", firsts.where("copies > 1").drop("copies"))
    return scratch.store("revisits", digests.join(firsts, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct())


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) under ``folder``; returns the stored index.

    Null html is an empty payload; a null url is replaced by the record's id. Payloads under LEAST_REVISIT_BYTES
    are always stored. Every attempt of a task writes files of its own, and the index names those of the attempts
    that succeeded, so a lost executor leaves at most unused files.
    """
    spark = pages.sparkSession
    scratch, folder = Scratch(spark, "warc"), qualified(spark, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(batch.column(i) for i in range(4))):
                bundle = bundle or Bundle(folder)
                rows += bundle.add(page_id.as_py(), record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date))
                if bundle.offset >= BUNDLE_BYTES:
                    rows += bundle.close()
                    bundle = None
            yield _table(rows, _INDEX)
        if bundle:
            yield _table(bundle.close(), _INDEX)

    marked = pages.select("page_id", "url", "html").join(revisits(pages, scratch), "page_id", "left")
    return scratch.store("index", marked.select("page_id", "url", "html", "refers_to").mapInArrow(write, INDEX))


def read_archives(index: DataFrame) -> DataFrame:
    """All records of the frames that ``index`` names; each frame is fetched by its offset and read once."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for frame in batch.to_pylist():
                store, inner = filesystem(frame["bundle"])
                with store.open_input_file(inner) as file:
                    data = file.read_at(frame["frame_bytes"], frame["frame_offset"])
                yield _table(list(records(zstandard.ZstdDecompressor().decompress(data))), _RECORDS)

    frames = index.select("bundle", "frame_offset", "frame_bytes").distinct()
    # Their table is tiny, so Spark would give all frames to one task if the number of tasks were left to it.
    stored = frames.agg(F.sum("frame_bytes")).first()[0] or 0
    tasks = max(int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-stored // TASK_BYTES))
    return frames.repartition(tasks, "bundle", "frame_offset").mapInArrow(read, RECORDS)


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all crawled pages, then list every record as read back from the archives."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    index = write_archives(pages, f"{Scratch(spark, 'page-archives').path}/bundles")
    return read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

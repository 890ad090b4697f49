"""WARC archives as seekable Zstandard bundles, with an index of records.

Records are grouped into independently compressed frames.  A bundle ends with
the seek table of the Zstandard seekable format, itself a skippable frame, so
ordinary decompressors read the file as one archive.  The index gives each
record's bundle, frame and offset within the frame, and reading one record costs
one frame.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewloom.session import materialize, run_folder

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 512 << 20
SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "page_id bigint, bundle string, frame int, offset bigint"
READ = ("page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
        "refers_to bigint")


def _open(path: str):
    """The file system and inner path of a plain path or URI."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("/")
                                  else "file://" + path.removeprefix("file:"))


def record(page_id, url, payload: bytes, refers_to, date: str) -> bytes:
    """One WARC/1.1 record; a revisit keeps the response's header but not its payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if refers_to is None else http
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(frame: bytes, offset: int) -> tuple[dict, dict, bytes]:
    """WARC fields, HTTP fields and payload of the record at ``offset`` of a frame."""
    def fields(start, end):
        lines = frame[start:end].decode().split("\r\n")[1:]
        return {k.lower(): v for k, _, v in (x.partition(": ") for x in lines)}
    end = frame.index(b"\r\n\r\n", offset)
    warc = fields(offset, end)
    block = end + 4
    body = frame.index(b"\r\n\r\n", block)
    return warc, fields(block, body), frame[body + 4:block + int(warc["content-length"])]


class Bundle:
    """Writes one bundle frame by frame."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, inner = _open(self.path)
        system.create_dir(inner.rsplit("/", 1)[0], recursive=True)
        self.file = system.open_output_stream(inner, compression=None)
        self.sizes, self.held, self.size, self.total = [], [], 0, 0

    def add(self, data: bytes) -> tuple[int, int]:
        """Append a record; its frame number and offset within the frame."""
        place = len(self.sizes), self.size
        self.held.append(data)
        self.size += len(data)
        self.total += len(data)
        if self.size >= FRAME_BYTES:
            self.flush()
        return place

    def flush(self) -> None:
        if self.held:
            packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.held))
            self.file.write(packed)
            self.sizes.append((len(packed), self.size))
            self.held, self.size = [], 0

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes)
        table += struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, path: str):
        system, inner = _open(path)
        self.file = system.open_input_file(inner)
        end = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(8 * count, end - 9 - 8 * count)
        self.starts, at = [], 0
        for packed, size in struct.iter_unpack("<II", table):
            self.starts.append((at, packed, size))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, size = self.starts[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=size)


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 1000) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) under ``folder``; return the index.

    Of equal payloads of at least ``revisit_from`` bytes the largest page_id is
    stored; the others become revisit records that refer to it.  Null html is an
    empty payload and a null url an empty one; rows that repeat a page_id get a
    record each.  The index names the bundles of finished tasks only, so a task
    that is run again leaves at most an unused file.
    """
    pages = pages.select("page_id", "url", "html")
    html = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).alias("size")) \
        .where(F.col("size") >= revisit_from)
    stored = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")) \
        .where("n > 1").drop("n")
    revisits = digests.join(stored, "digest").where("page_id < refers_to") \
        .groupBy(F.col("page_id").alias("id"), F.col("digest").alias("same")).agg(F.max("refers_to").alias("refers_to"))
    rows = pages.join(revisits, (F.col("page_id") == F.col("id")) & (F.sha1(html) == F.col("same")), "left") \
        .select("page_id", "url", html.alias("payload"), "refers_to")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        bundle = None
        for b in batches:
            places = []
            for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in b.columns)):
                if bundle is None or bundle.total >= BUNDLE_BYTES:
                    if bundle:
                        bundle.close()
                    bundle = Bundle(folder)
                places.append((page_id, bundle.path, *bundle.add(record(page_id, url, payload, refers_to, date))))
            if places:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*places), (pa.int64(), pa.string(), pa.int32(), pa.int64()))],
                    names=["page_id", "bundle", "frame", "offset"])
        if bundle:
            bundle.close()

    return materialize(rows.mapInArrow(write, INDEX), "warc-index")


def read_archives(index: DataFrame) -> DataFrame:
    """Read every indexed record: page_id, payload size and SHA-1, record type, and refers_to.

    A response's payload is measured; a revisit's size and digest are those that
    its record states.  Each frame is read by one task.
    """
    def read(batches):
        path = number = reader = frame = None
        for b in batches:
            out = []
            for bundle, no, offset in zip(*(b.column(i).to_pylist() for i in (1, 2, 3))):
                if bundle != path:
                    path, number, reader = bundle, None, BundleReader(bundle)
                if no != number:
                    number, frame = no, reader.frame(no)
                warc, http, payload = parse(frame, offset)
                own = warc["warc-record-id"][10:-1]
                refers_to = warc.get("warc-refers-to")
                digest = base64.b32decode(warc["warc-payload-digest"][5:]).hex()
                if refers_to is None and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"record {own} of {bundle} is damaged")
                out.append((int(own) if own else None,
                            len(payload) if refers_to is None else int(http["content-length"]),
                            digest, warc["warc-type"], int(refers_to[10:-1]) if refers_to else None))
            types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            columns = list(zip(*out)) if out else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=[f.split()[0] for f in READ.split(", ")])

    return index.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "offset") \
        .mapInArrow(read, READ)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page of the folder in the shared folder and describe what the archives hold."""
    folder = run_folder(spark, "warc")
    return read_archives(write_archives(spark.read.parquet(f"{root}/pages.parquet"), folder))

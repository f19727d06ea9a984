"""Web archives as seekable Zstandard bundles of WARC records.

Every task writes one bundle: records are grouped into frames that decompress on their own, and
a seek table at the end of the file lists the frames' sizes. An index table maps each record id
to its file, its frame and its offset within the frame, so single records are read without
touching the rest. Readers that know nothing of the index can still decompress a bundle as one
Zstandard stream.

Of records with equal payloads of at least ``SMALL`` bytes, the one with the smallest id is kept
as a response; the others become revisits that name it and carry no payload. Null payloads count
as empty. Records without an id are always responses, and rows that repeat an id are written
once each. A bundle belongs to the archive only once the index names it, so what a lost or
repeated task left behind is never read.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SMALL = 100
FRAME_BYTES = 1 << 20
SKIPPABLE_MAGIC, SEEK_MAGIC = 0x184D2A5E, 0x8F92EAB1
INDEX = "record_id string, file string, frame_at long, frame_bytes long, record_at long, record_bytes long"
RECORD = "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def _urn(key: str | None) -> str:
    return f"<urn:record:{quote(key or '', safe='')}>"


def _key(urn: str | None) -> str | None:
    return unquote(urn[len("<urn:record:"):-1]) or None if urn else None


def write_record(key: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record with an HTTP response; a revisit keeps only the response's headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    address = quote(url, safe="%:/?#[]@!$&'()*+,;=~-._") if url else _urn(key)[1:-1]
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: {_urn(key)}", f"WARC-Date: {date}",
             f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response"]
    if refers_to:
        lines += [f"WARC-Refers-To: {_urn(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _headers(raw: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in raw.decode().split("\r\n")[1:])


def read_record(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The record that begins at ``at``, and where the next one does."""
    end = data.index(b"\r\n\r\n", at)
    head = _headers(data[at:end])
    stop = end + 4 + int(head["Content-Length"])
    split = data.index(b"\r\n\r\n", end + 4)
    whole = head["WARC-Type"] == "response"
    payload = data[split + 4:stop] if whole else None
    noted = head["WARC-Payload-Digest"].removeprefix("sha256:")
    if whole and hashlib.sha256(payload).hexdigest() != noted:
        raise ValueError(f"damaged payload in {head['WARC-Record-ID']}")
    return {"record_id": _key(head["WARC-Record-ID"]), "url": head["WARC-Target-URI"], "record_type": head["WARC-Type"],
            "refers_to": _key(head.get("WARC-Refers-To")), "payload_bytes": int(_headers(data[end + 4:split])["Content-Length"]),
            "payload_digest": noted, "payload": payload}, stop + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer of the seekable format: compressed and full size of each frame."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + 9) + entries + struct.pack("<IBI", len(frames), 0, SEEK_MAGIC)


def read_seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Offset and compressed size of each frame of a bundle."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEK_MAGIC:
        raise ValueError("no seek table at the end of the bundle")
    file.seek(size - 9 - 8 * count)
    out, at = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read(8 * count)):
        out.append((at, packed))
        at += packed
    return out


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, named as Spark names it, and the folder's path there."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", folder))


def write_archive(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                  date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` as bundles under ``folder``, which all executors share, and return the index.

    The index is stored beside the bundles, in ``folder``/index. ``date`` is the time of capture
    that the records state.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    marks = pages.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.sha2(body, 256).alias("digest"), F.octet_length(body).alias("size"))
    marks = marks.where(F.col("size") >= SMALL)
    firsts = marks.groupBy("digest").agg(F.min("key").alias("first"), F.count_distinct("key").alias("n")).where("n > 1")
    again = marks.join(firsts, "digest").where("key <> first").select("key", "digest", F.col("first").cast("string").alias("refers_to")).distinct()
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), body.alias("payload"), F.sha2(body, 256).alias("digest"))
    rows = rows.join(again, ["key", "digest"], "left").select(F.col("key").cast("string"), "url", "payload", "digest", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid4().hex}.warc.zst"
        packer, frames, held, at, fill, out = zstandard.ZstdCompressor(), [], [], 0, 0, None

        def close_frame() -> pa.RecordBatch:
            nonlocal at, fill
            packed = packer.compress(b"".join(r for _, r in held))
            out.write(packed)
            frames.append((len(packed), fill))
            places, place = [], 0
            for record_id, record in held:
                places.append({"record_id": record_id, "file": name, "frame_at": at, "frame_bytes": len(packed), "record_at": place, "record_bytes": len(record)})
                place += len(record)
            at, fill = at + len(packed), 0
            held.clear()
            return pa.RecordBatch.from_pylist(places, schema=pa.schema([
                (c, pa.string() if c in ("record_id", "file") else pa.int64()) for c in places[0]]))

        for batch in batches:
            out = out or store.open_output_stream(f"{root}/{name}", compression=None)
            for start in range(0, batch.num_rows, 100):
                for record_id, address, data, digest, refers_to in zip(*(c.to_pylist() for c in batch.slice(start, 100).columns)):
                    held.append((record_id, write_record(record_id, address, data, digest, refers_to, date)))
                    fill += len(held[-1][1])
                    if fill >= FRAME_BYTES:
                        yield close_frame()
        if held:
            yield close_frame()
        if out:
            out.write(seek_table(frames))
            out.close()

    rows.mapInArrow(run, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


_FIELDS = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string()))
                     for name, kind in (c.split() for c in RECORD.split(", "))])


def _frame(store: fs.FileSystem, path: str, at: int, size: int) -> bytes:
    with store.open_input_file(path) as file:
        return zstandard.ZstdDecompressor().decompress(file.read_at(size, at))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of an archive. Frames are listed from the seek tables and read in parallel."""
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_file(f"{root}/{name}") as file:
                    table = read_seek_table(file)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(table)), pa.array([a for a, _ in table], pa.int64()),
                                                  pa.array([s for _, s in table], pa.int64())], names=["file", "at", "size"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for batch in batches:
            for name, at, size in zip(*(c.to_pylist() for c in batch.columns)):
                data, place, found = _frame(store, f"{root}/{name}", at, size), 0, []
                while place < len(data):
                    record, place = read_record(data, place)
                    found.append(record)
                yield pa.RecordBatch.from_pylist(found, schema=_FIELDS)

    files = spark.read.parquet(f"{folder}/index").select("file").distinct()
    return files.mapInArrow(frames, "file string, at long, size long").repartition("file", "at").mapInArrow(records, RECORD)


def read_records(index: DataFrame, folder: str, keys: DataFrame) -> DataFrame:
    """The records whose ids are in the only column of ``keys``; reads just the frames that hold them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        last, data = None, b""
        for batch in batches:
            for row in batch.to_pylist():
                if last != (row["file"], row["frame_at"]):
                    last = row["file"], row["frame_at"]
                    data = _frame(store, f"{root}/{row['file']}", row["frame_at"], row["frame_bytes"])
                yield pa.RecordBatch.from_pylist([read_record(data, row["record_at"])[0]], schema=_FIELDS)

    wanted = keys.select(F.col(keys.columns[0]).cast("string").alias("record_id")).distinct()
    return (index.join(wanted, "record_id", "left_semi").repartition("file", "frame_at")
            .sortWithinPartitions("file", "frame_at").mapInArrow(run, RECORD))

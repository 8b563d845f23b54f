"""WARC archives: one gzip member per record, written by Spark tasks and read back in splits.

The reader cuts files into byte ranges.  A task scans its range for the gzip magic number, accepts a
place only if a WARC header unpacks there, and owns the records that start inside its range; it reads
on past the end to finish the last one.  Repeated payloads are written once: later records are revisits.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.staging import staged
from tidemark.sources.workspace import scratch_dir

MAGIC = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"
RECORDS = "warc_type string, record_id string, target_uri string, payload_digest string, refers_to string, payload_bytes long, payload binary"
_READ = 1 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":/" in path else "file://" + os.path.abspath(path))


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header(first: str, fields: list[tuple[str, object]]) -> bytes:
    clean = lambda v: str(v).replace("\r", "%0D").replace("\n", "%0A")
    return "".join([first + "\r\n", *(f"{k}: {clean(v)}\r\n" for k, v in fields if v is not None), "\r\n"]).encode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit that leaves the payload out, as one gzip member."""
    http = _header("HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))])
    block = http if refers_to is not None else http + payload
    head = _header("WARC/1.1", [
        ("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{PAGE_URN}{'' if page_id is None else page_id}>"),
        ("WARC-Date", date), ("WARC-Target-URI", url), ("WARC-Payload-Digest", f"sha1:{sha1_base32(payload)}"),
        ("WARC-Profile", PROFILE if refers_to is not None else None), ("WARC-Refers-To", f"<{PAGE_URN}{refers_to}>" if refers_to is not None else None),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))])
    pack = zlib.compressobj(4, zlib.DEFLATED, 31)
    return pack.compress(head + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> list[str]:
    """Write a record per row of ``pages`` (page_id, url, html) and return the archives' paths.

    Of equal payloads of at least ``min_revisit_bytes`` bytes, the row with the smallest page_id is the
    response and others revisit it; rows that repeat that page_id are responses too.  A null html is an empty
    payload, and a null page_id never becomes the response of others.  A task that runs again writes a
    new file, and only files of finished tasks are returned.  ``folder`` must be shared by all executors.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digest = F.unhex(F.sha2(payload, 256)).alias("digest")
    large = F.octet_length(payload) >= min_revisit_bytes
    first = staged(pages.where(large).groupBy(digest).agg(F.min("page_id").alias("first")), "first-payloads")
    rows = pages.select("page_id", "url", payload.alias("payload"), digest).join(first, "digest", "left").select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), "payload",
        F.when(~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull() & (F.octet_length("payload") >= min_revisit_bytes), F.col("first")).cast("long").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _open(folder)
        path, out = f"{top}/{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            if out is None and batch.num_rows:
                store.create_dir(top)
                out = store.open_output_stream(path, compression=None)
            for row in zip(*batch.columns):
                page_id, url, data, refers_to = (x.as_py() for x in row)
                out.write(record(page_id, url, data, refers_to, date))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{os.path.basename(path)}"])], ["path"])

    return sorted(r.path for r in rows.mapInArrow(write, "path string").collect())


class _Range:
    """Bytes of a file from a position on, read as needed and forgotten once passed."""

    def __init__(self, file: pa.NativeFile, at: int):
        self.file, self.at, self.held = file, at, b""
        file.seek(at)

    def more(self) -> bool:
        new = self.file.read(_READ)
        self.held += new
        return bool(new)

    def skip(self, n: int) -> None:
        self.at, self.held = self.at + n, self.held[n:]

    def next_record(self, end: int) -> bytes | None:
        """The unpacked record that starts next, if one does before ``end``."""
        while self.at < end:
            while len(self.held) < 4096 and self.more():
                pass
            found = self.held.find(MAGIC)
            if found < 0:
                if not self.held:
                    return None
                self.skip(max(1, len(self.held) - 2))
                continue
            self.skip(found)
            if self.at >= end:
                return None
            while len(self.held) < 4096 and self.more():
                pass
            try:
                valid = zlib.decompressobj(31).decompress(self.held[:4096], 5) == b"WARC/"
            except zlib.error:
                valid = False
            if not valid:
                self.skip(1)
                continue
            unpack, parts = zlib.decompressobj(31), []
            while True:
                held, self.held = self.held, b""
                parts.append(unpack.decompress(held))
                self.at += len(held) - len(unpack.unused_data)
                if unpack.eof:
                    self.held = unpack.unused_data
                    return b"".join(parts)
                if not self.more():
                    raise EOFError(f"the archive ends inside the record before byte {self.at}")
        return None


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {k.strip().lower(): v.strip() for k, v in pairs}


def parse_record(data: bytes) -> dict:
    """Type, ids, digest and payload of an unpacked record; a revisit's payload is null and its size the original's."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields.get("content-length", 0))].partition(b"\r\n\r\n")
    revisit = fields.get("warc-type") == "revisit"
    return {"warc_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id", "").strip("<>"), "target_uri": fields.get("warc-target-uri"),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else sha1_base32(payload),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "payload_bytes": int(_fields(http).get("content-length", 0)) if revisit else len(payload), "payload": None if revisit else payload}


def read_archives(spark: SparkSession, paths: list[str], split_bytes: int = 16 << 20) -> DataFrame:
    """All records of gzipped WARC files, read in ranges of ``split_bytes``; no paths give no rows."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = _open(path)
                at = list(range(0, store.get_file_info(name).size, split_bytes))
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(at), pa.string()), pa.array(at, pa.int64())], ["path", "start"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (x.split() for x in RECORDS.split(", "))])
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = _open(path)
                with store.open_input_file(name) as file:
                    part, rows, held = _Range(file, start), [], 0
                    while (data := part.next_record(start + split_bytes)) is not None:
                        rows.append(parse_record(data))
                        held += len(data)
                        if held > _READ:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = max(1, min(len(paths), 10_000))
    files = spark.createDataFrame([(p,) for p in paths], "path string").repartition(tasks)
    ranges = files.mapInArrow(split, "path string, start long")
    return ranges.repartition(max(tasks, spark.sparkContext.defaultParallelism), "path", "start").mapInArrow(read, RECORDS)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the session's shared folder and read every record back."""
    spark = pages.sparkSession
    return read_archives(spark, write_archives(pages, scratch_dir(spark, "warc")))

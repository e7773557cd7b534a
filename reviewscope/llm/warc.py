"""Web archives (WARC) written with an index, and read back through it.

Writing notes each record's file, offset, length, URL and digest. A reader
selects records in that index first; their byte ranges are then sorted, ranges
that lie close together are joined, and each joined range is one read. Records
are compressed one by one, so that any of them can be read alone.

A payload that several pages share is stored once: the page with the smallest
id is written in full, the others as `revisit` records that refer to it.

Archives are read and written by the tasks themselves, through the file system
that the folder's address names (file, hdfs, s3, gs).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.storage import stored
from reviewscope.session import run_scoped_dir

SHARED_PAYLOAD_BYTES = 100  # shorter payloads are always written in full
FILE_BYTES = 1 << 30  # an archive file is closed once it is this long
JOINED_GAP_BYTES = 64 << 10  # reading this much in vain is cheaper than another request
JOINED_READ_BYTES = 8 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = "page_id long, url string, payload_digest string, file string, offset long, length long"
RECORD_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def shared_payloads(pages: DataFrame) -> DataFrame:
    """``(page_id, payload_digest, refers_to)`` of the pages whose payload an earlier page has.

    Only ids and digests are shuffled. Pages without an id are left out: they are always written in full.
    """
    html = F.coalesce("html", F.lit(""))
    keys = stored(pages.where(F.col("page_id").isNotNull() & (F.octet_length(html) >= SHARED_PAYLOAD_BYTES))
                  .select(F.col("page_id").cast("long").alias("page_id"), F.sha2(html, 256).alias("payload_digest")), "payload-digests")
    first = stored(keys.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1").drop("n"), "payload-owners")
    return keys.join(first, "payload_digest").where("page_id <> refers_to").distinct()


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{uuid.uuid4() if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=_URL_SAFE)}")
    if refers_to is not None:
        lines += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


_URL_SAFE = "!#$&'()*+,/:;=?@[]~"  # all else, the percent sign included, is written as %XX and read back


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write one record per row of ``pages (page_id, url, html)`` and return the index.

    A null ``html`` is an empty payload. Each task writes files of its own; the
    index lists those of the tasks that succeeded, so files left by a lost task
    are never read. The index is stored once, beside the archives.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha2(html, 256).alias("payload_digest"))
    rows = (rows.join(stored(shared_payloads(pages), "payload-revisits"), ["page_id", "payload_digest"], "left")
            .select("page_id", "url", "html", "payload_digest", "refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        out, name, at = None, "", 0
        for batch in batches:
            index: dict[str, list] = {k: [] for k in ("page_id", "url", "payload_digest", "file", "offset", "length")}
            for page_id, url, text, digest, refers_to in zip(*(c for c in batch.columns)):
                page_id, url, digest, refers_to = (x.as_py() for x in (page_id, url, digest, refers_to))
                if out is None or at >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                data = _gzip(_record(page_id, url, text.as_buffer().to_pybytes(), digest, refers_to, date))
                out.write(data)
                for key, value in zip(index, (page_id, url, digest, name, at, len(data))):
                    index[key].append(value)
                at += len(data)
            types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(index.values(), types)], list(index))
        if out is not None:
            out.close()

    return stored(rows.mapInArrow(write, INDEX_SCHEMA), "archive-index")


def _parsed(page_id: int | None, data: bytes) -> tuple[dict, bytes | None]:
    """The columns of RECORD_SCHEMA and the payload (None for a revisit) of one record."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record of {fields.get('WARC-Target-URI')}")
    url = fields.get("WARC-Target-URI")
    refers_to = int(re.search(r"urn:page:(-?\d+)", fields["WARC-Refers-To"])[1]) if revisit else None
    return {"page_id": page_id, "url": None if url is None else unquote(url), "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": refers_to}, None if revisit else payload


def _joined(entries: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """Group sorted ``(offset, length)`` into reads: ``(start, end, number of entries)``."""
    start = end = n = 0
    for offset, length in entries:
        if n and (offset > end + JOINED_GAP_BYTES or offset + length > start + JOINED_READ_BYTES):
            yield start, end, n
            n = 0
        if not n:
            start = end = offset
        end, n = max(end, offset + length), n + 1
    if n:
        yield start, end, n


def read_records(index: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """Read the records that ``index`` lists: RECORD_SCHEMA and, if asked for, ``payload``.

    Only the index rows are shuffled: sorted by file and offset, so that a task
    reads neighbouring records. A revisit has no payload of its own; its size
    and digest are those of the payload it refers to. Every payload read is
    checked against its digest.
    """
    width = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = (index.select("page_id", "file", "offset", "length").repartitionByRange(width, "file", "offset")
              .sortWithinPartitions("file", "offset"))
    schema = RECORD_SCHEMA + (", payload binary" if payload else "")
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            ids, files, offsets, lengths = (c.to_pylist() for c in batch.columns)
            at = 0
            while at < len(files):
                upto = next((i for i in range(at, len(files)) if files[i] != files[at]), len(files))
                with store.open_input_file(f"{base}/{files[at]}") as f:
                    for start, end, n in _joined(list(zip(offsets[at:upto], lengths[at:upto]))):
                        data = f.read_at(end - start, start)
                        found = [_parsed(ids[i], data[offsets[i] - start:offsets[i] - start + lengths[i]]) for i in range(at, at + n)]
                        columns = [pa.array([r[k] for r, _ in found], t) for k, t in zip(found[0][0], types)]
                        names = list(found[0][0])
                        if payload:
                            columns.append(pa.array([p for _, p in found], pa.binary()))
                            names.append("payload")
                        yield pa.RecordBatch.from_arrays(columns, names)
                        at += n

    return wanted.mapInArrow(read, schema)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read every record back and return what the archives hold of each page."""
    folder = run_scoped_dir(spark, "archives")
    index = write_archives(spark.read.parquet(f"{base_dir.rstrip('/')}/pages.parquet"), folder)
    return read_records(index, folder, payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

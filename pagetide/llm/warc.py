"""WARC archives compressed record by record with a shared Zstandard dictionary.

An archive starts with a skippable frame that holds the dictionary.  Every record is a
frame of its own, so a reader can seek to any of them.  Records whose payload another
record has already are written as revisits without it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.sources.store import FileSystem, ensure_checkpoint_dir
from pagetide.workers import ship_package_code

DICTIONARY_FRAME = 0x184D2A5D
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    return int(name[10:-1]) if name and name != _name(None) else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record.  Revisits keep the length and digest of the payload they leave out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = HTTP if revisit else HTTP + payload
    head = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _name(page_id)), ("WARC-Date", date),
            ("WARC-Target-URI", quote(url or "", safe=":/?#[]@!$&'()*+,;=%~")), ("WARC-Payload-Digest", f"sha1:{digest}"),
            ("Payload-Length", str(len(payload))), ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    if revisit:
        head += [("WARC-Profile", PROFILE), ("WARC-Refers-To", _name(refers_to))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(stream) -> Iterator[tuple]:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to, url, payload) of each record.

    Raises ValueError where a payload doesn't match its digest."""
    while stream.readline():
        head = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            key, _, value = line.decode().partition(": ")
            head[key] = value
        block = stream.read(int(head["Content-Length"]))
        stream.read(4)
        digest, kind = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"]
        payload = None if kind == "revisit" else block[len(HTTP):]
        if payload is not None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"payload of {head['WARC-Record-ID']} doesn't match its digest")
        yield _page(head["WARC-Record-ID"]), int(head["Payload-Length"]), digest, kind, _page(head.get("WARC-Refers-To")), head["WARC-Target-URI"], payload


def train_dictionary(pages: DataFrame, *, size: int = 64 << 10, records: int = 400, id_col: str = "page_id", html_col: str = "html") -> bytes:
    """A dictionary trained on about ``records`` pages chosen by the hash of their id.

    Too few or too small pages give no dictionary."""
    total = pages.count()
    share = min(1.0, records / max(total, 1))
    sample = (pages.filter(F.pmod(F.xxhash64(F.col(id_col), F.lit("dictionary")), F.lit(1 << 30)) / F.lit(1 << 30) < share)
              .select(F.col(html_col).cast("binary").alias("html")).filter("html is not null").limit(2 * records).collect())
    texts = sorted(HTTP + bytes(r.html) for r in sample)
    try:
        return zstandard.train_dictionary(size, texts).as_bytes() if len(texts) >= 8 else b""
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str, *, dictionary: bytes, least_revisit: int = 0, archive_bytes: int = 32 << 20, date: str = "2026-01-01T00:00:00Z",
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Writes a record for each page into archives in ``folder`` and returns (file, records, bytes).

    Of equal payloads of ``least_revisit`` bytes or more, the page with the smallest id is a
    response and the others revisit it; all other pages are responses.  A null html is an
    empty payload.  Rows with the smallest id itself are all responses, and a null id is
    larger than any other.

    Archives are written under names of their own and count only once listed, so a task that
    runs again, after a failure or beside a slow one, leaves at most a file nobody reads."""
    ship_package_code()
    ensure_checkpoint_dir(pages.sparkSession)
    html = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    named = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("html"), F.sha1(html).alias("digest"))
    first = named.filter(F.length("html") >= least_revisit).groupBy("digest").agg(F.min("id").alias("first"))
    marked = named.join(first, "digest", "left").withColumn("revisit", F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")))

    folder = FileSystem(pages.sparkSession).qualified(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        out, name, size, count, done = None, "", 0, 0, []
        store.create_dir(root, recursive=True)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                for r in batch.slice(at, 200).to_pylist():
                    if out is None:
                        name, size, count = f"{uuid.uuid4().hex}.warc.zst", 0, 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                        size += out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                    size += out.write(compressor.compress(record(r["id"], r["url"], r["html"], r["first"], r["revisit"], date)))
                    count += 1
                    if size >= archive_bytes:
                        out.close()
                        out = None
                        done.append((name, count, size))
        if out is not None:
            out.close()
            done.append((name, count, size))
        yield pa.RecordBatch.from_pylist([{"file": n, "records": c, "bytes": b} for n, c, b in done],
                                         schema=pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    return marked.select("id", "url", "html", "first", "revisit").mapInArrow(write, "file string, records long, bytes long").checkpoint()


def read_archives(spark: SparkSession, archives: DataFrame, folder: str) -> DataFrame:
    """The records of the archives listed in ``archives`` (column file), several files at a time."""
    ship_package_code()
    folder = FileSystem(spark).qualified(folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for name in batch["file"].to_pylist():
                with store.open_input_file(f"{root}/{name}") as source:
                    magic, length = struct.unpack("<II", source.read(8))
                    if magic != DICTIONARY_FRAME:
                        raise ValueError(f"{name} doesn't start with a dictionary frame")
                    own = source.read(length)
                    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(own) if own else None)
                    rows = []
                    with _lines(reader.stream_reader(source, read_across_frames=True)) as stream:
                        for row in parse(stream):
                            rows.append(dict(zip(schema.names, row)))
                            if len(rows) == 200:
                                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                                rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    files = max(1, archives.count())
    return archives.select("file").repartition(files, "file").mapInArrow(read, RECORDS)


def _lines(stream):
    import io

    return io.BufferedReader(stream, 1 << 20)

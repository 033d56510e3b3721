"""WARC archives: writing pages with one gzip member per record, and reading them in sequence.

The reader decompresses step by step, cuts records by their Content-Length and verifies each
payload's digest.  Archives live in storage that all executors reach, named by a URI.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import sha256
from typing import BinaryIO
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.tables import read
from adfunnel.sources.workspace import ensure_checkpoint_dir, scratch_path

LEAST_REVISIT_BYTES = 100
READ_BYTES = 1 << 16
DATE = "1970-01-01T00:00:00Z"


def record(page_id, url: str | None, payload: bytes, digest: str, size: int, refers_to) -> bytes:
    """One compressed record; a revisit (``refers_to`` is set) has the response's header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{page_id}/{digest}')}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if page_id is not None:
        headers["Page-ID"] = str(page_id)
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{refers_to}/{digest}')}>", "Refers-To-Page-ID": str(refers_to)}
    text = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


def members(stream: BinaryIO) -> Iterator[bytes]:
    """Contents of each gzip member of a stream, decompressed in steps; a cut member is an error."""
    rest = stream.read(READ_BYTES)
    while rest:
        unpacker, parts = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            if not rest and not (rest := stream.read(READ_BYTES)):
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(rest))
            rest = unpacker.unused_data
        yield b"".join(parts)
        rest = rest or stream.read(READ_BYTES)


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record; raises if its length or digest doesn't hold."""
    for member in members(stream):
        head, _, rest = member.partition(b"\r\n\r\n")
        version, *lines = head.decode("utf-8").split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers["Content-Length"])
        if not version.startswith("WARC/") or rest[size:] != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('WARC-Record-ID')} isn't as long as it says")
        http, _, payload = rest[:size].partition(b"\r\n\r\n")
        headers["Payload-Length"] = http.decode().rpartition("Content-Length: ")[2]
        if headers["WARC-Type"] == "response" and headers["WARC-Payload-Digest"] != f"sha256:{sha256(payload).hexdigest()}":
            raise ValueError(f"record {headers['WARC-Record-ID']} has another digest than it says")
        yield headers, payload


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Store ``pages`` (page_id, url, html) as WARC archives, one per partition: their URIs.

    Of equal payloads of at least ``LEAST_REVISIT_BYTES``, the one with the least page_id is
    stored and the others refer to it.  A null html is empty; a row that repeats the stored
    page is stored again.  A repeated task writes a new file, and only those returned count.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("payload"))
    pages = pages.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload")})
    shared = (
        pages.where(F.col("size") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 and first is not null")
        .select("digest", "first")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = pages.join(shared, "digest", "left").withColumn("refers_to", refers_to)
    rows = rows.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))

    def write(batches):
        files, path = FileSystem.from_uri(f"{folder}/{uuid4().hex}.warc.gz")
        files.create_dir(path.rpartition("/")[0], recursive=True)
        with files.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    out.write(record(row["page_id"], row["url"], row["payload"] or b"", row["digest"], row["size"], row["refers_to"]))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{path.rpartition('/')[2]}"])], ["archive"])

    return rows.select("page_id", "url", "payload", "digest", "size", "refers_to").mapInArrow(write, "archive string").checkpoint()


def read_archives(archives: DataFrame) -> DataFrame:
    """Records of the archives named in column ``archive``, without their payloads."""
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"

    def scan(batches):
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                files, path = FileSystem.from_uri(uri)
                with files.open_input_stream(path, compression=None) as stream:
                    yield from rows(records(stream))

    def rows(found):
        held = []
        for headers, _ in found:
            page, refers_to = headers.get("Page-ID"), headers.get("Refers-To-Page-ID")
            held.append(
                {
                    "page_id": page and int(page),
                    "payload_bytes": int(headers["Payload-Length"]),
                    "payload_digest": headers["WARC-Payload-Digest"].partition(":")[2],
                    "record_type": headers["WARC-Type"],
                    "refers_to": refers_to and int(refers_to),
                    "url": headers["WARC-Target-URI"],
                }
            )
            if len(held) == 10_000:
                yield pa.RecordBatch.from_pylist(held, arrow)
                held = []
        yield pa.RecordBatch.from_pylist(held, arrow)

    kinds = {"long": pa.int64(), "string": pa.string()}
    arrow = pa.schema([(n, kinds[k]) for n, k in (c.split() for c in schema.split(", "))])
    return archives.repartition(max(1, archives.count()), "archive").mapInArrow(scan, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then read the archives back: one row per record."""
    return read_archives(write_archives(read(spark, folder, "pages"), scratch_path(spark, "warc")))

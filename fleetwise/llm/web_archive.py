"""Web archives (WARC 1.1, one gzip member per record) written and read in chunks.

A payload travels as rows of record id and chunk number, never as one value, so a
record may be larger than a task's memory.  Each chunk read back carries the bytes
and the SHA-256 digest of the payload up to its end; the last chunk's are the whole
payload's, and must agree with the record's header.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from datetime import datetime, timezone
from hashlib import sha256

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.llm.workers import map_batches
from fleetwise.sources.store import checkpointed

CHUNK_BYTES = 256 << 10
# Known first copies up to this number of rows (about 100 bytes each) travel to every task.
BROADCAST_ROWS = 1_000_000
UNSAFE = re.compile(r"[^\x21-\x7e\x80-\U0010ffff]")
PAGE = re.compile(r"<urn:page:(-?\d+)>")


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a location that all executors share."""
    if ":" not in path or path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", path)
    return fs.FileSystem.from_uri(path)


def record_head(page_id: int | None, url: str | None, refers_to: int | None, size: int, digest: str, date: str) -> bytes:
    """Header of a record and of the HTTP response in it, up to the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {size}\r\n\r\n"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>" if page_id is not None else f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (size if refers_to is None else 0)}",
    ]
    if url:
        lines.append("WARC-Target-URI: " + UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
    level: int = 1,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Write one record per page under ``folder``; returns the archives' paths and record counts.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with the
    least id is a response and the others are revisits that name it.  A null payload
    is an empty one.  Each task attempt writes a file of its own; only files that are
    returned belong to the result, so a lost task leaves nothing wrong behind.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("payload")).withColumns(
        {"size": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)}
    )
    copies = rows.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    copies = checkpointed(copies.where("n > 1 AND first IS NOT NULL").select("digest", "first"))
    rows = rows.join(F.broadcast(copies) if copies.count() <= BROADCAST_ROWS else copies, "digest", "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    # A revisit has no payload of its own, but still one (empty) chunk.
    sent = F.when(refers_to.isNull(), F.col("size")).otherwise(0)
    last = F.greatest(F.lit(0), F.ceil(sent / chunk_bytes) - 1)
    chunks = (
        rows.withColumns({"refers_to": refers_to, "last": last})
        .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("last"))))
        .select(
            "page_id", "url", "refers_to", "size", "digest", "chunk", "last",
            F.when(F.col("refers_to").isNull(), F.expr(f"substring(payload, int(chunk * {chunk_bytes} + 1), {chunk_bytes})")).alias("data"),
        )
    )

    def write(batches):
        files, root = located(folder)
        files.create_dir(root, recursive=True)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        records, squeezed = 0, None
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    key, link, refers, size, digest, chunk, last, data = row
                    if chunk == 0:
                        squeezed = zlib.compressobj(level, wbits=31)
                        out.write(squeezed.compress(record_head(key, link, refers, size, digest, date)))
                        records += 1
                    out.write(squeezed.compress(data or b""))
                    if chunk == last:
                        out.write(squeezed.compress(b"\r\n\r\n") + squeezed.flush())
        yield pa.RecordBatch.from_pydict({"path": [f"{folder.rstrip('/')}/{name}"], "records": [records]})

    return checkpointed(map_batches(chunks, write, "path string, records long"))


def header(lines) -> dict[str, str]:
    """Fields up to the next empty line, with names in lower case."""
    fields = {}
    while (line := lines.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def record_chunks(stream, chunk_bytes: int):
    """Each record's payload, chunk by chunk, as rows of ``read_chunks``."""
    while stream.readline():
        warc = header(stream)
        http_start = stream.tell()
        stream.readline()
        http = header(stream)
        left = int(warc["content-length"]) - (stream.tell() - http_start)
        page, refers = PAGE.match(warc["warc-record-id"]), PAGE.match(warc.get("warc-refers-to", ""))
        who = (int(page[1]) if page else None, warc["warc-type"], int(refers[1]) if refers else None)
        stated = warc["warc-payload-digest"].removeprefix("sha256:")
        if refers:
            yield (*who, 0, True, int(http["content-length"]), stated, b"")
        else:
            digest, size, chunk = sha256(), 0, 0
            while True:
                data = stream.read(min(left, chunk_bytes))
                digest.update(data)
                size, left = size + len(data), left - len(data)
                last = left == 0 or not data
                if last and (left or digest.hexdigest() != stated):
                    raise ValueError(f"record {warc['warc-record-id']} is damaged")
                yield (*who, chunk, last, size, digest.hexdigest(), data)
                if last:
                    break
                chunk += 1
        stream.read(4)


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """Rows of record and chunk number from the archives at ``path``.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to the chunk's end,
    and all of it where ``last`` is true.  A revisit has one chunk, without data, that
    states its full payload's size and digest.
    """
    names = ["page_id", "record_type", "refers_to", "chunk", "last", "payload_bytes", "payload_digest", "data"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.string(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def read(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                files, plain = located(path)
                rows, held = [], 0
                with files.open_input_stream(plain, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in record_chunks(stream, chunk_bytes):
                        rows.append(row if with_data else (*row[:-1], None))
                        held += len(row[-1]) if with_data else 100
                        if held >= 8 << 20:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return map_batches(archives.select("path"), read, "page_id long, record_type string, refers_to long, chunk long, last boolean, payload_bytes long, payload_digest string, data binary"
    )


def archived_records(archives: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of every record."""
    return read_chunks(archives, with_data=False).where("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

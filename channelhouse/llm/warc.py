"""Web archives in WARC files, read through an index.

Writing gives an index: one short row for each record, with its file, byte range,
URL and payload digest. Records are chosen there with ordinary filters and joins.
Only the chosen ones are then read: their byte ranges are sorted, and ranges that
lie close together are fetched in one request.

Each record is a gzip member of its own, so that it can be read alone. A task
writes to new files and the index names only those of tasks that ended well; what
a lost executor leaves behind is never read. Archives may lie in any store that
pyarrow can open by its address: a shared disk, HDFS, S3 or GCS.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelhouse.llm.id_filter import without

# Smaller payloads are always stored: a reference would save nothing.
LEAST_REVISITED = 100
FILE_BYTES = 1 << 30
# Ranges of one file are read together if no more than GAP_BYTES lie between them.
GAP_BYTES = 64 << 10
REQUEST_BYTES = 4 << 20
CHUNK_BYTES = 64 << 10
# Bytes of a file whose records one task reads.
SPAN_BYTES = 8 << 20

INDEX = "file string, offset bigint, length bigint, record_id string, record_type string, url string, digest string"
RECORDS = ("record_id string, record_type string, refers_to string, url string, payload_bytes bigint, "
           "payload_digest string, payload binary")
_INDEX_FIELDS = pa.schema([pa.field(name, pa.int64() if kind == "bigint" else pa.string())
                           for name, kind in (part.split() for part in INDEX.split(", "))])
_RECORD_FIELDS = pa.schema([pa.field(name, {"bigint": pa.int64(), "binary": pa.binary()}.get(kind, pa.string()))
                            for name, kind in (part.split() for part in RECORDS.split(", "))])
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _store(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address as Spark writes it, and the path in there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", address))


def record_name(page_id: int | None, digest: str) -> str:
    """Record id of a page; equal only for rows that repeat both page and payload."""
    return f"<urn:page:{'-' if page_id is None else page_id}:{digest[:32]}>"


def page_of(record_id: Column) -> Column:
    """The page_id within a record id."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("bigint")


def _record(page_id, url, payload, digest, size, first, date: str) -> tuple[str, str, bytes]:
    """Id, type and bytes of one WARC record; without a payload it revisits the page ``first``."""
    kind, name = "response" if payload is not None else "revisit", record_name(page_id, digest)
    head = {"WARC-Type": kind, "WARC-Record-ID": name, "WARC-Date": date,
            "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7F]", lambda c: f"%{ord(c[0]):02X}", url)
    if payload is None:
        head |= {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": record_name(first, digest)}
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head["Content-Length"] = str(len(answer) + len(payload or b""))
    lines = "".join(f"{key}: {value}\r\n" for key, value in head.items())
    return name, kind, b"".join((f"WARC/1.1\r\n{lines}\r\n".encode(), answer, payload or b"", b"\r\n\r\n"))


def _fields(head: bytes) -> dict[str, str]:
    """Named fields of a header, in lower case."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def parsed(raw: bytes) -> dict:
    """One record, packed or not, as a row of RECORDS."""
    data = gzip.decompress(raw) if raw[:2] == b"\x1f\x8b" else raw
    head, _, rest = data.partition(b"\r\n\r\n")
    named = _fields(head)
    body = rest[:int(named["content-length"])]
    kind = named["warc-type"]
    size, digest = len(body), named.get("warc-payload-digest", "").rpartition(":")[2] or None
    if named.get("content-type", "").startswith("application/http"):
        answer, _, body = body.partition(b"\r\n\r\n")
        size = len(body) if kind != "revisit" else int(_fields(answer).get("content-length", 0))
    if kind != "revisit":
        digest = hashlib.sha256(body).hexdigest()
    return {"record_id": named["warc-record-id"], "record_type": kind, "refers_to": named.get("warc-refers-to"),
            "url": named.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest,
            "payload": None if kind == "revisit" else body}


def _writer(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        store.create_dir(path, recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            rows = []
            for row in zip(*batch.columns):
                if out is None or at >= FILE_BYTES:
                    if out:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                values = [value.as_py() for value in row]
                record_id, kind, record = _record(*values, date)
                packed = gzip.compress(record, 1, mtime=0)
                out.write(packed)
                rows.append({"file": f"{folder}/{name}", "offset": at, "length": len(packed), "record_id": record_id,
                             "record_type": kind, "url": values[1], "digest": values[3]})
                at += len(packed)
            yield pa.RecordBatch.from_pylist(rows, _INDEX_FIELDS)
        if out:
            out.close()
    return write


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every page, and return their index (columns INDEX).

    ``pages`` has page_id, url and html; null html is an empty payload. Of equal
    payloads of at least LEAST_REVISITED bytes, that with the least page_id is
    stored as a response, and the others as revisits of it. A page without an id
    revisits one that has an id; among themselves such pages are all responses,
    as are rows that repeat both id and payload. An empty table gives no files
    and an empty index. Archives and index go to ``folder``, which must be new.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    key = F.concat_ws("/", F.col("page_id").cast("string"), "digest").alias("doc_id")
    held = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": F.sha2("payload", 256), "size": F.octet_length("payload").cast("bigint")})
    facts = _stored(held.drop("payload"), f"{folder}/facts")
    repeated = facts.where(F.col("size") >= LEAST_REVISITED).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1 and first is not null")
    repeated = _stored(repeated.drop("copies"), f"{folder}/repeated")
    later = F.col("page_id").isNull() | (F.col("page_id") > F.col("first"))
    revisits = _stored(facts.join(repeated, "digest").where(later), f"{folder}/revisits")
    # Only pages that may be revisits are shuffled.
    responses = without(held.select("*", key), revisits.select(key))
    fields = ("page_id", "url", "payload", "digest", "size", "first")
    records = responses.withColumn("first", F.lit(None).cast("bigint")).select(*fields).unionAll(
        revisits.withColumn("payload", F.lit(None).cast("binary")).select(*fields))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return _stored(records.mapInArrow(_writer(f"{folder}/archives", date), INDEX), f"{folder}/index")


def _members(source: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and the first bytes of each gzip member of a file."""
    start = at = 0
    unpack, first = zlib.decompressobj(31), b""
    data = source.read(CHUNK_BYTES)
    while data:
        out = unpack.decompress(data)
        first = first if len(first) >= CHUNK_BYTES else first + out[:CHUNK_BYTES]
        left = unpack.unused_data
        at += len(data) - len(left)
        if unpack.eof:
            yield start, at - start, first
            start, unpack, first = at, zlib.decompressobj(31), b""
        data = left or source.read(CHUNK_BYTES)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.column(0).to_pylist():
            store, path = _store(file)
            rows = []
            with store.open_input_stream(path, compression=None) as source:
                for offset, length, first in _members(source):
                    named = _fields(first.partition(b"\r\n\r\n")[0])
                    rows.append({"file": file, "offset": offset, "length": length,
                                 "record_id": named.get("warc-record-id"), "record_type": named.get("warc-type"),
                                 "url": named.get("warc-target-uri"),
                                 "digest": named.get("warc-payload-digest", "").rpartition(":")[2] or None})
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, _INDEX_FIELDS)
                        rows = []
            yield pa.RecordBatch.from_pylist(rows, _INDEX_FIELDS)


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Index of all ``*.warc.gz`` files below a folder, for archives that came without one.

    One task scans a file from end to end, as packed records can't be found otherwise.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.warc.gz").load(folder).select("path"))
    return files.repartition(F.col("path")).mapInArrow(_scan, INDEX)


def _requests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Sorted byte ranges, those that lie close together in one list."""
    file, ranges = None, []
    for batch in batches:
        for name, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
            near = ranges and name == file and offset - sum(ranges[-1]) <= GAP_BYTES
            if ranges and not (near and offset + length - ranges[0][0] <= REQUEST_BYTES):
                yield file, ranges
                ranges = []
            file = name
            ranges.append((offset, length))
    if ranges:
        yield file, ranges


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    opened, source = None, None
    for file, ranges in _requests(batches):
        if file != opened:
            if source:
                source.close()
            store, path = _store(file)
            opened, source = file, store.open_input_file(path)
        start = ranges[0][0]
        data = source.read_at(sum(ranges[-1]) - start, start)
        yield pa.RecordBatch.from_pylist(
            [parsed(data[offset - start:offset - start + length]) for offset, length in ranges], _RECORD_FIELDS)
    if source:
        source.close()


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` names (columns RECORDS), read by byte ranges.

    Size and digest are those of the whole payload: taken from the bytes read
    for responses, and from the header for revisits, whose payload is null. A row
    that names a record twice gives it twice; an empty index gives no rows.
    """
    span = F.floor(F.col("offset") / SPAN_BYTES)
    # Index rows are short, so tasks are dealt by the bytes that they will read.
    total = index.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    return (index.select("file", "offset", "length").repartition(1 + total // SPAN_BYTES, "file", span)
            .sortWithinPartitions("file", "offset").mapInArrow(_fetch, RECORDS))

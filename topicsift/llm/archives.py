"""Web archives (WARC 1.1) written in order, in shards, and read back.

Records are sorted by id.  The range of ids is halved wherever it holds too
many bytes, so the ranges follow from the data alone and the same pages give
the same files.  One task writes a range; it starts a new file when the
compressed size reaches the limit.  A file is written under a temporary name
and renamed when complete, and the manifest, written last, lists the files
that count.  A task that runs again after a lost executor replaces its files
by equal ones, and files of a run without a manifest are never read.

Archives are opened through ``pyarrow.fs``, which knows shared disks, HDFS
(with libhdfs) and the usual object stores.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicsift.llm.extendible import build_directory, in_hash_order, locate
from topicsift.session import checkpoint_root, fresh_folder
from topicsift.sources.tables import read_table

RANGE_BYTES = 128 << 20  # payload bytes of one task
FILE_BYTES = 32 << 20  # compressed bytes of one file
CAPTURED = "1970-01-01T00:00:00Z"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _name(record_id: int | None) -> str:
    return f"<urn:page:{'' if record_id is None else record_id}>"


def _record(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member of its own, without a time stamp."""
    lines = ["WARC/1.1", *[f"{k}: {v}" for k, v in headers.items()], f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n", mtime=0)


def page_record(record_id: int | None, url: str | None, payload: bytes, refers_to: int | None, captured: str) -> bytes:
    """A response with its payload, or a revisit, which names the record that has the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _name(record_id),
        "WARC-Date": captured,
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
    }
    if url is not None:
        headers["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        headers |= {"WARC-Refers-To": _name(refers_to), "WARC-Profile": _REVISIT}
    return _record(headers, block)


class _Files:
    """The files of one range: temporary while open, renamed when closed."""

    def __init__(self, folder: str, limit: int):
        self.store, self.path = fs.FileSystem.from_uri(folder)
        self.limit, self.out, self.range, self.number = limit, None, None, 0

    def add(self, at: int, record: bytes):
        if self.out and (at != self.range or self.size + len(record) > self.limit):
            yield self.close()
        if not self.out:
            self.number = self.number + 1 if at == self.range else 0
            self.range, self.size, self.records = at, 0, 0
            self.name = f"pages-{at:019d}-{self.number:05d}.warc.gz"
            self.temporary = f"{self.path}/.{uuid.uuid4().hex}.part"
            self.out = self.store.open_output_stream(self.temporary, compression=None)
            self._write(_record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:file:{self.name}>", "WARC-Date": CAPTURED}, b""))
        self._write(record)
        self.records += 1

    def _write(self, record: bytes) -> None:
        self.out.write(record)
        self.size += len(record)

    def close(self) -> tuple[str, int, int]:
        self.out.close()
        self.out = None
        self.store.move(self.temporary, f"{self.path}/{self.name}")
        return self.name, self.records, self.size

    def drop(self) -> None:
        if self.out:
            self.out.close()
            self.store.delete_file(self.temporary)


def _payload(payload_col: str) -> Column:
    return F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary")


def _in_order(pages: DataFrame, range_bytes: int) -> tuple[DataFrame, int]:
    """Add ``range``, the number of the id range a page is written in; and the number of ranges."""
    ends = pages.agg(F.min("id").alias("low"), F.max("id").alias("high")).first()
    low, high = ends["low"] or 0, ends["high"] or 0
    left = 64 - max(1, (high - low).bit_length())
    order = F.shiftleft(F.coalesce(F.col("id"), F.lit(low)) - F.lit(low), left)
    sizes = pages.select(order.alias("order"), "bytes").checkpoint()
    directory = build_directory(sizes, "order", "bytes", range_bytes)
    ranks = in_hash_order(directory)
    return locate(pages, order, ranks, "_node", range=ranks).drop("_node"), len(ranks)


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    range_bytes: int = RANGE_BYTES,
    file_bytes: int = FILE_BYTES,
    captured: str = CAPTURED,
) -> DataFrame:
    """Write one record per row of ``pages`` to ``folder``; returns the manifest: file, records, bytes.

    Ids are whole numbers.  Of rows with equal payloads the one with the
    largest id holds it and the others are revisits.  A null payload counts
    as empty, a null url gives no target, and a row without an id is written
    first in order.  Repeated rows are all written; those that repeat the
    largest id all hold the payload.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    payload = _payload(payload_col)
    keyed = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(url_col).cast("string").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
        F.octet_length(payload).cast("long").alias("bytes"),
    )
    ranged, ranges = _in_order(keyed, range_bytes)
    small = ranged.select("range", "id", "digest").checkpoint()
    holders = small.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    revisits = small.join(holders.where("n > 1 AND refers_to IS NOT NULL"), "digest").where("NOT id <=> refers_to").distinct()
    # A revisit note sorts right before the pages it is about, so the payloads are shuffled only once.
    notes = revisits.select("range", "id", "digest", "refers_to", F.lit(0).alias("page"))
    rows = ranged.drop("bytes").withColumn("page", F.lit(1)).unionByName(notes, allowMissingColumns=True)

    def write(batches):
        files = _Files(folder, file_bytes)
        done, note = [], None
        try:
            for batch in batches:
                for at, record_id, digest, url, payload, refers_to, page in zip(*(c.to_pylist() for c in batch.columns)):
                    if not page:
                        note = (record_id, digest, refers_to)
                        continue
                    known = note[2] if note and note[:2] == (record_id, digest) else None
                    done += files.add(at, page_record(record_id, url, payload, known, captured))
            if files.out:
                done.append(files.close())
        finally:
            files.drop()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["file", "records", "bytes"])

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    (
        rows.select("range", "id", "digest", "url", "payload", "refers_to", "page")
        .repartitionById(ranges, F.col("range").cast("int"))
        .sortWithinPartitions("range", "id", "digest", "page", "url")
        .mapInArrow(write, "file string, records long, bytes long")
        .write.parquet(f"{folder}/manifest")
    )
    return spark.read.parquet(f"{folder}/manifest")


def _headers(lines: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := lines.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def read_records(stream):
    """Records of one archive: ``(headers, length of the payload, payload)``; checks every digest."""
    archive = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while archive.readline():
        headers = _headers(archive)
        block = archive.read(int(headers["content-length"]))
        archive.read(4)
        if headers["warc-type"] == "warcinfo":
            continue
        http = io.BytesIO(block)
        http.readline()
        length = int(_headers(http)["content-length"])
        payload = http.read() if headers["warc-type"] == "response" else None
        if _digest(block) != headers["warc-block-digest"] or payload is not None and _digest(payload) != headers["warc-payload-digest"]:
            raise ValueError(f"record {headers['warc-record-id']} is damaged")
        yield headers, length, payload


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Records of the archives that the manifest of ``folder`` lists.

    ``id, url, record_type, payload_bytes, payload_digest, refers_to`` and,
    if asked for, ``payload`` (null for revisits).
    """
    listed = spark.read.parquet(f"{folder}/manifest").select("file")

    def number(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def read(batches):
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.column(0).to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{path}/{file}", compression=None) as stream:
                    for headers, length, payload in read_records(stream):
                        digest = headers["warc-payload-digest"].removeprefix("sha1:")
                        target, refers_to = headers.get("warc-target-uri"), number(headers.get("warc-refers-to"))
                        rows.append((number(headers["warc-record-id"]), target, headers["warc-type"], length, digest, refers_to, payload if payloads else None))
                        size += 200 + len(payload or b"") * payloads
                        if size > 8 << 20:
                            yield _batch(rows)
                            rows, size = [], 0
                if rows:
                    yield _batch(rows)

    schema = "id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
    records = listed.repartition(max(1, listed.count())).mapInArrow(read, schema)
    return records if payloads else records.drop("payload")


_RECORD = pa.schema(
    [("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64())]
    + [("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), _RECORD)], schema=_RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all ``pages`` and list the records read back from the files."""
    folder = fresh_folder(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder, payloads=False).withColumnRenamed("id", "page_id").drop("url")

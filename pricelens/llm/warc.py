"""Write web pages as WARC archives in parallel, and read them back.

Pages are range-sorted by id, so archives hold consecutive ids and a task
writes its records in one pass.  A new file starts once the current one has
reached a compressed size.  Files get their final name only when complete, and
readers see only files listed in the manifest, so the leftovers of lost tasks
do no harm and a task that runs again replaces its own files.

A page whose payload another page with a smaller id already holds becomes a
``revisit`` record, which refers to that page and carries no payload.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.exact_dedup import combine, salt
from pricelens.runtime import checkpoint_dir, materialize

#: Payloads shorter than this are always stored.
LEAST_REVISIT_BYTES = 100
FILE_BYTES = 256 << 20

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_MANIFEST = "path string, first_id bigint, last_id bigint, records bigint, bytes bigint, sha256 string"
_RECORD = "page_id bigint, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder) if ":" in folder else f"file://{folder}")


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record with all its headers."""
    body = _HTTP.format(len(payload)).encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~') if url else f'urn:page:{page_id}'}",
            "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha256:{digest}",
            f"WARC-Block-Digest: sha256:{hashlib.sha256(body).hexdigest()}", f"Content-Length: {len(body)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


class _Archive:
    """One file being written: a temporary name until it is complete."""

    def __init__(self, folder: str, name: str):
        self.store, base = _store(folder)
        self.path, self.temporary = f"{base}/{name}", f"{base}/_{uuid.uuid4().hex}.tmp"
        self.out = self.store.open_output_stream(self.temporary, compression=None)
        self.digest, self.ids, self.records, self.bytes = hashlib.sha256(), [], 0, 0

    def add(self, page_id: int, data: bytes) -> None:
        packer = zlib.compressobj(2, zlib.DEFLATED, 31)
        member = packer.compress(data) + packer.flush()
        self.out.write(member)
        self.digest.update(member)
        self.ids = [*self.ids[:1], page_id]
        self.records, self.bytes = self.records + 1, self.bytes + len(member)

    def commit(self) -> tuple:
        self.out.close()
        self.store.move(self.temporary, self.path)
        return self.path.rpartition("/")[2], self.ids[0], self.ids[-1], self.records, self.bytes, self.digest.hexdigest()


def write_warc(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives in a new folder; returns the manifest.

    ``folder`` is a path or URI every executor can write to.  Null pages are
    stored as empty ones, a null address as ``urn:page:<id>``.  Every row gets
    a record; rows that share an id are stored one after the other.  Further
    columns are ignored.  An empty table gives an empty manifest.
    """
    store, base = _store(folder)
    store.create_dir(base, recursive=True)
    rows = pages.select(F.col("page_id").alias("_id"), "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    digests = rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).select(
        "_id", F.unhex(F.sha2("payload", 256)).alias("digest"), salt(F.col("_id")).alias("_salt"))
    again = digests.join(combine(digests, "digest").where("group_size > 1"), ["digest", "_salt"]).where("_id > keep_id")
    nothing = F.lit(None)
    marked = again.select("_id", F.lit(0).alias("part"), nothing.cast("string").alias("url"),
                          F.col("digest").alias("payload"), F.col("keep_id").alias("refers_to")).unionByName(
        rows.select("_id", F.lit(1).alias("part"), "url", "payload", nothing.cast("bigint").alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, files, done, first_copy = None, 0, [], {}
        for batch in batches:
            for page_id, part, url, payload, refers_to in zip(*(column for column in batch.columns)):
                page_id, payload = page_id.as_py(), payload.as_py()
                if part.as_py() == 0:
                    first_copy = {k: v for k, v in first_copy.items() if k[0] == page_id}
                    first_copy[page_id, payload] = refers_to.as_py()
                    continue
                digest = hashlib.sha256(payload)
                if archive is None:
                    archive = _Archive(folder, f"pages-{TaskContext.get().partitionId():06d}-{files:05d}.warc.gz")
                    files += 1
                archive.add(page_id, record(page_id, url.as_py(), payload, digest.hexdigest(),
                                            first_copy.get((page_id, digest.digest())), date))
                if archive.bytes >= file_bytes:
                    done.append(archive.commit())
                    archive = None
        if archive is not None:
            done.append(archive.commit())
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)] if done else
                                         [pa.array([], t) for t in (pa.string(), *[pa.int64()] * 4, pa.string())],
                                         names=["path", "first_id", "last_id", "records", "bytes", "sha256"])

    ordered = marked.repartitionByRange("_id").sortWithinPartitions("_id", "part", "url", "payload")
    return materialize(ordered.mapInArrow(write, _MANIFEST), "warc-manifest")


def _records(store: fs.FileSystem, path: str) -> Iterator[tuple]:
    with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as lines:
        while lines.readline():
            head = {}
            while (line := lines.readline().strip()):
                name, _, value = line.decode().partition(": ")
                head[name] = value
            body = lines.read(int(head["Content-Length"]))
            lines.read(4)
            http, _, payload = body.partition(b"\r\n\r\n")
            size = int(re.search(rb"Content-Length: (\d+)", http)[1])
            refers_to = re.search(r"-?\d+|$", head.get("WARC-Refers-To", ""))[0]
            digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
            if not refers_to and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
                raise ValueError(f"damaged record {head['WARC-Record-ID']} in {path}")
            yield (int(re.search(r"-?\d+", head["WARC-Record-ID"])[0]), head["WARC-Type"],
                   int(refers_to) if refers_to else None, size, digest)


def read_warc(manifest: DataFrame, folder: str) -> DataFrame:
    """The records of the archives a manifest lists, payload digests checked.

    Returns ``page_id, record_type, refers_to, payload_bytes, payload_digest``;
    size and digest are those of the full payload, for revisits too.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        names = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"]
        for batch in batches:
            for name in batch.column(0).to_pylist():
                found = []
                for found_record in _records(store, f"{base}/{name}"):
                    found.append(found_record)
                    if len(found) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names=names)
                        found = []
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names=names)

    return manifest.select("path").repartition(max(1, manifest.count())).mapInArrow(read, _RECORD)


def archive_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages below the checkpoint folder and report what the archives hold."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    manifest = write_warc(spark.read.parquet(f"{tables}/pages.parquet"), folder)
    return read_warc(manifest, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

"""Web archives: a deterministic, sharded WARC writer and its reader.

Pages are dealt into ranges of page ids of about equal size, cut at quantiles of
the ids, and sorted, so the same table always gives the same files. A task writes
one range, each file under a
temporary name and renames it when complete; the manifest, written last, names
the files that count. Files of lost or repeated tasks are in no manifest.
Folders may be on any store that pyarrow opens by its address.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_BYTES = 64 << 20
REVISIT_BYTES = 1000
DATE = "2024-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RANGE_BYTES = 4 * FILE_BYTES
_LEAST_RANGES, _MOST_RANGES = 32, 8192
# About how many page ids, chosen by hash, decide where ranges are cut.
_SAMPLED_IDS = 1 << 18


def _record(page: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {DATE}",
            f"WARC-Target-URI: {quote(url or 'urn:page:unknown', safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _File:
    """One archive file, visible under its own name only once it is complete."""

    def __init__(self, folder: str, name: str):
        self.store, base = fs.FileSystem.from_uri(folder)
        self.store.create_dir(base, recursive=True)
        self.name, self.path, self.temporary = name, f"{base}/{name}", f"{base}/.{name}.{uuid.uuid4().hex}"
        self.out, self.size, self.records = self.store.open_output_stream(self.temporary, compression=None), 0, 0

    def write(self, record: bytes) -> None:
        packed = gzip.compress(record, 6, mtime=0)
        self.out.write(packed)
        self.size += len(packed)
        self.records += 1

    def commit(self) -> tuple[str, int, int]:
        self.out.close()
        self.store.move(self.temporary, self.path)
        return self.name, self.records, self.size


def _write(folder: str, file_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple[str, int, int]] = []
        file, span, number, page, revisits = None, None, 0, None, {}
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("range", "page_id", "digest", "url", "payload", "refers_to"))):
                part, own, digest, url, payload, refers_to = (x.as_py() for x in row)
                if own != page:
                    page, revisits = own, {}
                if payload is None:  # says which earlier record the page's payload repeats
                    revisits[digest] = refers_to
                    continue
                if file and (part != span or file.size >= file_bytes):
                    done.append(file.commit())
                    file, number = None, number + 1 if part == span else 0
                if not file:
                    span, file = part, _File(folder, f"pages-{part:06d}-{number:05d}.warc.gz")
                file.write(_record(own, url, payload, revisits.get(digest)))
        if file:
            done.append(file.commit())
        columns = list(zip(*done)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))],
                                         names=["file", "records", "bytes"])

    return write


def _with_range(rows: DataFrame, cuts: list[float], loose: int) -> DataFrame:
    """Number the range of each page; those without an id go to ``loose`` further ranges by their content."""
    edges = [float("-inf"), *(cuts or [0.0]), float("inf")]
    found = Bucketizer(splits=edges, inputCol="page_id", outputCol="range", handleInvalid="keep").transform(rows)
    spread = F.lit(len(edges) - 1) + F.pmod(F.xxhash64("digest", "url"), F.lit(loose))
    return found.withColumn("range", F.when(F.col("page_id").isNull(), spread).otherwise(F.col("range")).cast("int"))


def _cuts(sized: DataFrame, range_bytes: int) -> tuple[list[float], int]:
    """Page ids that cut the table into ranges of about equal bytes, and the number of ranges for pages without an id."""
    absent = F.col("page_id").isNull()
    rows, total, loose = sized.agg(F.count("*"), F.sum("n"), F.sum(F.when(absent, F.col("n")))).first()
    target = max(1, min(range_bytes, (total or 0) // _LEAST_RANGES), (total or 0) // _MOST_RANGES)
    ranges = -(-((total or 0) - (loose or 0)) // target)
    sample = sized.where(~absent & (F.pmod(F.xxhash64("page_id"), F.lit(max(1, rows // _SAMPLED_IDS))) == 0))
    shares = [k / ranges for k in range(1, ranges)]
    found = sample.agg(F.percentile("page_id", shares, F.col("n") + 1)).first()[0] if shares else None
    return sorted(set(found or [])), max(1, -(-(loose or 0) // target))


def write_warc(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> None:
    """Write a WARC record per row of ``pages`` (page_id, url, html) below ``folder``.

    Of pages with equal payloads of at least ``REVISIT_BYTES``, those with the
    largest page_id are response records and the others revisit it. A null html is
    an empty payload; repeated rows get a record each; a page without an id is a
    response with an empty id. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    slim = pages.select(F.col("page_id").cast("long"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("n"))
    cuts, loose = _cuts(slim, _RANGE_BYTES)
    large = slim.where(F.col("n") >= REVISIT_BYTES)
    last = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    revisits = large.join(last, "digest").where("page_id < refers_to").select(
        "page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "digest", "refers_to")
    both = rows.withColumn("refers_to", F.lit(None).cast("long")).unionByName(revisits)
    dealt = (_with_range(both, cuts, loose).repartitionById(max(1, len(cuts)) + 1 + loose, "range")
             .sortWithinPartitions("range", "page_id", F.col("payload").isNotNull(), "digest", "url"))
    (dealt.select("range", "page_id", "digest", "url", "payload", "refers_to")
     .mapInArrow(_write(f"{folder}/files", file_bytes), "file string, records long, bytes long")
     .write.parquet(f"{folder}/manifest"))


def _fields(lines: list[bytes]) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.decode().partition(":") for x in lines)}


def _block(stream) -> list[bytes]:
    return list(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))


def _records(stream) -> Iterator[tuple]:
    while stream.readline():
        head = _fields(_block(stream))
        body = stream.read(int(head["content-length"]))
        stream.read(4)
        http, _, payload = body.partition(b"\r\n\r\n")
        size, kind = int(_fields(http.split(b"\r\n")[1:])["content-length"]), head["warc-type"]
        digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
        if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"record {head['warc-record-id']} does not match its digest")
        page, refers_to = (head.get(k, "").removeprefix("<urn:page:").rstrip(">") for k in ("warc-record-id", "warc-refers-to"))
        yield (int(page) if page else None, head["warc-target-uri"], size, digest, kind,
               int(refers_to) if refers_to else None, payload if kind == "response" else None)


_READ = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                   ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                   ("payload", pa.binary())])


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the files in the manifest, digests verified.

    payload is null for revisits, and for all records if ``payloads`` is false.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(f"{folder}/files")
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with store.open_input_stream(f"{base}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    held, size = [], 0
                    for record in _records(stream):
                        held.append(record if payloads else (*record[:-1], None))
                        size += record[2]
                        if size >= 4 << 20:
                            yield _batch(held)
                            held, size = [], 0
                    if held:
                        yield _batch(held)

    # A fixed number of partitions: the list of files is tiny and would be joined into one task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return spark.read.parquet(f"{folder}/manifest").select("file").repartition(tasks, "file").mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, payload binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _READ.types)], schema=_READ)

"""WARC archives of web pages: a deterministic, sharded writer and a reader.

Records are range-sorted by page id between splitters that a size-weighted sample
gives, so the same pages always give the same files.  Each range rolls to a new file by compressed
size.  A file is written under a temporary name and renamed when complete; the
manifest, written last, lists the files that count, so a stopped or repeated task
leaves nothing half-done behind.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.sharding import weighted_splitters
from shelfcast.llm.stored import stored
from shelfcast.session import broadcast_if_small

ROLL_BYTES = 64_000_000
#: Bytes that one range holds, about: a 64th of all, but at least and at most so many ...
LEAST_RANGE, MOST_RANGE = 16_000_000, 256_000_000
#: ... while there are no more ranges than this.
RANGES = 20_000
#: Bytes that a record takes beside its payload, about.
HEADER_BYTES = 500
SAMPLES_PER_RANGE = 32
READ_BYTES = 1 << 20
#: Payload bytes that the reader hands on at once, but for a single larger record.
BATCH_BYTES = 8_000_000

_MANIFEST = "file string, records bigint, file_bytes bigint, first_id bigint, last_id bigint"


def _place(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder named by a path or URI."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def _record(page_id: int | None, url: str | None, payload: bytes, size: int, sha: str, refers_to: int | None, date: str) -> bytes:
    """One archive record.  A revisit keeps the HTTP headers, size and digest and leaves out the payload."""
    digest = base64.b32encode(bytes.fromhex(sha)).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if refers_to is not None:
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Writer:
    """Files of one range, each renamed when it is complete."""

    def __init__(self, folder: str, part: int, roll_bytes: int) -> None:
        self.system, self.folder = _place(folder)
        self.part, self.roll_bytes, self.number, self.out = part, roll_bytes, 0, None

    def add(self, page_id: int | None, record: bytes) -> Iterator[tuple]:
        if self.out is None:
            self.temporary = f"{self.folder}/.{self.part:06d}-{self.number:05d}-{uuid.uuid4().hex}.tmp"
            self.out, self.size, self.ids = self.system.open_output_stream(self.temporary), 0, []
        packed = zlib.compressobj(6, zlib.DEFLATED, 31)  # a gzip member for each record, without a time in it
        member = packed.compress(record) + packed.flush()
        self.out.write(member)
        self.size += len(member)
        self.ids = [self.ids[0] if self.ids else page_id, page_id, (self.ids[2] if self.ids else 0) + 1]
        if self.size >= self.roll_bytes:
            yield self.close()

    def close(self) -> tuple:
        name = f"pages-{self.part:06d}-{self.number:05d}.warc.gz"
        self.out.close()
        self.system.move(self.temporary, f"{self.folder}/{name}")
        self.out, self.number = None, self.number + 1
        return name, self.ids[2], self.size, self.ids[0], self.ids[1]


def _write(folder: str, roll_bytes: int, date: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        writer = None
        for batch in batches:
            for part, page_id, url, payload, *rest in zip(*batch.columns, strict=True):
                if writer is None or writer.part != part.as_py():
                    if writer is not None and writer.out is not None:
                        done.append(writer.close())
                    writer = _Writer(folder, part.as_py(), roll_bytes)
                record = _record(page_id.as_py(), url.as_py(), (payload.as_py() or "").encode(), *(x.as_py() for x in rest), date)
                done += writer.add(page_id.as_py(), record)
        if writer is not None and writer.out is not None:
            done.append(writer.close())
        if done:
            names = ["file", "records", "file_bytes", "first_id", "last_id"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string() if k == 0 else pa.int64()) for k, c in enumerate(zip(*done, strict=True))], names)

    return run


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    least_revisit_bytes: int = 0,
    roll_bytes: int = ROLL_BYTES,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write a record for every page into ``folder``, a new folder, and return the manifest.

    Of pages with equal payloads of at least ``least_revisit_bytes`` UTF-8 bytes, the
    one with the largest id is a response and the others are revisits of it.  A null
    payload is empty, a null url is left out, and a page without an id is a response
    of its own.  ``folder`` must be on storage that all executors share.  ``date`` is
    written into every record, so that equal pages give equal files.
    """
    spark = pages.sparkSession
    pages = pages.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(url_column).alias("url"),
        F.coalesce(payload_column, F.lit("")).alias("payload"),
    )
    pages = pages.withColumns({"size": F.octet_length("payload"), "sha": F.sha1(F.col("payload").cast("binary"))})
    # Pages without an id are spread over all ranges.
    pages = pages.withColumn("key", F.coalesce("id", F.xxhash64("sha", "url")))
    sums = stored(pages.select("id", "key", "size", "sha"), "payload-sums")
    equal = sums.where((F.col("size") >= least_revisit_bytes) & F.col("id").isNotNull())
    responses = equal.groupBy("sha").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = equal.join(responses, "sha").where("id != refers_to").select("id", "sha", "refers_to").distinct()
    revisits = broadcast_if_small(stored(revisits, "revisits"))

    kept = F.when(F.col("refers_to").isNull(), F.col("size")).otherwise(0) + HEADER_BYTES
    weights = stored(sums.join(revisits, ["id", "sha"], "left").select("key", F.xxhash64("sha").alias("tie"), kept.cast("long").alias("size")), "record-sizes")
    total = weights.agg(F.sum("size")).first()[0] or 0
    parts = max(1, -(-total // max(LEAST_RANGE, min(MOST_RANGE, total // 64), total // RANGES)))
    splitters = weighted_splitters(weights, total, parts, SAMPLES_PER_RANGE)

    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splitters, keys.to_numpy(), "right").astype(np.int32))

    system, path = _place(folder)
    system.create_dir(path)
    written = (
        pages.join(revisits, ["id", "sha"], "left")  # an id may have several payloads
        .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
        .withColumn("part", range_of("key"))
        .repartitionById(parts, "part")
        .sortWithinPartitions("part", "key", "url", "sha")
        .select("part", "id", "url", "payload", "size", "sha", "refers_to")
        .mapInArrow(_write(folder, roll_bytes, date), _MANIFEST)
    )
    written.write.parquet(f"{folder}/manifest")
    return spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def _members(source) -> Iterator[bytes]:
    """The unpacked gzip members of a stream, one at a time."""
    packed, parts, raw = zlib.decompressobj(31), [], b""
    while raw or (raw := source.read(READ_BYTES)):
        parts.append(packed.decompress(raw))
        raw = packed.unused_data
        if packed.eof:
            yield b"".join(parts)
            packed, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("an archive ends inside a record")


def _page(headers: dict[str, str], name: str) -> int | None:
    value = headers.get(name, "").removeprefix("<urn:page:").removesuffix(">")
    return int(value) if value else None


def parse_record(record: bytes) -> dict:
    """Fields of one record; its digests are checked against what it holds."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
    whole = {headers["WARC-Block-Digest"]: block} | ({f"sha1:{digest}": payload} if kind == "response" else {})
    if any(f"sha1:{base64.b32encode(hashlib.sha1(x).digest()).decode()}" != said for said, x in whole.items()):
        raise ValueError(f"a digest of record {headers['WARC-Record-ID']} doesn't match")
    return {
        "id": _page(headers, "WARC-Record-ID"),
        "record_type": kind,
        "url": headers.get("WARC-Target-URI"),
        "refers_to": _page(headers, "WARC-Refers-To"),
        "payload_digest": digest,
        "payload_bytes": int(dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:])["Content-Length"]),
        "payload": payload if kind == "response" else None,
    }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives that the manifest of ``folder`` lists, a task for each few files.

    A revisit has no payload of its own; its size and digest are those of the page it
    refers to.
    """
    schema = pa.schema(
        [("id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.int64())]
        + [("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _place(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                held, size = [], 0
                with system.open_input_stream(f"{path}/{name}", compression=None) as source:
                    for member in _members(source):
                        held.append(parse_record(member))
                        size += len(member)
                        if size > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    files = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest").select("file")
    tasks = max(1, files.count())
    return files.repartition(tasks).mapInArrow(
        run, "id bigint, record_type string, url string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"
    )

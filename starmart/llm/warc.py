"""Web archives written in shards that depend only on the pages.

Pages are ordered by id and cut into ranges at ids picked by a hash, so the same pages always give
the same ranges, whatever the cluster.  One task writes a range, and starts a new file whenever
the compressed size reaches the limit.  Headers, record ids and digests are made anew from the
page.  Of pages with equal payloads, the one with the smallest id is a response record and the
others are revisits that refer to it.

Files are written under temporary names and renamed when complete; the manifest lists the files
that count, so a task that runs twice leaves an unlisted file at most.

Defined cases: a null payload is empty, a null url becomes ``about:blank``, pages without an id
come first, and a page with payload and id of an earlier one is a revisit of it.  An empty table
gives an empty manifest.  Columns other than ``page_id``, ``url`` and ``html`` are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import saved

FILE_BYTES = 256 << 20
GZIP_LEVEL = 5
DATE = "2027-01-01T00:00:00Z"
#: Ids looked at for each cut between ranges, on average.
SAMPLED = 64
MANIFEST = "file string, range int, part int, records long, bytes long"
ROWS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, digest: str, copy: int = 0) -> str:
    """An id that another record can name without having seen this one."""
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}{f':{copy}' if copy else ''}>"


def record(own_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record, compressed on its own.  A revisit keeps the response's headers, not its payload."""
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else "about:blank"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: {own_id}", f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}", "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{digest_of(block)}",
    ]
    if refers_to:
        head += [f"WARC-Refers-To: {refers_to}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(GZIP_LEVEL, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


class Archives:
    """Writes the files of one task, a new one for each range and whenever a file is full."""

    def __init__(self, folder: str, file_bytes: int):
        self.fs, self.folder = pyarrow.fs.FileSystem.from_uri(folder)
        self.file_bytes = file_bytes
        self.done: list[dict] = []
        self.now: dict | None = None

    def add(self, range_: int, packed: bytes) -> None:
        now = self.now
        if now is None or range_ != now["range"] or now["bytes"] + len(packed) > self.file_bytes:
            self.close()
            part = now["part"] + 1 if now and range_ == now["range"] else 0
            name = f"pages-{range_:06d}-{part:04d}-{uuid.uuid4().hex[:8]}.warc.gz"
            self.out = self.fs.open_output_stream(f"{self.folder}/.{name}.partial")
            self.now = {"file": name, "range": range_, "part": part, "records": 0, "bytes": 0}
        self.out.write(packed)
        self.now["records"] += 1
        self.now["bytes"] += len(packed)

    def close(self) -> None:
        if self.now:
            self.out.close()
            self.fs.move(f"{self.folder}/.{self.now['file']}.partial", f"{self.folder}/{self.now['file']}")
            self.done.append(self.now)
            self.now = None


def with_ranges(pages: DataFrame, ranges: int) -> DataFrame:
    """Add ``range``: nearly equal runs of ids, cut at ids that a hash picks, so that reruns agree.

    The ids brought to the driver are about ``SAMPLED`` for each range, however many pages there are.
    """
    every = max(1, pages.count() // (SAMPLED * ranges))
    picked = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).select("page_id").distinct().orderBy("page_id")
    ids = [float(r[0]) for r in picked.collect() if r[0] is not None]
    cuts = sorted({ids[k * len(ids) // ranges] for k in range(1, ranges)}) if ids else []
    splits = [float("-inf"), *(cuts or [0.0]), float("inf")]
    as_double = pages.withColumn("_id", F.coalesce(F.col("page_id").cast("double"), F.lit(float("-inf"))))
    placed = Bucketizer(splits=splits, inputCol="_id", outputCol="_range").transform(as_double)
    return placed.withColumn("range", F.col("_range").cast("int")).drop("_id", "_range")


def write_archives(pages: DataFrame, folder: str, ranges: int, file_bytes: int = FILE_BYTES, date: str = DATE) -> DataFrame:
    """Write every page under ``folder`` and return the manifest of its files."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    clean = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("html"))
    shared = saved(
        clean.groupBy(F.sha1("html").alias("sha1")).agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1 and first is not null").drop("n"),
        "shared-payloads",
    )
    hashed = with_ranges(clean, ranges).withColumn("_sha1", F.sha1("html"))
    joined = hashed.join(shared, F.col("_sha1") == F.col("sha1"), "left").select(
        "range", "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    )
    fs, path = pyarrow.fs.FileSystem.from_uri(folder)
    fs.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Archives(folder, file_bytes)
        last_id: int | None = None
        copies: Counter[str] = Counter()
        for batch in batches:
            for range_, page_id, url, html, first in zip(*(c.to_pylist() for c in batch.columns)):
                payload = html.encode()
                digest = digest_of(payload)
                if page_id is None or page_id != last_id:  # rows that share an id are neighbours
                    if page_id is not None or last_id is not None:
                        copies.clear()
                    last_id = page_id
                copy = copies[digest]
                copies[digest] += 1
                first = page_id if first is None and copy else first
                refers_to = None if first is None else record_id(first, digest)
                out.add(range_, record(record_id(page_id, digest, copy), url, payload, digest, refers_to, date))
        out.close()
        if out.done:
            yield pa.RecordBatch.from_pandas(pd.DataFrame(out.done).astype({"range": "int32", "part": "int32"}), preserve_index=False)

    ordered = joined.repartitionByRange(ranges, "range").sortWithinPartitions("range", "page_id", "url", F.xxhash64("html"))
    return saved(ordered.mapInArrow(write, MANIFEST), "warc-manifest")


def records_of(stream) -> Iterator[bytes]:
    """The records of a gzip stream that has one member for each."""
    data = b""
    while data or (data := stream.read(1 << 20)):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data if unpacker.eof else stream.read(1 << 20)
            if not data and not unpacker.eof:
                raise ValueError("the archive ends within a record")
        yield b"".join(parts)


def parse(packed: bytes) -> dict:
    """What a record says of its page; digests are computed again and compared."""
    head, _, rest = packed.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if fields["WARC-Block-Digest"] != f"sha1:{digest_of(block)}" or response and digest_of(payload) != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    page = lambda name: int(text) if (text := fields[name].split(":")[2]) else None
    return {
        "page_id": page("WARC-Record-ID"), "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
        "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": None if response else page("WARC-Refers-To"),
    }


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """One row for each record of the files in the manifest."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, path = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["file"]:
                with fs.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    found = pd.DataFrame(map(parse, records_of(stream)))
                yield found.astype({"page_id": "Int64", "refers_to": "Int64"})

    return manifest.select("file").repartitionByRange(max(1, manifest.count()), "file").mapInPandas(read, ROWS)

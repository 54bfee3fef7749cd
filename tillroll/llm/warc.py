"""Web archives: WARC records in ZIP packages, written and read in parallel.

A package is a ZIP file whose members are stored, not compressed: the archive
`archive/data.warc.gz`, in which each record is a gzip member of its own, and
the index `indexes/index.cdxj`, which has each record's place in the archive.
As members are stored, a record lies at a known place of the package: a reader
needs the ZIP directory and the index, and then fetches just the bytes of the
records it wants, without extracting anything.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import Scratch, filesystem

ARCHIVE = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"
#: A package is closed when its archive has grown to this size.
PACKAGE_BYTES = 1 << 30
#: Neighbouring records are fetched together up to this size.
READ_BYTES = 8 << 20
LEVEL = 4
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PACKAGES = "path string, n_records long"
PLACES = "path string, offset long, length long, record_id string, url string"
RECORDS = "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def digest_name(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def record_bytes(record_id: str, url: str | None, date: str, payload: bytes | None, size: int, digest: str, refers_to: str | None) -> bytes:
    """A response record, or without a payload a revisit of the record `refers_to`."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=_URL_SAFE)}")
    if refers_to:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <{refers_to}>"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


_URL_SAFE = "!#$%&'()*+,/:;=?@[]~-._"


class PackageWriter:
    """Writes one package to a binary stream; holds the index lines."""

    def __init__(self, stream, date: str):
        self.stream, self.date, self.lines, self.at = stream, date, [], 0
        self.package = zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED)
        self.archive = self.package.open(ARCHIVE, "w", force_zip64=True)

    def add(self, record_id: str, url: str | None, record: bytes) -> None:
        squeeze = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
        data = squeeze.compress(record) + squeeze.flush()
        self.archive.write(data)
        place = {"id": record_id, "url": url, "offset": self.at, "length": len(data), "filename": ARCHIVE.rpartition("/")[2]}
        stamp = "".join(filter(str.isdigit, self.date))
        self.lines.append(f"{quote(url or '-', safe=_URL_SAFE)} {stamp} {json.dumps(place)}\n")
        self.at += len(data)

    def close(self) -> None:
        self.archive.close()
        with self.package.open(INDEX, "w", force_zip64=True) as index:
            for line in sorted(self.lines):
                index.write(line.encode())
        self.package.close()
        self.stream.close()


@dataclass
class Member:
    method: int
    size: int
    header: int


class ZipDirectory:
    """Members of a ZIP or ZIP64 file, found by reading its end and its central directory."""

    def __init__(self, stream):
        self.stream = stream
        size = stream.seek(0, 2)
        tail_at = max(0, size - 22 - 0xFFFF)
        tail = self._read(tail_at, size - tail_at)
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError("not a ZIP file")
        n_members, length, start = struct.unpack_from("<HII", tail, end + 10)
        # Files with many members or beyond 4 GiB have a second, wider end record, named by a locator before this one.
        if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
            wide = self._read(struct.unpack_from("<Q", tail, end - 12)[0], 56)
            n_members, length, start = struct.unpack_from("<QQQ", wide, 32)
        self.members = dict(self._entries(self._read(start, length), n_members))

    def _read(self, at: int, size: int) -> bytes:
        self.stream.seek(at)
        return self.stream.read(size)

    @staticmethod
    def _entries(directory: bytes, n_members: int) -> Iterator[tuple[str, Member]]:
        at = 0
        for _ in range(n_members):
            method, = struct.unpack_from("<H", directory, at + 10)
            packed, size, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
            header, = struct.unpack_from("<I", directory, at + 42)
            name = directory[at + 46 : at + 46 + name_size].decode()
            extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
            while len(extra) >= 4:
                kind, length = struct.unpack_from("<HH", extra)
                if kind == 1:  # ZIP64: 8 bytes for each field above that is all ones, in this order
                    wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                    size = next(wide) if size == 0xFFFFFFFF else size
                    packed = next(wide) if packed == 0xFFFFFFFF else packed
                    header = next(wide) if header == 0xFFFFFFFF else header
                extra = extra[4 + length :]
            yield name, Member(method, packed, header)
            at += 46 + name_size + extra_size + comment_size

    def data(self, name: str) -> tuple[int, int]:
        """Offset and size of a stored member's bytes in the file."""
        member = self.members[name]
        if member.method != zipfile.ZIP_STORED:
            raise ValueError(f"{name} is compressed, so its records cannot be read by range")
        name_size, extra_size = struct.unpack_from("<HH", self._read(member.header, 30), 26)
        return member.header + 30 + name_size + extra_size, member.size

    def read(self, name: str) -> bytes:
        return self._read(*self.data(name))


def parse_record(data: bytes, with_payload: bool) -> dict:
    """A row of RECORDS from a record's gzip member. The payload of a response must match its digest."""
    record = zlib.decompress(data, 31)
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), len(payload)
    if fields["WARC-Type"] == "response":
        if digest_name(hashlib.sha1(payload).digest()) != digest:
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    else:
        size = next(int(line.partition(b":")[2]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    return {
        "record_id": fields["WARC-Record-ID"][1:-1], "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": fields["WARC-Refers-To"][1:-1] if "WARC-Refers-To" in fields else None,
        "payload_bytes": size, "payload_digest": digest, "payload": payload if with_payload and fields["WARC-Type"] == "response" else None,
    }


def write_packages(pages: DataFrame, folder: str, tmp: Scratch, date: str = "2000-01-01T00:00:00Z", min_revisit_bytes: int = 0, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Archive every page under `folder` and return the packages, one row each (`path`, `n_records`).

    `pages` needs `page_id`, `url` and `html`; other columns are ignored. Of
    pages with the same payload of at least `min_revisit_bytes` bytes, the one
    with the largest `page_id` is stored and the others refer to it. A null
    page is an empty one. Rows that repeat the stored page's `page_id` are
    stored as often. Store the returned table before use: each evaluation
    writes new packages, and only those it names count.
    """
    digests = pages.select("page_id", F.sha1(F.coalesce("html", F.lit(""))).alias("sha1"), F.octet_length(F.coalesce("html", F.lit(""))).alias("bytes"))
    repeated = digests.where(F.col("bytes") >= min_revisit_bytes).groupBy("sha1").agg(F.count("*").alias("n"), F.max("page_id").cast("long").alias("stored_id"))
    # Written first, so that the join knows its size and moves no pages when few repeat.
    repeated = tmp.keep(repeated.where("n > 1").drop("n"), "repeated-payloads")
    marked = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.sha1("html"))
    marked = marked.join(repeated, "sha1", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = filesystem(folder)
        files.create_dir(root, recursive=True)
        writer = name = None
        done = []
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("page_id", "url", "sha1", "stored_id")]
            for page_id, url, sha1, stored_id, html in zip(*columns, batch["html"]):
                if writer is None:
                    name = f"{uuid.uuid4().hex}.wacz"
                    writer = PackageWriter(files.open_output_stream(f"{root}/{name}"), date)
                payload = html.as_py().encode()
                refers_to = f"urn:page:{stored_id}" if stored_id is not None and stored_id != page_id else None
                record = record_bytes(f"urn:page:{page_id}", url, date, None if refers_to else payload, len(payload), digest_name(bytes.fromhex(sha1)), refers_to)
                writer.add(f"urn:page:{page_id}", url, record)
                if writer.at >= package_bytes:
                    writer.close()
                    done.append((name, len(writer.lines)))
                    writer = None
        if writer is not None:
            writer.close()
            done.append((name, len(writer.lines)))
        if done:
            yield pa.record_batch({"path": [d[0] for d in done], "n_records": [d[1] for d in done]})

    return marked.select("page_id", "url", "html", "sha1", "stored_id").mapInArrow(write, PACKAGES)


def locate_records(packages: DataFrame, folder: str) -> DataFrame:
    """Place of every record within its package, from the packages' directories and indexes."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = filesystem(folder)
        for batch in batches:
            for path in batch["path"].to_pylist():
                with files.open_input_file(f"{root}/{path}") as stream:
                    directory = ZipDirectory(stream)
                    start, _ = directory.data(ARCHIVE)
                    places = [json.loads(line.split(b" ", 2)[2]) for line in directory.read(INDEX).splitlines()]
                for at in range(0, len(places), 10_000):
                    some = places[at : at + 10_000]
                    yield pa.record_batch({
                        "path": [path] * len(some), "offset": [start + p["offset"] for p in some], "length": [p["length"] for p in some],
                        "record_id": [p["id"] for p in some], "url": pa.array([p["url"] for p in some], pa.string()),
                    })

    return packages.select("path").mapInArrow(locate, PLACES)


def read_records(places: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records at `places`, which may be any selection of the located ones; only their bytes are read."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = filesystem(folder)
        for batch in batches:
            for path, at, sizes in _stretches(zip(*[batch[c].to_pylist() for c in ("path", "offset", "length")])):
                with files.open_input_file(f"{root}/{path}") as stream:
                    data = stream.read_at(sum(sizes), at)
                rows, begin = [], 0
                for size in sizes:
                    rows.append(parse_record(data[begin : begin + size], with_payload))
                    begin += size
                yield pa.RecordBatch.from_pylist(rows, _RECORD_TYPES)

    stretch = F.floor(F.col("offset") / (8 * READ_BYTES))
    near = places.select("path", "offset", "length").repartition("path", stretch).sortWithinPartitions("path", "offset")
    return near.mapInArrow(read, RECORDS)


_RECORD_TYPES = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]]) for c in RECORDS.split(", ")])


def _stretches(places: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, int, list[int]]]:
    """Join records that follow each other: (path, offset, lengths)."""
    path, start, sizes = None, 0, []
    for name, at, size in places:
        if sizes and (name != path or at != start + sum(sizes) or sum(sizes) + size > READ_BYTES or len(sizes) >= 500):
            yield path, start, sizes
            sizes = []
        if not sizes:
            path, start = name, at
        sizes.append(size)
    if sizes:
        yield path, start, sizes

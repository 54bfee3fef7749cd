"""Token files: blocks of ids stored as compressed byte or bit planes.

A file holds documents' ids in order, cut into blocks of a fixed number of
ids. Of each block all lowest bytes (or bits) stand together, then all next
ones, and so on; each such plane is compressed with zstandard. A plane of high
bytes is nearly constant, so the planes shrink more than the ids would.

Layout: the planes of all blocks; the compressed index; the index's length in
8 bytes; 8 bytes that name the format. The index is JSON with the plane width,
each block's offset, number of ids and plane lengths, and the offsets of the
compressed lists of document ids and lengths. A reader can fetch any range of
ids by reading the blocks that cover it.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import Scratch, filesystem
from tillroll.llm.tokens import default_tokenizer, text_encoder

MAGIC = b"PLANES01"
BLOCK_IDS = 1 << 16
#: Bits of a plane: 8 for byte planes, 1 for bit planes.
PLANE_BITS = 8
LEVEL = 3

MANIFEST = "first_doc_id long, path string, n_docs long, n_tokens long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def split_planes(ids: np.ndarray, plane_bits: int = PLANE_BITS) -> list[bytes]:
    """Planes of a block from the lowest to the highest that has a set bit."""
    if plane_bits == 8:
        planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
        return [p.tobytes() for p in planes[: max(1, -(-int(ids.max()).bit_length() // 8))]]
    return [np.packbits((ids >> bit) & 1 != 0).tobytes() for bit in range(max(1, int(ids.max()).bit_length()))]


def join_planes(planes: list[bytes], n_ids: int, plane_bits: int = PLANE_BITS) -> np.ndarray:
    ids = np.zeros(n_ids, np.uint32)
    for nth, plane in enumerate(planes):
        values = np.frombuffer(plane, np.uint8)
        if plane_bits == 1:
            values = np.unpackbits(values, count=n_ids)
        ids |= values.astype(np.uint32) << np.uint32(nth * plane_bits)
    return ids


class TokenFileWriter:
    """Writes one file to a binary stream; holds one block of ids."""

    def __init__(self, stream, block_ids: int = BLOCK_IDS, plane_bits: int = PLANE_BITS):
        self.stream, self.block_ids, self.plane_bits = stream, block_ids, plane_bits
        self.pack = zstandard.ZstdCompressor(level=LEVEL).compress
        self.waiting, self.n_waiting, self.at = [], 0, 0
        self.blocks, self.doc_ids, self.lengths = [], [], []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= self.block_ids:
            joined = np.concatenate(self.waiting)
            whole = len(joined) // self.block_ids * self.block_ids
            for i in range(0, whole, self.block_ids):
                self._block(joined[i : i + self.block_ids])
            self.waiting, self.n_waiting = [joined[whole:]], len(joined) - whole

    def _write(self, data: bytes) -> int:
        self.stream.write(data)
        self.at += len(data)
        return len(data)

    def _block(self, ids: np.ndarray) -> None:
        at = self.at
        self.blocks.append([at, len(ids), *[self._write(self.pack(p)) for p in split_planes(ids, self.plane_bits)]])

    def close(self) -> int:
        """Write what is left and the index; returns the number of ids."""
        if self.n_waiting:
            self._block(np.concatenate(self.waiting))
        lists = [self.at, *[self._write(self.pack(np.array(x, "<i8").tobytes())) for x in (self.doc_ids, self.lengths)]]
        index = {"plane_bits": self.plane_bits, "blocks": self.blocks, "documents": lists}
        size = self._write(self.pack(json.dumps(index).encode()))
        self._write(size.to_bytes(8, "little") + MAGIC)
        self.stream.close()
        return sum(self.lengths)


class TokenFile:
    """Reads a token file from a seekable binary stream."""

    def __init__(self, stream):
        self.stream, self.unpack = stream, zstandard.ZstdDecompressor().decompress
        end = stream.seek(0, 2) - 16
        tail = self._read(end, 16)
        if tail[8:] != MAGIC:
            raise ValueError("not a token file")
        size = int.from_bytes(tail[:8], "little")
        index = json.loads(self.unpack(self._read(end - size, size)))
        self.plane_bits, self.blocks = index["plane_bits"], index["blocks"]
        at, ids_size, lengths_size = index["documents"]
        self.doc_ids = np.frombuffer(self.unpack(self._read(at, ids_size)), "<i8")
        self.lengths = np.frombuffer(self.unpack(self._read(at + ids_size, lengths_size)), "<i8")

    def _read(self, at: int, size: int) -> bytes:
        self.stream.seek(at)
        return self.stream.read(size)

    def block(self, nth: int) -> np.ndarray:
        at, n_ids, *sizes = self.blocks[nth]
        data, planes = self._read(at, sum(sizes)), []
        for size in sizes:
            planes.append(self.unpack(data[:size]))
            data = data[size:]
        return join_planes(planes, n_ids, self.plane_bits)

    def documents(self) -> Iterator[tuple[int, np.ndarray]]:
        """(doc_id, ids) in file order; holds the ids of one block and one document."""
        nth, rest = 0, np.zeros(0, np.uint32)
        for doc_id, length in zip(self.doc_ids.tolist(), self.lengths.tolist()):
            parts = [rest[:length]]
            missing = length - len(parts[0])
            rest = rest[length:]
            while missing:
                rest, nth = self.block(nth), nth + 1
                parts.append(rest[:missing])
                missing, rest = missing - len(parts[-1]), rest[missing:]
            yield doc_id, parts[0] if len(parts) == 1 else np.concatenate(parts)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 0, block_ids: int = BLOCK_IDS, plane_bits: int = PLANE_BITS) -> DataFrame:
    """Encode whole texts in ascending `doc_id` order into token files under `folder`.

    `docs` needs `doc_id` and `text`; other columns are ignored. Null and empty
    texts hold `end_id` alone, and repeated rows are written as often as they
    occur. Returns a manifest, one row per file, whose order by `first_doc_id`
    is the order of the ids. A file's name is never used twice, so one left by
    a lost task does no harm: only files in the manifest count. Store the
    manifest before use, as each evaluation writes files anew.
    """
    tokenizer = tokenizer or default_tokenizer()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, path = text_encoder(tokenizer), None, None
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                if writer is None:
                    files, root = filesystem(folder)
                    files.create_dir(root, recursive=True)
                    path = f"{root}/{uuid.uuid4().hex}.planes"
                    writer = TokenFileWriter(files.open_output_stream(path), block_ids, plane_bits)
                writer.add(doc_id, np.frombuffer(encoder.encode(text.as_py()) + end, encoder.dtype))
        if writer is not None:
            n_tokens = writer.close()
            yield pa.record_batch({"first_doc_id": writer.doc_ids[:1], "path": [path.rpartition("/")[2]], "n_docs": [len(writer.doc_ids)], "n_tokens": [n_tokens]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(write, MANIFEST)


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Position, length and checksum of every document's ids, read from the files of a manifest."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = filesystem(folder)
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                with files.open_input_file(f"{root}/{path}") as stream:
                    file = TokenFile(stream)
                    sums = [zlib.crc32(ids.astype("<u4").tobytes()) for _, ids in file.documents()]
                    starts = start + np.cumsum(file.lengths) - file.lengths
                    yield pa.record_batch({"doc_id": file.doc_ids, "start": starts, "n_tokens": file.lengths, "ids_crc32": sums})

    # One row per file.
    earlier = Window.orderBy("first_doc_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("path", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("start"))
    return placed.repartition(max(1, manifest.count())).mapInArrow(read, DOCUMENTS)


def token_positions(docs: DataFrame, tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """Write `docs` as token files and return what reading them back gives, one row per document."""
    with Scratch(docs.sparkSession, "token-files") as tmp:
        folder = f"{tmp.root}/steps/files"
        manifest = tmp.keep(write_token_files(docs, folder, tokenizer, end_id), "manifest")
        return tmp.result(read_token_files(manifest, folder))

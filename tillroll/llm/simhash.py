"""Near-duplicate documents by SimHash, matched through Golay-code hashing.

A fingerprint of 64 bits is cut into three segments. If two fingerprints differ
in at most two bits, then for one of three ordered pairs of segments the first
is equal and the second differs in at most one bit. The binary Golay code
absorbs that bit: every 23-bit word decodes to exactly one of 4096 codewords,
and decoding all words within one bit of a segment gives at most six of them,
among which is the codeword of any segment one bit away. So one fingerprint
offers a single home key per pair of segments, the other probes with up to six,
an equi-join finds every link, and the bit count of the difference verifies it.

Fingerprints that crowd a key, as in a large group of near copies, would meet in
quadratically many pairs. They are linked through the words within one bit of
them instead: two fingerprints share such a word exactly if they differ in at
most two bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.storage import Scratch

SEED = 42
SHINGLE_WORDS = 3
#: Bits in which linked fingerprints may differ; the keys below are made for this distance.
MAX_DISTANCE = 2
#: Home fingerprints of a key beyond which its members are linked through shared neighbour words.
CROWD = 32

#: Offset and width of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: For each key: the segment that must be equal and the one that may differ in a bit.
PAIRS = ((0, 1), (1, 2), (2, 0))
#: Generator polynomial of the (23, 12) Golay code.
GENERATOR = 0b110001110101


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: each bit is that of most of its shingles' hashes; 0 without words."""
    words = (text or "").encode().lower().split()  # of bytes, `lower` changes A-Z only and `split` cuts at ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts, shingle_ends = [0, *ends], ends[shingle_words - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts, shingle_ends)], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


def _decoder() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of single bits, and the error of up to three bits that each remainder stands for."""
    bits = np.array([_remainder(1 << b) for b in range(23)])
    errors = np.zeros(1 << 11, np.int64)
    for n in (1, 2, 3):
        for flipped in combinations(range(23), n):
            errors[np.bitwise_xor.reduce(bits[list(flipped)])] = sum(1 << b for b in flipped)
    return bits, errors


_BITS, _ERRORS = _decoder()


def golay_index(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword nearest to each 23-bit word."""
    left = np.zeros(words.shape, np.int64)
    for b in range(23):
        left ^= (words >> b & 1) * _BITS[b]
    return (words ^ _ERRORS[left]) >> 11


def _segments(prints: np.ndarray) -> list[np.ndarray]:
    words = prints.view(np.uint64)
    return [(words >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Home keys (a row per fingerprint), and probe keys with the index of their fingerprint."""
    segments, homes, probes, owners = _segments(prints), [], [], []
    for nth, (equal, near) in enumerate(PAIRS):
        key = (nth << 22 | segments[equal]) << 12
        homes.append(key | golay_index(segments[near]))
        around = segments[near][:, None] ^ np.array([0, *(1 << b for b in range(SEGMENTS[near][1]))])
        codes = np.sort(golay_index(around), axis=1)
        new = np.ones(codes.shape, bool)
        new[:, 1:] = codes[:, 1:] != codes[:, :-1]
        probes.append((key[:, None] | codes)[new])
        owners.append(np.nonzero(new)[0])
    return np.stack(homes, 1), np.concatenate(probes), np.concatenate(owners)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (doc_id, print) for all whole texts."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "print": pa.array(prints, pa.int64())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, print long")


def _keyed(prints: DataFrame) -> DataFrame:
    """Rows (key, print, home): a fingerprint's home keys and the keys that it probes."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["print"].to_numpy()
            if len(own):
                homes, probes, owners = golay_keys(own)
                yield pa.record_batch({
                    "key": np.concatenate([homes.ravel(), probes]),
                    "print": np.concatenate([np.repeat(own, homes.shape[1]), own[owners]]),
                    "home": np.arange(homes.size + len(probes)) < homes.size,
                })

    return prints.select("print").mapInArrow(keys, "key long, print long, home boolean")


def fingerprint_links(prints: DataFrame, tmp: Scratch, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints in `prints` exactly as all links of at most MAX_DISTANCE bits would."""
    keyed = tmp.keep(_keyed(prints), "keys")
    # Every home key is also probed by its own fingerprint; a key matters if another one probes it too.
    counts = keyed.groupBy("key").agg(F.count_if("home").alias("homes"), F.count_if(~F.col("home")).alias("probes"))
    shared = tmp.keep(keyed.join(counts.where("homes > 0 and probes > 1"), "key"), "shared-keys")
    tmp.drop("keys")
    calm = shared.where(F.col("probes") <= crowd)
    homes = calm.where("home").select("key", F.col("print").alias("a"))
    probes = calm.where("not home").select("key", F.col("print").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE
    pairs = homes.join(probes, "key").where((F.col("a") != F.col("b")) & near).select("a", "b")
    return pairs.union(_crowd_links(shared.where(F.col("probes") > crowd).select("print").distinct()))


def _crowd_links(prints: DataFrame) -> DataFrame:
    """Link the fingerprints around each word, at most 65, to the smallest of them."""
    flips = F.array(*[F.lit(f).cast("long") for f in (0, *(1 << b for b in range(63)), -(1 << 63))])
    around = prints.select("print", F.explode(F.transform(flips, lambda f: F.col("print").bitwiseXOR(f))).alias("word"))
    met = around.groupBy("word").agg(F.collect_set("print").alias("met")).where("size(met) > 1")
    return met.select(F.explode("met").alias("a"), F.array_min("met").alias("b")).where("a != b")


def near_duplicates(docs: DataFrame, tmp: Scratch, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (doc_id, print, component_id): each document's group of near-duplicates.

    Documents are linked if their fingerprints differ in at most MAX_DISTANCE
    bits; `component_id` is the smallest `doc_id` that links reach. `docs` needs
    `doc_id` and `text`; other columns are ignored. Null and blank texts have
    the fingerprint 0 and are near-duplicates of each other. There is one row
    per input row; an empty table gives an empty result.
    """
    printed = tmp.keep(fingerprints(docs, shingle_words), "prints")
    smallest = tmp.keep(printed.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-prints")
    components = connected_components(fingerprint_links(smallest, tmp), tmp)
    grouped = smallest.join(components, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("component", "print").alias("root"))
    roots = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return printed.join(grouped.join(roots, "root").select("print", "component_id"), "print").select("doc_id", "print", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of `docs` without near-duplicates: of each group the document with the smallest `doc_id` stays.

    Repeated rows of that document count as near-duplicates of each other: one
    stays. Rows without a `doc_id` are not compared and all stay.
    """
    spark = docs.sparkSession
    known = docs.where("doc_id is not null")
    with Scratch(docs.sparkSession, "near-duplicates") as tmp:
        groups = near_duplicates(known, tmp, shingle_words).groupBy("doc_id").agg(F.count("*").alias("rows"), F.max("component_id").alias("first"))
        # Only documents that go or repeat, written first: the join knows its size and moves no texts when they are few.
        changed = tmp.result(groups.where("rows > 1 or doc_id != first").select(F.col("doc_id").alias("changed_id"), (F.col("doc_id") == F.col("first")).alias("stays")))
    single = docs.join(changed, docs["doc_id"].cast("long") == changed["changed_id"], "left_anti")
    repeated = changed.where("stays")
    if repeated.isEmpty():
        return single
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.struct("*").alias("row")).join(repeated, F.col("id") == F.col("changed_id"))
    return single.union(rows.groupBy("id").agg(F.first("row").alias("row")).select("row.*"))

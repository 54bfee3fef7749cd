"""Runs of words that repeat with a fixed period, as in looped or stuck text.

A run is a stretch of words with smallest period q, at least two periods long,
that cannot be extended. Its first word starts two suffixes of the text that lie
q words apart and share all but the first q words of the run. So suffixes are
united into classes by decreasing length of their common prefix, and two
positions that become neighbours in a class, at a distance of at most that
length, are the seed of a run.

Each text is searched by itself, so the texts spread over the tasks as they are.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import compress, count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of the shortest run.
MIN_LENGTH = 12


def _may_repeat(ids: np.ndarray, length: int) -> bool:
    """False if all stretches of `length` words differ."""
    if len(ids) <= length:
        return False
    n = len(ids) - length + 1
    hashes = np.zeros(n, np.uint64)
    for at in range(length):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + ids[at : at + n].astype(np.uint64) + np.uint64(1)
    hashes.sort()
    return bool((hashes[1:] == hashes[:-1]).any())


def sorted_suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in order, and the length of the common prefix of each with the next."""
    n = len(ids)
    ranks = [np.append(np.unique(ids, return_inverse=True)[1] + 1, 0).astype(np.int32)]  # of stretches of 1, 2, 4, ... words
    while True:
        rank, width = ranks[-1], 1 << (len(ranks) - 1)
        key = rank[:n].astype(np.int64) * (n + 2)
        key[: max(0, n - width)] += rank[width:n]
        order = np.argsort(key, kind="stable")
        new = np.ones(n, np.int32)
        new[1:] = key[order[1:]] != key[order[:-1]]
        following = np.zeros(n + 1, np.int32)
        following[order] = np.cumsum(new)
        if new.all():
            break
        ranks.append(following)
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        equal = (ranks[level][a] == ranks[level][b]) & (np.maximum(a, b) + (1 << level) <= n)
        step = np.where(equal, 1 << level, 0)
        common += step
        a, b = a + step, b + step
    return order, common


def find_runs(ids: np.ndarray, min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of at least `min_length` words, in order; `ids` tells the words apart."""
    shortest = -(-min_length // 2)  # two suffixes at the start of a run share at least half of it
    if not _may_repeat(ids, shortest):
        return []
    order, common = sorted_suffixes(ids)
    near = np.flatnonzero(common >= shortest)
    near = near[np.argsort(-common[near], kind="stable")]
    words, n = ids.tolist(), len(ids)
    members: dict[int, list[int]] = {}  # positions of a class in order, under the class's root
    root: dict[int, int] = {}

    def find(at: int) -> int:
        top = at
        while (up := root.setdefault(top, top)) != top:
            top = up
        while root[at] != top:
            root[at], at = top, root[at]
        return top

    runs = set()
    for length, pairs in groupby(zip(common[near].tolist(), order[near].tolist(), order[near + 1].tolist()), key=lambda pair: pair[0]):
        joined = []
        for _, a, b in pairs:
            a, b = find(a), find(b)
            small, large = sorted((members.pop(a, None) or [a], members.pop(b, None) or [b]), key=len)
            for at in small:
                insort(large, at)
            joined += small
            root[a] = b
            members[b] = large
        for at in joined:
            around = members[find(at)]
            place = bisect_left(around, at)
            for first, second in zip(around[max(0, place - 1) : place + 1], around[max(1, place) : place + 2]):
                period = second - first
                is_seed = period <= length and period + length >= min_length
                # Neighbours of old share more than `length` words; a run that goes on to the left has its seed there.
                ends = second + length == n or words[first + length] != words[second + length]
                if is_seed and ends and (first == 0 or words[first - 1] != words[second - 1]):
                    runs.add((first, period + length, period))
    return sorted(runs)


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> Iterator[str]:
    """The words without those that some run repeats: of each run its first period stays."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return compress(words, (np.cumsum(change[:-1]) == 0).tolist())


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Rows (doc_id, runs, collapsed), one for each row of `docs`.

    `runs` lists the start, length and period of every run of at least
    `min_length` words, by start, then period. `collapsed` is the text without
    the words that runs repeat, joined by single spaces. `docs` needs `doc_id`
    and `text`; other columns are ignored. Null and blank texts have no runs and
    an empty `collapsed`; ids may be null or repeat.
    """
    run = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for text in batch["text"]:
                words = (text.as_py() or "").encode().split()
                known: dict[bytes, int] = {}
                runs = find_runs(np.fromiter(map(known.setdefault, words, count()), np.int64, len(words)), min_length)
                found.append([dict(zip(("start", "length", "period"), one)) for one in runs])
                texts.append(b" ".join(collapsed(words, runs) if runs else words))
            yield pa.record_batch({"doc_id": batch["doc_id"], "runs": pa.array(found, pa.list_(run)), "collapsed": pa.array(texts, pa.string())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def run_summary(found: DataFrame) -> DataFrame:
    """Number of runs, the longest run, and digests of all runs and of the collapsed text, for rows of `periodic_runs`."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )

"""Packing documents into fixed-length sequences with a controlled source mixture.

Sources are queues served by deficit round-robin. In each round, one window
long, every queue earns its share of the window; it sends whole quanta of
tokens and carries what it has earned but not sent into the next round. The
amount a queue has sent by any round therefore has a closed form, so every task
can place its own documents without waiting for the windows before them, and
deficits carry over partitions as they do over windows. Only the very last
sequence has padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import Scratch
from tillroll.llm.tokens import default_tokenizer, text_encoder

WINDOW = 2048
#: Tokens a queue sends at least, so that scarce sources are not cut into single tokens.
QUANTUM = 64
#: Queues at most. If there are more sources, the smallest share a tenth of the queues.
MAX_QUEUES = 1000
#: Cells of the rounds x queues tables that a task holds at once.
CELLS = 2_000_000

ENCODED = "doc_id long, queue string, part int, start long, n_tokens long, ids binary"
PIECES = "doc_id long, queue string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Schedule:
    """How many tokens each queue has sent after any number of rounds.

    `sizes` are the queues' tokens, `weights` their target shares (by default
    their sizes, so that all run dry together). When a queue is empty the
    others share its part by weight, so shares are constant between such moments.
    """

    def __init__(self, sizes: np.ndarray, weights: np.ndarray | None = None, window: int = WINDOW, quantum: int = QUANTUM):
        self.sizes, self.window, self.quantum = np.asarray(sizes, np.int64), window, quantum
        self.total = int(self.sizes.sum())
        self.rounds = -(-self.total // window)
        left = self.sizes.astype(float)
        share = left.copy() if weights is None else np.where(self.sizes > 0, np.asarray(weights, float), 0.0)
        if self.total and (share[self.sizes > 0] <= 0).any():
            raise ValueError("every source that has tokens needs a positive weight")
        times, sent = [0.0], [np.zeros(len(left))]
        while share.sum() > 0:
            rate = share / share.sum()
            step = np.min(np.divide(left, rate, out=np.full(len(left), np.inf), where=rate > 0))
            left = np.maximum(0.0, left - rate * step)
            done = (share > 0) & (left <= 1e-9 * self.sizes + 1e-6)
            left[done], share[done] = 0.0, 0.0
            times.append(times[-1] + step)
            sent.append(self.sizes - left)
        self.times, self.earned = np.array(times), np.array(sent)

    def sent(self, rounds: np.ndarray, queue: np.ndarray) -> np.ndarray:
        """Tokens that `queue` has sent after `rounds` rounds; the arguments are broadcast."""
        time = rounds.astype(float) * self.window
        phase = np.clip(np.searchsorted(self.times, time, "right") - 1, 0, len(self.times) - 2)
        part = np.minimum(1.0, (time - self.times[phase]) / (self.times[phase + 1] - self.times[phase]))
        earned = self.earned[phase, queue] + (self.earned[phase + 1, queue] - self.earned[phase, queue]) * part
        size = self.sizes[queue]
        whole = np.minimum(np.floor(earned / self.quantum).astype(np.int64) * self.quantum, size)
        return np.where((rounds >= self.rounds) | (earned >= size), size, whole)

    def round_of(self, queue: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """The round in which each queue's sent tokens reach `upto`."""
        found = np.zeros(len(queue), np.int64)
        for q in np.unique(queue):
            own = queue == q
            found[own] = np.interp(upto[own], self.earned[:, q], self.times) / self.window
        found = np.clip(found, 0, self.rounds - 1)
        while (late := (found > 0) & (self.sent(found, queue) >= upto)).any():
            found[late] -= 1
        while (early := self.sent(found + 1, queue) < upto).any():
            found[early] += 1
        return found

    def place(self, queue: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Position among all tokens of each queue's token `begin`; it and the rest of its quantum stand side by side."""
        upto = np.minimum((begin // self.quantum + 1) * self.quantum, self.sizes[queue])
        rounds, row = np.unique(self.round_of(queue, upto), return_inverse=True)
        every = np.arange(len(self.sizes))[None, :]
        before = self.sent(rounds[:, None], every)
        served = np.cumsum(self.sent(rounds[:, None] + 1, every) - before, axis=1)
        earlier = np.where(queue > 0, served[row, queue - 1], 0)
        return before.sum(1)[row] + earlier + begin - before[row, queue]


def _source_name(docs: DataFrame) -> Column:
    return F.coalesce(F.concat(F.lit("="), docs["source"].cast("string")), F.lit("null"))


def queue_names(docs: DataFrame, max_queues: int = MAX_QUEUES) -> Column:
    """Queue of each document: its source, or a shared queue for the smallest of more than `max_queues` sources."""
    source = _source_name(docs)
    if docs.select("source").distinct().count() <= max_queues:
        return source
    shared = max(1, max_queues // 10)
    sizes = docs.groupBy(source.alias("name")).agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size"))
    largest = [r.name for r in sizes.orderBy(F.desc("size"), "name").limit(max_queues - shared).collect()]
    return F.when(source.isin(largest), source).otherwise(F.concat(F.lit("#"), F.pmod(F.xxhash64(source), F.lit(shared))))


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int, queue: Column) -> DataFrame:
    """Ids of every document and where its task has it in the document's queue."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, filled = text_encoder(tokenizer), TaskContext.get().partitionId(), {}
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                queues = rows["queue"].to_pylist()
                ids = [encoder.encode(text) + end for text in rows["text"].to_pylist()]
                sizes = [len(x) // encoder.dtype.itemsize for x in ids]
                starts = []
                for queue, size in zip(queues, sizes):
                    starts.append(filled.get(queue, 0))
                    filled[queue] = starts[-1] + size
                yield pa.record_batch({"doc_id": rows["doc_id"], "queue": rows["queue"], "part": pa.array([part] * len(ids), pa.int32()), "start": starts, "n_tokens": sizes, "ids": ids})

    return docs.select(F.col("doc_id").cast("long"), queue.alias("queue"), "text").mapInArrow(encode, ENCODED)


def _cut(queue: np.ndarray, start: np.ndarray, size: np.ndarray, schedule: Schedule) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of documents that lie at `start` in their queues: (document, length, position), in order."""
    quantum, window = schedule.quantum, schedule.window
    n_cuts = (start + size - 1) // quantum - start // quantum + 1
    doc = np.repeat(np.arange(len(size)), n_cuts)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(n_cuts) - n_cuts, n_cuts)
    at = (start[doc] // quantum + nth) * quantum
    begin, end = np.maximum(at, start[doc]), np.minimum(at + quantum, (start + size)[doc])
    step = max(1, CELLS // len(schedule.sizes))
    position = np.concatenate([schedule.place(queue[doc[i : i + step]], begin[i : i + step]) for i in range(0, len(doc), step)])
    # A range of at most a window meets one window's end at most: up to two parts each.
    cut = np.minimum(end, begin + window - position % window)
    length = np.stack([cut - begin, end - cut], 1).ravel()
    position = np.stack([position, position + cut - begin], 1).ravel()
    doc, length, position = np.repeat(doc, 2)[length > 0], length[length > 0], position[length > 0]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (position[1:] != (position + length)[:-1]) | (position[1:] % window == 0)
    first = np.flatnonzero(new)
    return doc[first], np.add.reduceat(length, first), position[first]


def pack(
    docs: DataFrame, tmp: Scratch, tokenizer: str | None = None, end_id: int = 1, weights: dict[str | None, float] | None = None,
    window: int = WINDOW, quantum: int = QUANTUM, max_queues: int = MAX_QUEUES,
) -> DataFrame:
    """Pieces of documents placed in sequences of `window` tokens.

    `docs` needs `doc_id`, `text` and `source`; other columns are ignored.
    Every document becomes its ids and `end_id`, so null and empty texts are
    one token. `weights` are target shares by source (null is a source); by
    default each source has its share of the corpus in every window. If there
    are more than `max_queues` sources, the smallest share queues, which have
    the sum of their sources' shares. Returns
    one row per piece: `doc_id`, `queue`, `start` and `length` in the document,
    `doc_tokens`, `sequence_id`, `offset` in the sequence, and `ids` (unsigned
    32-bit little-endian). Repeated rows are packed as often as they occur; an
    empty table gives an empty result. The encoded documents stay in `tmp` as a
    result table, from which the pieces are cut whenever they are read.
    """
    spark, tokenizer = docs.sparkSession, tokenizer or default_tokenizer()
    queue = queue_names(docs, max_queues)
    encoded = tmp.result(encode_documents(docs, tokenizer, end_id, queue))
    parts = encoded.groupBy("queue", "part").agg(F.sum("n_tokens").alias("tokens"))
    queues = sorted(parts.groupBy("queue").agg(F.sum("tokens")).collect())  # at most max_queues rows
    if not queues:
        return spark.createDataFrame([], PIECES)
    shares = None
    if weights is not None:
        named = {"null" if k is None else f"={k}": v for k, v in weights.items()}
        summed = dict.fromkeys((name for name, _ in queues), 0.0)
        for source, name in docs.select(_source_name(docs), queue).distinct().collect():  # as many rows as weights
            summed[name] += named[source]
        shares = np.array(list(summed.values()))
    schedule = Schedule(np.array([n for _, n in queues]), shares, window, quantum)
    numbers = {name: i for i, (name, _) in enumerate(queues)}
    dtype = text_encoder(tokenizer).dtype

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                size = rows["n_tokens"].to_numpy()
                queue = np.array([numbers[q] for q in rows["queue"].to_pylist()])
                doc, length, position = _cut(queue, rows["start"].to_numpy() + rows["base"].to_numpy(), size, schedule)
                # Pieces follow each other as the ids do, so all share one buffer.
                ids = np.frombuffer(b"".join(rows["ids"].to_pylist()), dtype).astype("<u4")
                ends = np.concatenate([[0], np.cumsum(length)])
                begins = np.concatenate([[0], np.cumsum(size)])[:-1]
                cut_ids = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.record_batch({
                    "doc_id": rows["doc_id"].take(pa.array(doc)), "queue": rows["queue"].take(pa.array(doc)), "start": ends[:-1] - begins[doc], "length": length,
                    "doc_tokens": size[doc], "sequence_id": position // window, "offset": position % window, "ids": cut_ids,
                })

    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Written first, so that the join knows how small it is and moves no ids.
    bases = tmp.result(parts.select("queue", "part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base")))
    return encoded.join(bases, ["queue", "part"]).select("doc_id", "queue", "start", "base", "n_tokens", "ids").mapInArrow(place, PIECES)

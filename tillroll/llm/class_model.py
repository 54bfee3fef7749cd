"""Probability of texts under a bigram model of word classes.

Exchange clustering puts words into classes so that the class of a word tells as
much as possible about the class of the next. A text's probability is then the
product of class transitions and of each word's share in its class.

Words that make up a fair share of all text are clustered one by one; there can
only be so many of them, whatever the size of the corpus. Rarer ones are
clustered together with the others of the same ending. Every word keeps a count
of its own, so a text's probability always rests on the exact counts of all its
words: those of frequent words travel with the tasks, the rest are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import Scratch
from tillroll.llm.words import split_words

#: Stands after the last word of a text and before its first; no word is empty.
END = b""
CLASSES = 96
#: Times that every word is offered a better class.
ROUNDS = 4
#: Added to the count of every word, and of one unknown word per class.
UNSEEN = 0.1
#: A word is clustered by itself if it is at least one in so many tokens, so at most so many are.
OWN_SHARE = 1 << 14
#: Endings by which the other words are clustered, and bytes of an ending.
ENDINGS, ENDING_BYTES = 1 << 10, 3
#: Counts of words that are at least one in so many tokens, and no longer than so many bytes, travel with the tasks.
KNOWN_SHARE, KNOWN_BYTES = 1 << 19, 64
#: Distinct words, or pairs of words, that a task counts before it passes the counts on.
MEMORY_WORDS, MEMORY_PAIRS = 500_000, 4_000_000


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, then the end."""
    return [*map(bytes.lower, split_words(text)), END]


class Index(dict):
    """Number of each known word; other words are numbered after them by their endings."""

    def __missing__(self, word: bytes) -> int:
        return len(self) + crc32(word[-ENDING_BYTES:]) % ENDINGS


@dataclass
class ClassModel:
    """A fitted model; `counts` (word, n) covers all words of the training texts."""

    counts: DataFrame
    n_tokens: int
    n_words: int
    index: Index
    classes: np.ndarray  # class of each number that `index` gives
    log_counts: np.ndarray  # log10 of the smoothed count of each known word
    steps: np.ndarray  # log10 of the probability of a class after another, over the smoothed size of the class


def word_counts(docs: DataFrame) -> DataFrame:
    """Rows (word, n) of all distinct tokens in whole texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(tokens(text.as_py()))
                if len(seen) > MEMORY_WORDS:
                    yield pa.record_batch({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pa.record_batch({"word": pa.array(seen, pa.binary()), "n": pa.array(seen.values(), pa.int64())})

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def neighbours(docs: DataFrame, index: Index) -> DataFrame:
    """Rows (unit, next, before): each unit of clustering with the units around it and how often they are there.

    A unit has at most as many neighbours as there are units, so its row stays small.
    """
    n_units = len(index) + ENDINGS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, size = [], 0

        def counted() -> pa.RecordBatch:
            pair, n = np.unique(np.concatenate([np.zeros(0, np.int64), *pairs]), return_counts=True)
            return pa.record_batch({"a": pair // n_units, "b": pair % n_units, "n": n})

        for batch in batches:
            for text in batch["text"]:
                units = np.array([index[word] for word in tokens(text.as_py())])
                pairs.append(np.roll(units, 1) * n_units + units)
                size += len(units)
                if size > MEMORY_PAIRS:
                    yield counted()
                    pairs, size = [], 0
        yield counted()

    pairs = docs.select("text").mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    seen = lambda unit, other, is_next: F.struct(F.col(unit).alias("unit"), F.struct(F.col(other).alias("unit"), "n").alias("other"), F.lit(is_next).alias("is_next"))
    both = pairs.select(F.inline(F.array(seen("a", "b", True), seen("b", "a", False))))
    side = lambda is_next: F.collect_list(F.when(F.col("is_next") == is_next, F.col("other")))
    return both.groupBy("unit").agg(side(True).alias("next"), side(False).alias("before"))


def _around(column: pa.ListArray, row: int) -> tuple[np.ndarray, np.ndarray]:
    others = column[row].values
    return others.field("unit").to_numpy(), others.field("n").to_numpy()


def class_counts(around: DataFrame, classes: np.ndarray, n_classes: int) -> np.ndarray:
    """How often each class follows each other one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((n_classes, n_classes), np.int64)
        for batch in batches:
            for row, unit in enumerate(batch["unit"].to_numpy()):
                others, n = _around(batch["next"], row)
                np.add.at(table[classes[unit]], classes[others], n)
        a, b = table.nonzero()
        yield pa.record_batch({"a": a, "b": b, "n": table[a, b]})

    table = np.zeros((n_classes, n_classes))
    # At most one row for each pair of classes comes back.
    for a, b, n in around.select("unit", "next").mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n")).collect():
        table[a, b] = n
    return table


def _weight(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1))


def likelihood(table: np.ndarray) -> float:
    """Log-likelihood of the class transitions and word emissions, up to a constant that no exchange changes."""
    return _weight(table).sum() - _weight(table.sum(0)).sum() - _weight(table.sum(1)).sum()


def insertion_gains(table: np.ndarray, after: np.ndarray, before: np.ndarray, twice: int) -> np.ndarray:
    """What `likelihood` gains if a unit joins each class, up to the same constant for all.

    `table` leaves the unit out; `after` and `before` say how often each class
    follows and precedes it, and `twice` how often it follows itself.
    """
    added = lambda old, new: _weight(old + new) - _weight(old)
    diagonal = table.diagonal()
    ahead, behind = after.nonzero()[0], before.nonzero()[0]
    gains = added(table[:, ahead], after[ahead]).sum(1) + added(table[behind], before[behind, None]).sum(0)
    gains += added(diagonal, after + before + twice) - added(diagonal, after) - added(diagonal, before)
    return gains - added(table.sum(1) + before, after.sum() + twice) - added(table.sum(0) + after, before.sum() + twice)


def exchange(around: DataFrame, classes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Classes after every unit has moved to the one where it raises the likelihood most.

    Each task sees its own moves at once and those of other tasks in the next round.
    """
    n_classes = len(table)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, counts = classes.copy(), table.copy()
        for batch in batches:
            units = batch["unit"].to_numpy()
            for row, unit in enumerate(units):
                (next_units, next_n), (before_units, before_n) = _around(batch["next"], row), _around(batch["before"], row)
                twice = next_n[next_units == unit].sum()
                after = np.bincount(now[next_units], next_n * (next_units != unit), n_classes)
                before = np.bincount(now[before_units], before_n * (before_units != unit), n_classes)
                for sign in (-1, 1):
                    at = now[unit]
                    counts[at] += sign * after
                    counts[:, at] += sign * before
                    counts[at, at] += sign * twice
                    if sign < 0:
                        np.maximum(counts, 0, out=counts)  # moves of other units may leave the old class with less
                        now[unit] = insertion_gains(counts, after, before, twice).argmax()
            yield pa.record_batch({"unit": units, "class": now[units]})

    moved = classes.copy()
    # One row for each unit, whose number is bounded.
    for unit, new in around.mapInArrow(move, "unit long, class long").collect():
        moved[unit] = new
    return moved


def cluster(around: DataFrame, n_units: int, n_classes: int = CLASSES, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Class of each unit, and how often each class follows each other one.

    The first units start with a class each and all others share the last one.
    """
    classes = np.minimum(np.arange(n_units), n_classes - 1)
    table = class_counts(around, classes, n_classes)
    best = likelihood(table), classes, table
    for _ in range(rounds):
        classes = exchange(around, classes, table)
        table = class_counts(around, classes, n_classes)
        best = max(best, (likelihood(table), classes, table), key=lambda found: found[0])
    return best[1:]


def train(docs: DataFrame, tmp: Scratch, n_classes: int = CLASSES, rounds: int = ROUNDS) -> ClassModel:
    """Fit a model to all whole texts of `docs`, of which only `text` is read.

    Null and blank texts count as texts of no words. Without any text the model
    knows no word, and all classes are equally likely.
    """
    counts = tmp.keep(word_counts(docs), "word-counts")
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    share = lambda one_in: F.col("n") * one_in >= n_tokens
    known = counts.where((share(KNOWN_SHARE) & (F.octet_length("word") <= KNOWN_BYTES)) | (F.col("word") == END)).collect()
    known = sorted(((bytes(word), n) for word, n in known), key=lambda found: (-found[1], found[0]))
    own = Index((word, i) for i, (word, n) in enumerate(known) if n * OWN_SHARE >= n_tokens or word == END)
    own = Index((word, i) for i, word in enumerate(own))
    around = tmp.keep(neighbours(docs, own), "neighbours")
    classes, table = cluster(around, len(own) + ENDINGS, n_classes, rounds)

    size, distinct = table.sum(0), np.bincount(classes[: len(own)], minlength=n_classes)
    ending = F.crc32(F.substring("word", -ENDING_BYTES, ENDING_BYTES)) % ENDINGS
    endings = np.zeros(ENDINGS, np.int64)
    for at, n in counts.groupBy(ending.alias("ending")).count().collect():
        endings[at] = n
    for word in own:
        endings[crc32(word[-ENDING_BYTES:]) % ENDINGS] -= 1
    np.add.at(distinct, classes[len(own) :], endings)

    kinds = (table > 0).sum(1, keepdims=True) + 1
    steps = np.log10((table + kinds * (size + 1) / (size.sum() + n_classes)) / (table.sum(1, keepdims=True) + kinds))
    return ClassModel(
        counts, n_tokens, n_words,
        Index((word, i) for i, (word, _) in enumerate(known)),
        np.concatenate([classes[[own[word] for word, _ in known]], classes[len(own) :]]).astype(np.int64),
        np.log10(np.array([n for _, n in known]) + UNSEEN),
        steps - np.log10(size + UNSEEN * (distinct + 1)),
    )


def score_texts(docs: DataFrame, model: ClassModel, tmp: Scratch) -> DataFrame:
    """Rows (doc_id, n_tokens, n_known, train_tokens, base_score, score), one for each row of `docs`.

    `score` is the log10 probability of a whole text and its end under the model,
    and `base_score` the one that the words' counts alone give. `n_known` tokens
    occur in the training texts. `docs` needs `doc_id` and `text`; other columns
    are ignored, ids may repeat or be null, and null texts have no words.
    """
    index, classes, log_counts, steps = model.index, model.classes, model.log_counts, model.steps

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rare = [], []
            for text in batch["text"]:
                words = tokens(text.as_py())
                units = np.array([index[word] for word in words])
                is_rare = units >= len(index)
                at = classes[units]
                found.append((len(words), log_counts[units[~is_rare]].sum(), steps[np.roll(at, 1), at].sum()))
                rare.append(list(Counter(compress(words, is_rare.tolist())).items()))
            n_tokens, counted, stepped = zip(*found) if found else ((), (), ())
            yield pa.record_batch({
                "row": batch["row"], "doc_id": batch["doc_id"],
                "n_tokens": pa.array(n_tokens, pa.int64()), "counted": pa.array(counted, pa.float64()), "stepped": pa.array(stepped, pa.float64()),
                "rare": pa.array(rare, pa.map_(pa.binary(), pa.int64())),
            })

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    scored = tmp.keep(numbered.mapInArrow(score, "row long, doc_id long, n_tokens long, counted double, stepped double, rare map<binary, long>"), "scored")
    smoothed: Column = F.col("n") + UNSEEN
    rare = scored.select("row", F.explode("rare").alias("word", "times")).join(model.counts, "word")
    rare = rare.groupBy("row").agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(smoothed)).alias("rare_counted"))
    n_rare = F.aggregate(F.map_values("rare"), F.lit(0).cast("long"), lambda total, n: total + n)
    unknown = n_rare - F.coalesce("rare_known", F.lit(0))
    counted = F.col("counted") + F.coalesce("rare_counted", F.lit(0.0)) + unknown * float(np.log10(UNSEEN))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_tokens") - unknown).alias("n_known"), F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * float(np.log10(model.n_tokens + UNSEEN * (model.n_words + 1)))).alias("base_score"),
        (counted + F.col("stepped")).alias("score"),
    )

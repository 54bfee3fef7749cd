"""Groups of words that are spelling variants of each other: one edit apart, and one of them more common.

Two different words are one edit apart exactly if their common prefix and common
suffix together are as long as the longer word but for one character. Then one
of the two is at least half of that, so near words share the first or the last
half, and sorting words by those halves brings them together. The sorted words
are cut into tiles of equal size. Each tile is compared with itself, and with
later tiles as far as its last half goes on there: a half that very many words
share becomes many pairs of tiles, which spread over the tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import Scratch

WORD = re.compile("[a-zÀ-ÿ]+")
MIN_CHARS, MIN_COUNT = 5, 3
#: A word's form is at least so many times as common as the word.
FORM_RATIO = 2
#: Words of a tile, and characters of its matrix, which is as wide as its longest word.
TILE_WORDS, TILE_CHARS = 256, 1 << 22
#: Distinct words that a task counts before it passes the counts on.
MEMORY_WORDS = 500_000


def word_counts(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """Rows (word, n) of the words in whole texts: runs of Latin letters, with A-Z in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def long_enough() -> pa.RecordBatch:
            words = [word for word in seen if len(word) >= min_chars]
            return pa.record_batch({"word": pa.array(words, pa.string()), "n": pa.array([seen[word] for word in words], pa.int64())})

        for batch in batches:
            for text in batch["text"]:
                seen.update(WORD.findall((text.as_py() or "").encode().lower().decode()))  # of bytes, `lower` changes A-Z only
                if len(seen) > MEMORY_WORDS:
                    yield long_enough()
                    seen.clear()
        yield long_enough()

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _sorted_by_halves(words: DataFrame) -> DataFrame:
    """Rows (longer, half, word, n): each word with its first and its last half, in order.

    `longer` is the length of the longer word of a pair, negative for last
    halves; a word takes part in pairs where it is the longer one or one shorter.
    """
    places = []
    for longer in (F.length("word"), F.length("word") + 1):
        half = F.floor(longer / 2).cast("int")
        places += [F.struct(longer.alias("longer"), F.left("word", half).alias("half")), F.struct((-longer).alias("longer"), F.right("word", half).alias("half"))]
    placed = words.select(F.inline(F.array(*places)), "word", "n")
    return placed.repartitionByRange("longer", "half", "word").sortWithinPartitions("longer", "half", "word")


def tiles(words: DataFrame) -> DataFrame:
    """Rows (tile, first, last, longer, word, n): consecutive words as arrays, with the halves at both ends, numbered in order."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def tile() -> pa.RecordBatch:
            longer, halves, found, n = zip(*rows)
            key = lambda at: f"{longer[at]} {halves[at]}"
            return pa.record_batch({
                "first": [key(0)], "last": [key(-1)],
                "longer": pa.array([longer], pa.list_(pa.int32())), "word": pa.array([found], pa.list_(pa.string())), "n": pa.array([n], pa.list_(pa.int64())),
            })

        for batch in batches:
            for row in zip(*[column.to_pylist() for column in batch.columns]):
                rows.append(row)
                if len(rows) == TILE_WORDS or len(rows) * abs(row[0]) >= TILE_CHARS:
                    yield tile()
                    rows = []
        if rows:
            yield tile()

    cuts = _sorted_by_halves(words).mapInArrow(cut, "first string, last string, longer array<int>, word array<string>, n array<long>")
    return cuts.select(F.monotonically_increasing_id().alias("tile"), "*")


def _code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Matrices of the words' code points, padded with zeros after and before the words."""
    left = np.array(words, np.str_).view(np.uint32).reshape(len(words), -1)
    left = left.astype(np.min_scalar_type(left.max()))
    shift = left.shape[1] - np.array([len(word) for word in words])
    return left, np.take_along_axis(left, (np.arange(left.shape[1]) - shift[:, None]) % left.shape[1], 1)


def _shared(a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
    """Number of equal columns, from the first on, of each row of `a` with each row of `b`."""
    equal, length = np.ones((len(a), len(b)), bool), np.zeros((len(a), len(b)), np.int32)
    for at in range(width):
        equal &= a[:, at, None] == b[:, at]
        if not equal.any():
            break
        length += equal
    return length


def near_words(longer_a: np.ndarray, a: list[str], longer_b: np.ndarray, b: list[str]) -> np.ndarray:
    """Which words of two tiles are one edit apart; a pair that shares both halves counts where the first ones meet."""
    both = [*a, *b]
    (left_a, left_b), (right_a, right_b) = (np.split(m, [len(a)]) for m in _code_points(both))
    width = left_a.shape[1]
    prefix, suffix = _shared(left_a, left_b, width), _shared(right_a[:, ::-1], right_b[:, ::-1], width)
    size_a, size_b = (np.array([len(word) for word in words])[:, None] for words in (a, b))
    prefix, suffix = (np.minimum(shared, np.minimum(size_a, size_b.T)) for shared in (prefix, suffix))
    longer = np.maximum(size_a, size_b.T)
    same_place = (longer_a[:, None] == longer_b) & (np.abs(longer_a)[:, None] == longer)
    half = longer // 2
    meets = np.where(longer_a[:, None] > 0, prefix >= half, (suffix >= half) & (prefix < half))
    differs = (size_a != size_b.T) | (prefix < longer)
    return same_place & meets & differs & (prefix + suffix >= longer - 1)


def nearest(words: DataFrame, tmp: Scratch) -> DataFrame:
    """Rows (word, n_near, best) of the words in `words` (word, n) that have near ones; `best` holds the most common (n negative, word)."""
    cuts = tmp.keep(tiles(words), "tiles")
    one, other = (cuts.select(*[F.col(c).alias(f"{c}_{side}") for c in cuts.columns]) for side in "ab")
    own = cuts.select(*[F.col(c).alias(f"{c}_{side}") for side in "ab" for c in ("tile", "longer", "word", "n")])
    pairs = one.join(other, (F.col("last_a") == F.col("first_b")) & (F.col("tile_a") < F.col("tile_b"))).select(*own.columns)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sides = []
                for side in "ab":
                    order = sorted(range(len(row[f"word_{side}"])), key=lambda i: (-row[f"n_{side}"][i], row[f"word_{side}"][i]))
                    sides.append((*(np.array(row[f"{c}_{side}"])[order] for c in ("longer", "n")), [row[f"word_{side}"][i] for i in order]))
                (longer_a, n_a, a), (longer_b, n_b, b) = sides
                near = near_words(longer_a, a, longer_b, b)
                ways = [(near, a, b, n_b)] + ([(near.T, b, a, n_a)] if row["tile_a"] != row["tile_b"] else [])
                for found, words, others, n in ways:
                    hits = np.flatnonzero(found.any(1))
                    best = found[hits].argmax(1)  # the others are in order of their counts
                    yield pa.record_batch({
                        "word": pa.array([words[i] for i in hits], pa.string()), "near": found[hits].sum(1),
                        "other": pa.array([others[i] for i in best], pa.string()), "other_n": n[best],
                    })

    n_tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = own.union(pairs).repartition(n_tasks, "tile_a", "tile_b").mapInArrow(compare, "word string, near long, other string, other_n long")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word")))
    return met.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))


def _roots(forms: DataFrame, tmp: Scratch) -> DataFrame:
    """Rows (word, root) for rows (word, form): where following the forms ends. Each round doubles the steps taken."""
    reached, step = tmp.keep(forms.select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = reached.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        step += 1
        reached = tmp.keep(moved, f"roots-{step}")
        tmp.drop(f"roots-{step - 1}")
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.select("word", "root")


def spelling_variants(docs: DataFrame, tmp: Scratch, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """Rows (word, form, root, n, n_near, form_n), one for each word of at least `min_chars` letters that occurs `min_count` times.

    Near words differ by one inserted, deleted or replaced letter. A word's
    `form` is the most common near word, of several the smallest, if it is at
    least FORM_RATIO times as common as the word; else it is null. `root` is
    where the forms of forms end. `docs` needs `text`; other columns are
    ignored, and null texts have no words.
    """
    words = tmp.keep(word_counts(docs, min_chars, min_count), "words")
    is_form = -F.col("best.n") >= FORM_RATIO * F.col("n")
    found = tmp.keep(
        words.join(nearest(words, tmp), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n")
        ),
        "forms",
    )
    roots = _roots(found.where("form is not null"), tmp)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

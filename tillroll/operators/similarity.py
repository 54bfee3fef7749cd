"""Fuzzy matching of description labels by token-sort similarity.

All work happens on distinct labels and their token-sorted keys, not on lines.

The exact searches compare blocks of keys in vectorised batches: the characters
that two keys share bound their longest common subsequence (LCS), which is
computed only for pairs that can still reach the threshold. Pairs leave the
comparison as labels, so they are never shuffled or joined again.

The approximate search takes candidates from an index of rare groups of
characters and scores them exactly, so it never returns a wrong pair or score.
Its pairs too leave the task that finds them as labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import SIMILARITY_THRESHOLD, SUGGESTION_LIMIT
from tillroll.functions.similarity import candidate_pairs, min_length_ratio, similar_in_blocks, similar_pairs
from tillroll.functions.text import token_sort_key
from tillroll.operators.ranking import numbered
from tillroll.session import shared_dir

#: Keys that are compared with another such block at once.
BLOCK_KEYS = 2048
#: Pairs of labels that leave a comparison in one batch.
BATCH_PAIRS = 1 << 16
#: Tasks over which the comparisons of blocks are spread at most.
MAX_TASKS = 10_000

#: Characters of the groups by which the approximate search finds candidates.
GROUP_CHARS = 4
#: Groups by which a long key is found at most.
KEY_GROUPS = 32


def label_keys(labels: DataFrame, label: str = "label") -> DataFrame:
    """Distinct labels with their token-sort key, checkpointed for reuse by the pair joins."""
    shared_dir(labels.sparkSession)
    return (
        labels.where(F.col(label).isNotNull())
        .select(F.col(label).alias("label"))
        .distinct()
        .withColumn("key", token_sort_key(F.col("label")))
        .checkpoint()
    )


def _verify(cands: DataFrame, table: DataFrame, threshold: int) -> DataFrame:
    """Pairs of labels (label_a < label_b) with their score: those of equal keys in `table`, and candidates that reach the threshold.

    Candidates are scored where they are found, so they are neither shuffled nor stored.
    """
    one, other = (table.select("key", F.col("label").alias(name)) for name in ("l1", "l2"))
    same = one.join(other, "key").where("l1 < l2").select("l1", "l2", F.lit(100).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (batch[name].dictionary_encode() for name in ("key_a", "key_b"))
                rows, scores = similar_pairs(a.dictionary.to_pylist(), b.dictionary.to_pylist(), a.indices.to_numpy(), b.indices.to_numpy(), threshold)
                yield pa.record_batch([batch["label_a"].take(pa.array(rows)), batch["label_b"].take(pa.array(rows)), pa.array(scores)], names=["l1", "l2", "score"])

    pairs = same.unionByName(cands.mapInArrow(score, "l1 string, l2 string, score int"))
    return pairs.select(F.least("l1", "l2").alias("label_a"), F.greatest("l1", "l2").alias("label_b"), "score")


def _comparable(key: str) -> Column:
    """The key, with a character that no key has for the empty one: it is then like itself and like no other."""
    return F.when(F.col(key) == "", "?").otherwise(F.col(key))


def similar_keys(keys: DataFrame, threshold: int = SIMILARITY_THRESHOLD) -> DataFrame:
    """Exact pairs of distinct non-empty keys (key_a < key_b) scoring at least the threshold."""
    distinct = keys.select("key", F.col("key").alias("label")).distinct().where(F.length("key") > 0)
    return compared_labels(distinct, threshold).withColumnsRenamed({"label_a": "key_a", "label_b": "key_b"})


def _meetings(rows: DataFrame) -> DataFrame:
    """Blocks of about BLOCK_KEYS rows, each of which meets itself and every other once: (i, j), and per column its values in both as `<name>_a` and `<name>_b`."""
    spark = rows.sparkSession
    shared_dir(spark)
    n_blocks = rows.count() // BLOCK_KEYS + 1
    block = F.pmod(F.xxhash64("label"), F.lit(n_blocks)).alias("block")
    blocks = rows.groupBy(block).agg(F.collect_list(F.struct(*rows.columns)).alias("rows")).select("block", *[f"rows.{c}" for c in rows.columns]).checkpoint()
    meetings = spark.range(n_blocks).select(F.col("id").alias("i"), F.explode(F.sequence("id", F.lit(n_blocks - 1))).alias("j"))
    side = lambda name, number: blocks.select(F.col("block").alias(number), *[F.col(c).alias(f"{c}_{name}") for c in rows.columns])
    tasks = min(n_blocks * (n_blocks + 1) // 2, MAX_TASKS)
    place = (F.pmod(F.col("i") * n_blocks + F.col("j") - F.floor(F.col("i") * (F.col("i") + 1) / 2), F.lit(tasks))).cast("int")
    return meetings.join(side("a", "i"), "i").join(side("b", "j"), "j").repartitionById(tasks, place)


def compared_labels(keyed: DataFrame, threshold: int) -> DataFrame:
    """Exact pairs of labels (label_a < label_b) whose keys score at least the threshold, from distinct labels with their key.

    Labels are spread over blocks of about BLOCK_KEYS, and each task compares
    whole blocks with each other, so only pairs that pass leave it.
    """
    met = _meetings(keyed.select(_comparable("key").alias("key"), "label"))
    at_once = BATCH_PAIRS

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, key_a, label_a, key_b, label_b in zip(*[batch[name] for name in ("i", "j", "key_a", "label_a", "key_b", "label_b")]):
                x, y, score = similar_in_blocks(key_a.as_py(), key_b.as_py(), threshold)
                if i == j:
                    x, y, score = (part[x < y] for part in (x, y, score))
                for at in range(0, len(x), at_once):
                    now = slice(at, at + at_once)
                    yield pa.record_batch([label_a.values.take(pa.array(x[now])), label_b.values.take(pa.array(y[now])), pa.array(score[now])], names=["l1", "l2", "score"])

    pairs = met.mapInArrow(compare, "l1 string, l2 string, score int")
    return pairs.select(F.least("l1", "l2").alias("label_a"), F.greatest("l1", "l2").alias("label_b"), "score")


def approx_similar_labels(keyed: DataFrame, threshold: int = SIMILARITY_THRESHOLD) -> DataFrame:
    """Most pairs of similar labels, from an inverted index on the rarest groups of characters of each key, scored exactly.

    Similar keys share long stretches, and so most of their rare groups. Two
    keys become candidates if one of the rarer half of the groups of each is the
    same; common groups, which very many keys share, are hardly ever in it. Of a
    long key's rare groups those with the smallest hashes stand for all.
    """
    # Long keys have very many groups, which carry only the key's number.
    table = keyed.where(F.length("key") > 0).select("key").distinct().select(F.monotonically_increasing_id().alias("id"), "key").checkpoint()
    padded = F.concat(F.lit(" "), "key", F.lit(" "))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length("key") + 3 - GROUP_CHARS))
    groups = table.select("id", F.explode(F.array_distinct(F.transform(starts, lambda at: F.substring(padded, at, F.lit(GROUP_CHARS))))).alias("group"))
    holding = groups.groupBy("group").agg(F.count("*").alias("holding")).where("holding > 1")
    by_rarity = F.array_sort(F.collect_list(F.when(F.col("holding") > 1, F.struct("holding", "group"))))
    ranked = groups.join(holding, "group", "left").groupBy("id").agg(F.count("*").alias("groups"), by_rarity.alias("shared"))
    # Groups that no other key has are the rarest, and lead to no one.
    n_rare = F.greatest(F.lit(0), F.ceil(F.col("groups") / 2) - (F.col("groups") - F.size("shared"))).cast("int")
    rare = F.array_sort(F.transform(F.slice("shared", F.lit(1), n_rare), lambda g: F.xxhash64(g["group"])))
    index = ranked.select("id", F.slice(rare, 1, KEY_GROUPS).alias("rare")).where(F.size("rare") > 0).join(table, "id").join(keyed, "key")
    met, ratio, at_once = _meetings(index.select("key", "label", "rare")), min_length_ratio(threshold), BATCH_PAIRS

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, *sides in zip(*[batch[name] for name in ("i", "j", "key_a", "label_a", "rare_a", "key_b", "label_b", "rare_b")]):
                key_a, label_a, rare_a, key_b, label_b, rare_b = (side.values for side in sides)
                x, y = candidate_pairs(key_a, rare_a, key_b, rare_b, ratio)
                if i == j:
                    x, y = x[x < y], y[x < y]
                for at in range(0, len(x), at_once):
                    a, b = pa.array(x[at : at + at_once]), pa.array(y[at : at + at_once])
                    yield pa.record_batch([key_a.take(a), label_a.take(a), key_b.take(b), label_b.take(b)], names=["key_a", "label_a", "key_b", "label_b"])

    return _verify(met.mapInArrow(pair, "key_a string, label_a string, key_b string, label_b string"), keyed, threshold)


def nearest_keys(keys: DataFrame, threshold: int, limit: int) -> DataFrame:
    """Rows (position, other, score): for each key the `limit` most similar other ones that reach the threshold.

    `keys` has distinct keys, numbered from 1 by `position`, which settles ties.
    Blocks of keys that follow each other meet all blocks one after another, the
    closest ones first. Once a key has `limit` matches, the worst of them is its
    new threshold, so fewer and fewer pairs are worth comparing, and only the
    last matches leave the task.
    """
    size, base = BLOCK_KEYS, 1 << 40
    blocks = (
        keys.groupBy(F.floor((F.col("position") - 1) / size).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("position", _comparable("key").alias("key")))).alias("rows"))
        .select("block", "rows.key")
        .checkpoint()
    )
    n_blocks = blocks.count()
    met = (
        blocks.select(F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("i"), "block", "key")
        .repartitionById(max(1, min(n_blocks, MAX_TASKS)), "i")
        .sortWithinPartitions("i", F.abs(F.col("i") - F.col("block")))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for i, meetings in groupby(rows, key=lambda row: row[0].as_py()):
            own = None
            for _, block, others in meetings:
                start, others = block.as_py() * size + 1, others.as_py()
                if own is None:
                    own = others
                    places = np.arange(len(own))
                    # A match is a number that is smaller for a higher score, then for a smaller position.
                    best = np.full((len(own), limit), (100 - threshold) * base + base - 1)
                worst_score, worst_place = 100 - best[:, -1] // base, best[:, -1] % base
                x, y, score = similar_in_blocks(own, others, worst_score + (worst_place < start))
                is_other = start + y != i * size + 1 + x
                owner = np.concatenate([np.repeat(places, limit), x[is_other]])
                match = np.concatenate([best.ravel(), ((100 - score.astype(np.int64)) * base + start + y)[is_other]])
                order = np.lexsort((match, owner))
                best = match[order][np.searchsorted(owner[order], places)[:, None] + np.arange(limit)]
            x, place = np.nonzero(best % base < base - 1)
            match = best[x, place]
            yield pa.record_batch([pa.array(i * size + 1 + x), pa.array(match % base), pa.array((100 - match // base).astype(np.int32))], names=["position", "other", "score"])

    return met.mapInArrow(search, "position bigint, other bigint, score int")


def similar_label_pairs(labels: DataFrame, threshold: int = SIMILARITY_THRESHOLD, approximate: bool = False) -> DataFrame:
    """All unordered pairs of distinct labels scoring at least the threshold."""
    keyed = label_keys(labels)
    return (approx_similar_labels if approximate else compared_labels)(keyed, threshold)


def suggestion_pairs(
    labels: DataFrame, threshold: int = SIMILARITY_THRESHOLD, limit: int = SUGGESTION_LIMIT
) -> DataFrame:
    """Directed (description, match, score) pairs behind the merge suggestions.

    Per label a, all labels b (a itself included) are ranked by score
    descending, then b; of the first `limit`, those scoring at least the
    threshold with a > b are kept.

    Labels of equal keys have the same ranking. It is found once per key, from
    the first `limit` labels of the key itself and of its nearest keys; others
    can never be among the first.
    """
    keyed = label_keys(labels)
    place = F.row_number().over(Window.partitionBy("key").orderBy("label"))
    first = keyed.withColumn("place", place).where(F.col("place") <= limit).groupBy("key").agg(F.array_sort(F.collect_list("label")).alias("labels"))
    first = numbered(first, F.col("labels")[0]).checkpoint()
    near = nearest_keys(first, threshold, limit)
    own = first.select("position", F.col("position").alias("other"), F.lit(100).alias("score"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("score"), F.col("label").alias("match"))))
    top = (
        near.unionByName(own)
        .join(first.select(F.col("position").alias("other"), F.explode("labels").alias("label")), "other")
        .groupBy("position")
        .agg(F.slice(ranked, 1, limit).alias("top"))
        .join(first.select("position", "key"), "position")
    )
    pairs = keyed.join(top, "key").select(F.col("label").alias("description"), F.inline("top"))
    return pairs.where(F.col("description") > F.col("match")).select("description", "match", (-F.col("score")).alias("score"))


def suggest_merges(
    labels: DataFrame, threshold: int = SIMILARITY_THRESHOLD, limit: int = SUGGESTION_LIMIT
) -> DataFrame:
    """One row per (description, score): its kept matches in ascending order joined by ', '."""
    return (
        suggestion_pairs(labels, threshold, limit)
        .groupBy("description", "score")
        .agg(F.array_join(F.array_sort(F.collect_list("match")), ", ").alias("matches"))
    )


def unreviewed_suggestions(pairs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Suggested (description, match) pairs with no current decision in either direction."""
    dec = decisions.select(F.col("description").alias("d1"), F.col("proposed_label").alias("d2"))
    decided = dec.unionByName(dec.select(F.col("d2").alias("d1"), F.col("d1").alias("d2"))).distinct()
    return pairs.join(
        decided, (pairs["description"] == decided["d1"]) & (pairs["match"] == decided["d2"]), "left_anti"
    ).select("description", "match", F.col("score").cast("int").alias("score"))

"""Token-sort scores, merge suggestions, and the pruned pair search against brute force."""

import random
import re
import time
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tillroll.functions.similarity import lcs_lengths, similar_in_blocks
from tillroll.functions.text import strip_outer, token_sort_key
from tillroll.operators import similarity
from tillroll.sources.tables import invoice_lines


def lcs_dp(a, b):
    prev = [0] * (len(b) + 1)
    for x in a:
        cur = [0]
        for j, y in enumerate(b):
            cur.append(prev[j] + 1 if x == y else max(cur[j], prev[j + 1]))
        prev = cur
    return prev[-1]


def test_bit_parallel_lcs_matches_dynamic_program():
    rng = random.Random(3)
    a, b = ([("".join(rng.choice("abc dé") for _ in range(rng.choice([rng.randint(0, 90), 64, 150])))) for _ in range(1000)] for _ in "ab")
    assert lcs_lengths(a, b).tolist() == [lcs_dp(x, y) for x, y in zip(a, b)]


def labels(spark, values):
    return spark.createDataFrame([(v,) for v in values], "label string")


def test_suggestions(spark):
    df = labels(spark, ["Damaged", "damaged", "damages", "wet rusty", "rusty, wet", "missing", "found"])
    got = {(r.description, r.score): r.matches for r in similarity.suggest_merges(df).collect()}
    assert got == {("damaged", 100): "Damaged", ("wet rusty", 100): "rusty, wet", ("damages", 86): "Damaged, damaged"}


def test_partial_match_score(spark):
    got = similarity.similar_label_pairs(labels(spark, ["rusty", "rusty tin"])).collect()
    assert [(r.label_a, r.label_b, r.score) for r in got] == [("rusty", "rusty tin", 71)]


def test_keys(spark):
    df = spark.createDataFrame([("Café, X-7 b",), ("??",)], "s string")
    assert [r[0] for r in df.select(token_sort_key(F.col("s"))).collect()] == ["7 b caf x", ""]


def test_empty_keys_pair_only_with_each_other(spark):
    got = similarity.similar_label_pairs(labels(spark, ["?", "??", "a"])).collect()
    assert [(r.label_a, r.label_b, r.score) for r in got] == [("?", "??", 100)]


def test_pruned_search_equals_brute_force(spark, data_root):
    raw = invoice_lines(spark, f"{data_root}/sf0.01")
    keys = similarity.label_keys(raw.select(strip_outer("description").alias("label")))
    pruned = sorted(tuple(r) for r in similarity.similar_keys(keys).collect())
    every = sorted({r.key for r in keys.collect()} - {""})
    pairs = list(combinations(every, 2))
    scores = [round(Fraction(200 * int(n), len(a) + len(b))) for n, (a, b) in zip(lcs_lengths(*map(list, zip(*pairs))), pairs)]
    assert pruned == [(a, b, s) for (a, b), s in zip(pairs, scores) if s >= 70] and pruned


def test_approximate_pairs_are_exact_and_cover_most(spark, data_root):
    raw = invoice_lines(spark, f"{data_root}/sf0.01")
    lab = raw.select(strip_outer("description").alias("label"))
    exact = {tuple(r) for r in similarity.similar_label_pairs(lab).collect()}
    approx = {tuple(r) for r in similarity.similar_label_pairs(lab, approximate=True).collect()}
    assert approx <= exact
    assert len(approx) >= 0.9 * len(exact)
    assert {p for p in exact if p[2] == 100} <= approx


def plain_score(a, b):
    a, b = (" ".join(sorted(re.sub(r"\W", " ", label).lower().split())) for label in (a, b))
    return 100 if a == b else round(Fraction(200 * lcs_dp(a, b), len(a) + len(b))) if a and b else 0


def plain_suggestions(labels, limit=5):
    """Every label ranked against all labels."""
    score = {(a, b): plain_score(a, b) for a in labels for b in labels}
    for a in labels:
        for b in sorted(labels, key=lambda b: (-score[a, b], b))[:limit]:
            if score[a, b] >= 70 and a > b:
                yield a, b, score[a, b]


def test_suggestions_equal_a_ranking_of_all_labels(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_KEYS", 8)
    rng = random.Random(4)
    words = ["wet", "damaged", "lost", "found", "box", "boxes", "pallet"]
    labels = {" ".join(rng.choices(words, k=rng.randint(1, 4))) for _ in range(60)}
    labels |= {"?", "??", "???", "!", "wet?", "?wet", "wet!", "Wet", "WET?", "wet.", "wet,", "wet;"}  # many labels of equal keys
    table = spark.createDataFrame([(label,) for label in labels], "label string")
    got = [tuple(r) for r in similarity.suggestion_pairs(table).collect()]
    assert sorted(got) == sorted(plain_suggestions(labels))


def test_approximate_search_scores_few_pairs(spark, data_root, monkeypatch):
    seen = []
    verify = similarity._verify

    def counted(cands, table, threshold):
        seen.append((cands.count(), table.count()))
        return verify(cands, table, threshold)

    monkeypatch.setattr(similarity, "_verify", counted)
    lab = invoice_lines(spark, f"{data_root}/sf0.01").select(strip_outer("description").alias("label"))
    similarity.similar_label_pairs(lab, approximate=True)
    (candidates, keys), = seen
    assert 0 < candidates < 0.1 * keys * (keys - 1) / 2


def test_comparing_blocks_costs_little_for_long_and_short_keys():
    rng = random.Random(5)
    words = [f"{rng.choice('abcdefgh')}{rng.randrange(1000)}" for _ in range(500)]  # made up, as are the notes of them
    keys = [" ".join(sorted(rng.choices(words, k=120 if i % 20 == 0 else 3))) for i in range(1000)]
    start = time.process_time()
    i, j, score = similar_in_blocks(keys, keys, 70)
    assert time.process_time() - start < 3  # a million pairs, 2,500 of them of long keys
    picked = rng.sample(range(1000), 40) + [0, 20, 40]
    got = {(x, y): s for x, y, s in zip(i.tolist(), j.tolist(), score.tolist())}
    for x, y in combinations(sorted(set(picked)), 2):
        expected = round(Fraction(200 * lcs_dp(keys[x], keys[y]), len(keys[x]) + len(keys[y])))
        assert got.get((x, y), 0) == (expected if expected >= 70 else 0)


def test_pairs_of_labels_are_not_shuffled_once_found(spark):
    pairs = similarity.similar_label_pairs(labels(spark, ["wet", "Wet", "wet box", "wet boxes"]))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("MapInArrow")]
    assert {(r.label_a, r.label_b, r.score) for r in pairs.collect()} == {("Wet", "wet", 100), ("wet box", "wet boxes", 88)}


def test_approximate_pairs_are_scored_where_they_are_found(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_KEYS", 2)
    # Made-up notes, two of them long.
    long = " ".join(f"pallet{i} arrived wet" for i in range(60))
    pairs = similarity.similar_label_pairs(labels(spark, ["wet", "Wet", "?", "??", "damaged in transit", "damaged in transits", long, f"{long} again"]), approximate=True)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("Union")]
    found = plan.index("MapInArrow")
    assert "Exchange" not in plan[found : plan.index("MapInArrow", found + 1)]
    assert {(r.label_a, r.label_b, r.score) for r in pairs.collect()} == {("?", "??", 100), ("Wet", "wet", 100), ("damaged in transit", "damaged in transits", 97), (long, f"{long} again", 100)}


def test_nearest_labels_over_several_blocks_break_ties_by_label(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_KEYS", 4)
    notes = {f"coded {n:02}" for n in range(30)}  # made-up notes with many equal scores
    got = [tuple(r) for r in similarity.suggestion_pairs(labels(spark, notes)).collect()]
    assert sorted(got) == sorted(plain_suggestions(notes))


def test_open_suggestions_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_KEYS", 4)
    notes = {f"coded {n:02}" for n in range(20)}  # made-up notes
    (a, b, _), *still_open = sorted(plain_suggestions(notes))
    decided = spark.createDataFrame([(b, a)], "description string, proposed_label string")
    got = similarity.unreviewed_suggestions(similarity.suggestion_pairs(labels(spark, notes)), decided).collect()
    assert sorted(tuple(r) for r in got) == still_open

"""Class-based language model: against plain counts and sums, and as a distribution over all words."""

import random
from collections import Counter
from math import isclose, log10

import numpy as np

from tillroll.llm import class_model

TONGUES = ("ka lo mi ne pu ra si tu".split(), "bra kle dri fno gru hle plo tri".split())


def made_up_texts(n, rng):
    """Invented texts, each in one of two languages; their words take turns between two kinds."""
    word = lambda tongue, i: tongue[rng.randrange(4) + 4 * (i % 2)] * rng.choice((1, 1, 1, 2))
    return [" ".join(word(TONGUES[t % 2], i) for i in range(rng.randint(1, 30))) for t in range(n)]


def plain_base(texts, train):
    """Each text's log10 probability from the counts of its words alone."""
    seen = Counter(w for t in train for w in [*t.lower().split(), ""])
    total = sum(seen.values()) + 0.1 * (len(seen) + 1)
    return [sum(log10((seen[w] + 0.1) / total) for w in [*t.lower().split(), ""]) for t in texts], seen


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def test_gain_of_a_move_is_the_difference_in_likelihood():
    rng = np.random.default_rng(1)
    for _ in range(20):
        words, classes, unit = rng.integers(0, 9, 200), rng.integers(0, 4, 9), int(rng.integers(0, 9))
        a, b = np.roll(words, 1), words

        def counts(of, kept=slice(None)):
            found = np.zeros((4, 4))
            np.add.at(found, (of[a[kept]], of[b[kept]]), 1)
            return found

        without = counts(classes, (a != unit) & (b != unit))
        after = np.bincount(classes[b[(a == unit) & (b != unit)]], minlength=4)
        before = np.bincount(classes[a[(b == unit) & (a != unit)]], minlength=4)
        gains = class_model.insertion_gains(without, after, before, ((a == unit) & (b == unit)).sum())
        moved = [class_model.likelihood(counts(np.where(np.arange(9) == unit, c, classes))) for c in range(4)]
        assert np.ptp(gains - moved) < 1e-6


def test_scores_rest_on_exact_counts_and_beat_them(spark, scratch, monkeypatch):
    rng = random.Random(2)
    train, other = made_up_texts(400, rng), made_up_texts(60, rng) + ["", "unknown words here", "Ka KA ka"]
    want, seen = plain_base(other, train)
    for known_share in (class_model.KNOWN_SHARE, 20):  # with 20, the counts of most words are joined
        monkeypatch.setattr(class_model, "KNOWN_SHARE", known_share)
        model = class_model.train(table(spark, train), scratch, n_classes=6)
        rows = sorted(class_model.score_texts(table(spark, other), model, scratch).collect())
        assert len(rows) == len(other)
        for row, text, base in zip(rows, other, want):
            words = [*text.lower().split(), ""]
            assert isclose(row.base_score, base, rel_tol=1e-9)
            assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in seen for w in words), sum(seen.values()))
        assert sum(r.score for r in rows[:60]) > 0.8 * sum(r.base_score for r in rows[:60])


def test_probabilities_of_all_next_words_add_up_to_one(spark, scratch):
    train = made_up_texts(200, random.Random(3))
    model = class_model.train(table(spark, train), scratch, n_classes=5)
    classes = model.classes[[model.index[w] for w in model.index]]
    for before in range(5):
        known = sum(10 ** (model.steps[before, c] + n) for c, n in zip(classes, model.log_counts))
        unknown = sum(10 ** model.steps[before] * class_model.UNSEEN)
        assert isclose(known + unknown, 1, rel_tol=1e-9)


def test_odd_rows_and_empty_tables(spark, scratch, odd_documents):
    model = class_model.train(odd_documents, scratch, n_classes=4)
    rows = class_model.score_texts(odd_documents, model, scratch).collect()
    assert len(rows) == odd_documents.count() and all(r.n_known == r.n_tokens and r.score < 0 for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id < 3} == {1}
    assert class_model.score_texts(odd_documents.limit(0), model, scratch).count() == 0
    empty = class_model.train(odd_documents.limit(0), scratch, n_classes=4)
    assert all(r.n_known == 0 and r.base_score == 0 and r.score < 0 for r in class_model.score_texts(odd_documents, empty, scratch).collect())

"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from tillroll.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(words):
    """Each word's form, root, count, number of near words and the form's count."""
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    root = lambda word: root(form[word]) if form[word] else word
    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("tile_words", [spelling.TILE_WORDS, 15])
def test_variants_equal_those_of_all_pairs(spark, scratch, monkeypatch, tile_words):
    monkeypatch.setattr(spelling, "TILE_WORDS", tile_words)  # with small tiles, halves go on over many of them
    rng = random.Random(3)
    words = ["".join(rng.choices("abé", k=rng.randint(4, 8))) for _ in range(3000)]
    words += [f"letter{'s' * more}" for more in range(6) for _ in range(3 << more)]  # forms of forms
    texts = [" ".join(words[i : i + 50]).replace("a", "A") for i in range(0, len(words), 50)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    want = expected(words)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs, scratch).collect()}
    assert got == want and want["letter"][1] == "letter" + "s" * 5


def test_odd_rows_and_empty_tables(spark, scratch, odd_documents):
    rows = spelling.spelling_variants(odd_documents, scratch, min_chars=1, min_count=1).collect()
    assert {r.word for r in rows} == {"one", "a", "b", "c", "d", "e", "café", "x" * 5000, "word"}
    assert {r.word: r.n_near for r in rows}["a"] == 4
    assert spelling.spelling_variants(odd_documents.limit(0), scratch).count() == 0

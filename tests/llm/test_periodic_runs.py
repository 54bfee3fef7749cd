"""Periodic runs against a search that tries every period."""

import random

import numpy as np

from tillroll.llm.periodic_runs import collapsed, find_runs, periodic_runs, run_summary, sorted_suffixes


def plain_runs(words, min_length):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(min_length, 2 * q):
                found.setdefault((start, end + q - start), q)  # smaller periods come first
            start = max(end, start + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


def test_runs_equal_those_of_every_period():
    rng = random.Random(1)
    for _ in range(3000):
        words = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(0, 40))]
        if words and rng.random() < 0.4:
            words = (words[: rng.randint(1, len(words))] * 9)[: rng.randint(1, 60)] + words
        min_length = rng.choice([2, 3, 5, 12])
        assert find_runs(np.array(words, np.int64), min_length) == plain_runs(words, min_length)


def test_suffixes_are_in_order_and_share_what_they_say():
    ids = np.random.default_rng(2).integers(0, 3, 200)
    order, common = sorted_suffixes(ids)
    suffixes = [ids[at:].tolist() for at in order]
    assert suffixes == sorted(suffixes)
    for one, other, n in zip(suffixes, suffixes[1:], common):
        assert one[:n] == other[:n] and one[n : n + 1] != other[n : n + 1]


def test_first_period_of_each_run_stays():
    words = "say it again and again and again and again and again and again then stop".split()
    runs = find_runs(np.unique(words, return_inverse=True)[1])
    assert runs == []
    words = "say " + "it again " * 7 + "then stop stop"
    found = find_runs(np.unique(words.split(), return_inverse=True)[1])
    assert found == [(1, 14, 2)] and " ".join(collapsed(words.split(), found)) == "say it again then stop stop"


def test_summary_of_odd_rows(spark, odd_documents):
    rows = run_summary(periodic_runs(odd_documents)).collect()
    assert len(rows) == odd_documents.count()
    assert all(r.n_runs == 0 and r.start is None and r.exponent_milli is None for r in rows if r.doc_id < 7)
    long = next(r for r in rows if r.length == 40_000)
    assert (long.n_runs, long.start, long.period, long.exponent_milli) == (1, 0, 1, 40_000_000)
    assert periodic_runs(odd_documents.limit(0)).count() == 0

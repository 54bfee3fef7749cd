"""Source mixing and packing: targets, shares, and every token in exactly one place."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tillroll.llm import mixing, packing
from tillroll.llm.tokens import default_tokenizer, text_encoder


def sources(spark, sizes):
    """Made-up documents of the given numbers of words, by source."""
    rows = [(s, n) for s, counts in sizes.items() for n in counts]
    return spark.createDataFrame([(i, "w " * n, s) for i, (s, n) in enumerate(rows)], "doc_id long, text string, source string")


def test_mix_meets_its_targets(spark):
    sizes = {"a": range(1, 200), "b": range(1, 300), "c": range(5, 90), None: range(1, 20)}
    docs = sources(spark, sizes)
    rows = mixing.mix(docs.repartition(7)).collect()
    total, small = sum(map(sum, sizes.values())), 3 * sum(sizes[None])
    # Weights 5, 2, 1, 5; the source without a name is full at three times its size, and the others share the rest.
    want = {"a": (total - small) * 5 / 8, "b": (total - small) * 2 / 8, "c": (total - small) / 8, None: small}
    taken = defaultdict(int)
    for r in rows:
        taken[r.source] += r.copies * r.size
        assert np.isclose(r.target, want[r.source]) and 0 <= r.copies <= 3
    assert all(abs(taken[s] - want[s]) <= 0.005 * want[s] for s in sizes)
    assert sorted(map(tuple, mixing.mix(docs.repartition(2)).select("doc_id", "copies").collect())) == sorted((r.doc_id, r.copies) for r in rows)


def test_mix_that_misses_its_targets_fails(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="off their targets"):
        mixing.mix(sources(spark, {"a": range(1, 200), "b": range(1, 300)}))


def test_mixed_documents_are_repeated_rows(spark, odd_documents):
    copies = Counter()
    for r in mixing.mix(odd_documents).collect():
        copies[r.doc_id] = max(copies[r.doc_id], r.copies)
    mixed = mixing.mixed_documents(odd_documents)
    assert mixed.columns == odd_documents.columns
    rows = Counter(r.doc_id for r in odd_documents.collect())
    assert Counter(r.doc_id for r in mixed.collect()) == +Counter({i: n * copies[i] for i, n in rows.items()})
    assert mixing.mix(odd_documents.limit(0)).count() == 0


def test_packing_places_every_token_once(spark, odd_documents, scratch):
    encoder = text_encoder(default_tokenizer())
    pieces = packing.pack(odd_documents, scratch, window=64, quantum=8).collect()
    n_tokens = sum(p.length for p in pieces)
    at = sorted((p.sequence_id * 64 + p.offset, p.length) for p in pieces)
    assert at[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(at, at[1:])) and sum(at[-1]) == n_tokens
    assert all(p.offset + p.length <= 64 for p in pieces)
    ids = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        ids[p.doc_id].append(p)
    for r in odd_documents.where("doc_id < 9").collect():
        want = [*np.frombuffer(encoder.encode(r.text), encoder.dtype).tolist(), 1]
        assert np.frombuffer(b"".join(p.ids for p in ids[r.doc_id]), "<u4").tolist() == want
    assert packing.pack(odd_documents.limit(0), scratch).count() == 0


def test_every_window_has_the_target_shares():
    schedule = packing.Schedule(np.array([60_000, 30_000, 10_000]), np.array([1.0, 2.0, 1.0]), window=1000, quantum=10)
    sent = np.stack([schedule.sent(np.arange(41), np.full(41, q)) for q in range(3)], 1)
    per_window = np.diff(sent, axis=0)
    assert (abs(per_window - np.array([250, 500, 250])) <= 10).all()


def test_large_sources_keep_their_shares_among_many_small_ones(spark, scratch):
    docs = sources(spark, {"a": [200] * 40, "b": [200] * 40, **{f"small {i}": [3] for i in range(20)}, None: [3]})
    names = [r.source for r in docs.select("source").distinct().collect()]
    for weights, share in ((None, 0.5), ({n: {"a": 3.0, "b": 1.0}.get(n, 0.001) for n in names}, 0.75)):
        pieces = packing.pack(docs.coalesce(1), scratch, weights=weights, window=500, quantum=10, max_queues=4).collect()
        queues = {p.queue for p in pieces}
        assert {"=a", "=b"} < queues and len(queues) <= 4
        held = defaultdict(Counter)
        for p in pieces:
            held[p.sequence_id][p.queue] += p.length
        for i in range(10):
            assert abs(held[i]["=a"] / 500 - share) < 0.05

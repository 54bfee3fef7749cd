"""SimHash and embedding near-duplicates against comparisons of all pairs."""

import numpy as np
import pytest
import xxhash

from tillroll.llm import near_vectors, simhash
from tillroll.llm.components import connected_components


def groups_of(nodes, links):
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_rings(spark, scratch):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 201), (201, 202), (202, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), scratch).collect()
    assert {r.node: r.component for r in found} == groups_of({n for link in links for n in link}, links)
    assert connected_components(spark.createDataFrame([], "a long, b long"), scratch).count() == 0


def test_fingerprint_counts_every_shingle():
    text = "The cat sat. The cat sat. A dog ran"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) % (1 << 64) == want
    assert simhash.fingerprint("One two") % (1 << 64) == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("crowd", [simhash.CROWD, 3])
def test_fingerprint_groups_equal_those_of_all_pairs(spark, scratch, crowd):
    rng = np.random.default_rng(8)
    prints = {0, -1}
    for centre in rng.integers(-(1 << 62), 1 << 62, 25).tolist():
        for _ in range(12):
            flipped = sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 4), replace=False))
            prints.add(centre ^ flipped)
    near = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) % (1 << 64)).bit_count() <= simhash.MAX_DISTANCE]
    links = [(r.a, r.b) for r in simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "print long"), scratch, crowd).collect()]
    assert groups_of(prints, links) == groups_of(prints, near)


def test_one_document_of_each_group_stays(spark, odd_documents, scratch):
    found = simhash.near_duplicates(odd_documents, scratch).collect()
    assert len(found) == odd_documents.count()
    component = {r.doc_id: r.component_id for r in found}
    assert component[0] == component[1] == component[2] == 0 and component[4] == 3 and component[6] == 5
    kept = simhash.one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component.values()))
    assert simhash.one_of_each(odd_documents.limit(0)).count() == 0


@pytest.mark.parametrize("shard_vectors", [near_vectors.SHARD_VECTORS, 60])
def test_vector_links_equal_those_of_all_pairs(spark, scratch, shard_vectors):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 16))
    vectors = np.concatenate([centres, centres[:20] + rng.normal(0, 0.1, (20, 16)), centres[0] + rng.normal(0, 0.05, (150, 16)), centres[:5], 3 * centres[:5]])
    rows = [(i, v.tolist(), i % 2 if i < 60 else 0) for i, v in enumerate(vectors)]
    n = len(rows)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0], [float("inf")] * 16]
    rows += [(n + i, v, 0) for i, v in enumerate(odd)] + [(n + 7, vectors[0].tolist(), None)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, id string").repartition(5)
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(table, scratch, shard_vectors=shard_vectors).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = [(a, b) for a in range(n) for b in range(a) if rows[a][2] == rows[b][2] and units[a] @ units[b] >= near_vectors.MIN_COSINE]
    degree = np.bincount(np.array(links).ravel(), minlength=len(rows))
    groups = groups_of(range(len(rows)), links)
    assert found == {i: (degree[i], groups[i]) for i in range(len(rows))}


def test_no_vectors(spark, scratch):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_vectors.near_vectors(empty, scratch).count() == 0


@pytest.mark.parametrize("crowd", [0, 500])
@pytest.mark.parametrize("own", [True, False])
def test_beam_widens_until_it_finds_vectors_outside_large_groups(monkeypatch, crowd, own):
    rng = np.random.default_rng(5)
    vectors = np.concatenate([rng.normal(size=(300, 32)), rng.normal(size=32) + rng.normal(0, 0.01, (crowd, 32))])
    vectors = rng.permutation(vectors / np.linalg.norm(vectors, axis=1)[:, None])
    shard = near_vectors.Shard(np.arange(len(vectors)), np.ones(len(vectors), int), vectors)
    lonely = (vectors @ vectors.T >= 0.98).sum(1) == 1
    search = shard.graph.search

    def search_that_needs_a_wide_beam(queries, width, own=None):
        ids, near = search(queries, width, own)
        return ids, np.where(lonely[ids] & (width < 64), -2, near)

    monkeypatch.setattr(shard.graph, "search", search_that_needs_a_wide_beam)
    queries = vectors if own else rng.permutation(vectors[~lonely]) if crowd else -vectors
    assert near_vectors._beam_width(shard, queries, own, 0.98) == 64

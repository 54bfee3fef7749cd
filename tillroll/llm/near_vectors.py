"""Near-duplicate embeddings: a small-world graph per shard, searched by every vector of the same label.

Equal vectors are merged first and count as often as they occur. The distinct
vectors of a label are dealt into shards of bounded size. Each shard builds its
graph and looks up its own vectors; if a label has several shards, their graphs
are saved in the shared folder and each pair of shards is compared by one task.
The beam is widened until an audit against brute force finds enough. What the
graph proposes is checked by cosine in double precision. Groups of any size are
counted and joined where they are found, so no task emits all pairs of a group.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.small_world import SmallWorld
from tillroll.llm.storage import Scratch, filesystem

MIN_COSINE = 0.98
#: Distinct vectors of a shard, about.
SHARD_VECTORS = 20_000
#: First beam width; doubled until the audit passes.
BEAM = 16
#: Vectors that an audit looks up, and the share of a vector's links that the graph must find on average.
AUDITED, MIN_RECALL = 200, 0.99
#: Room for rounding errors of single precision when the graph proposes vectors.
SLACK = 1e-5
#: Vectors looked up together.
TOGETHER = 1000

FOUND = "node long, root long, links long, kind string, shard int, file string"


class Shard:
    """Vectors of one label: ids, how often each occurs, and unit vectors in double precision."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, units: np.ndarray, layers: list[np.ndarray] | None = None):
        self.ids, self.copies, self.units = ids, copies, units
        self.graph = SmallWorld(units.astype(np.float32), layers)

    def save(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, ids=self.ids, copies=self.copies, units=self.units, **{f"layer{i}": links for i, links in enumerate(self.graph.layers)})
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> Shard:
        with np.load(io.BytesIO(data)) as saved:
            return cls(saved["ids"], saved["copies"], saved["units"], [saved[f"layer{i}"] for i in range(len(saved.files) - 3)])


class _Groups:
    """Joins nodes into groups; `root` leads from a node towards its group's first node."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def top(self, node: int) -> int:
        while self.root[node] != node:
            node = self.root[node]
        return int(node)

    def join(self, nodes: np.ndarray) -> None:
        tops = {self.top(r) for r in np.unique(self.root[nodes]).tolist()}
        self.root[list(tops)] = self.root[nodes] = min(tops)


def _neighbours(shard: Shard, queries: np.ndarray, own: np.ndarray | None, width: int, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each query that has any: the nodes of `shard` with a cosine of at least `least`, itself included if it is one."""
    single = queries.astype(np.float32)
    ids, near = shard.graph.search(single, width, own)
    close = near >= least - SLACK
    for i in np.flatnonzero(close.sum(1) > (own is not None)).tolist():
        nodes = ids[i, close[i]]
        if close[i].all():  # the beam is full of links, so there may be more
            nodes = shard.graph.within(single[i], nodes, least - SLACK)
        yield i, nodes[shard.units[nodes] @ queries[i] >= least]


def _probes(shard: Shard, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of few links in `shard`, and for each a made-up vector that is just near enough to link with it."""
    rng = np.random.default_rng(len(shard.ids))
    order, some = rng.permutation(len(shard.ids)), np.zeros(0, np.int64)
    for at in range(0, len(order), AUDITED):
        nodes = order[at : at + AUDITED]
        few = (shard.units[nodes] @ shard.units.T >= least).sum(1) < BEAM
        some = np.append(some, nodes[few])[:AUDITED]
        if len(some) == AUDITED:
            break
    units = shard.units[some]
    aside = rng.normal(size=units.shape)
    aside -= (aside * units).sum(1, keepdims=True) * units
    aside /= np.maximum(np.sqrt((aside**2).sum(1, keepdims=True)), 1e-9)
    cosine = min(1.0, least + SLACK)
    return some, cosine * units + np.sqrt(1 - cosine**2) * aside


def _beam_width(shard: Shard, queries: np.ndarray, own: bool, least: float) -> int:
    """The smallest beam that finds MIN_RECALL of an audited vector's links on average; the whole shard always does.

    Links are rare in many shards, and most can lie in one large group. So
    vectors outside such groups are also looked up from made-up near copies.
    """
    if len(shard.ids) <= BEAM:
        return BEAM
    some = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))
    true = (queries[some] @ shard.units.T >= least).sum(1) - own
    nodes, probes = _probes(shard, least)
    width = BEAM
    while width < len(shard.ids):
        found = np.zeros(len(some))
        for i, near in _neighbours(shard, queries[some], some if own else None, width, least):
            found[i] = len(near) - own
        met = sum(nodes[i] in near for i, near in _neighbours(shard, probes, None, width, least))
        linked = true > 0
        if (found[linked] / true[linked]).sum() >= MIN_RECALL * linked.sum() and met >= MIN_RECALL * len(nodes):
            break
        width *= 2
    return width


def compare(shard: Shard, other: Shard | None, least: float) -> dict[str, np.ndarray]:
    """Links within `shard`, or from all vectors of `other` to it: each linked node's first group member and number of links."""
    asking = other or shard
    offset = len(shard.ids) if other else 0
    ids, copies = (np.concatenate([shard.ids, other.ids]), np.concatenate([shard.copies, other.copies])) if other else (shard.ids, shard.copies)
    links, groups = np.zeros(len(ids), np.int64), _Groups(len(ids))
    width = _beam_width(shard, asking.units, other is None, least)
    for at in range(0, len(asking.ids), TOGETHER):
        queries = asking.units[at : at + TOGETHER]
        own = None if other else np.arange(at, at + len(queries))
        for i, nodes in _neighbours(shard, queries, own, width, least):
            query = offset + at + i
            if other is None:
                nodes = nodes[nodes < query]  # each pair once, so that both ends count the same links
            if len(nodes):
                links[query] += copies[nodes].sum()
                links[nodes] += copies[query]
                groups.join(np.append(nodes, query))
    linked = np.flatnonzero(links)
    return {"node": ids[linked], "root": ids[[groups.top(n) for n in linked.tolist()]] if len(linked) else ids[:0], "links": links[linked]}


def _found(rows: dict, kind: str | None = None, shard: int | None = None, file: str | None = None) -> pa.RecordBatch:
    n = len(rows["node"])
    return pa.record_batch({
        **{name: pa.array(values, pa.int64()) for name, values in rows.items()},
        "kind": pa.array([kind] * n, pa.string()), "shard": pa.array([shard] * n, pa.int32()), "file": pa.array([file] * n, pa.string()),
    })


def _unit_rows(vectors: pa.Array, size: int) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.sqrt((rows**2).sum(1, keepdims=True))


def _shard_links(distinct: DataFrame, folder: str, least: float, shard_vectors: int) -> DataFrame:
    """Links within every shard; for labels of several shards also a row with the file that holds each shard."""

    def within_shard(key: tuple, table: pa.Table) -> pa.Table:
        kind, size, shards, number = (k.as_py() for k in key)
        # Shuffled, as the graph wants nodes in random order; by id first, so that reruns agree.
        ids = table["id"].to_numpy()
        order = np.argsort(ids, kind="stable")[np.random.default_rng(len(ids)).permutation(len(ids))]
        shard = Shard(ids[order], table["copies"].to_numpy()[order], _unit_rows(table["vector"].combine_chunks(), size)[order])
        batches = [_found(compare(shard, None, least))]
        if shards > 1:
            files, root = filesystem(folder)
            files.create_dir(root, recursive=True)
            name = f"{uuid.uuid4().hex}.npz"
            with files.open_output_stream(f"{root}/{name}") as out:
                out.write(shard.save())
            batches.append(_found({"node": [None], "root": [None], "links": [None]}, f"{kind}/{size}", number, name))
        return pa.Table.from_batches(batches)

    kinds = distinct.groupBy("kind", "size").agg(F.ceil(F.count("*") / shard_vectors).cast("int").alias("shards"))
    dealt = distinct.join(kinds, ["kind", "size"]).withColumn("number", F.pmod(F.xxhash64("id", F.lit("shard")), "shards").cast("int"))
    return dealt.groupBy("kind", "size", "shards", "number").applyInArrow(within_shard, FOUND)


def _links_between(saved: DataFrame, folder: str, least: float) -> DataFrame:
    """Links between the shards of each label."""

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = filesystem(folder)

        def load(name: str) -> Shard:
            with files.open_input_file(f"{root}/{name}") as data:
                return Shard.load(data.readall())

        for batch in batches:
            for file, other in zip(batch["file"].to_pylist(), batch["other"].to_pylist()):
                yield _found(compare(load(file), load(other), least))

    others = saved.select("kind", F.col("shard").alias("later"), F.col("file").alias("other"))
    pairs = saved.join(others, "kind").where("later > shard").select("file", "other")
    return pairs.repartition("file", "other").mapInArrow(between, FOUND)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(vectors: DataFrame, tmp: Scratch, min_cosine: float = MIN_COSINE, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Rows (vec_id, n_links, component_id), one per input row.

    `vectors` needs `vec_id`, `embedding` and `label`; other columns are
    ignored. Vectors of the same label and length are linked if their cosine is
    at least `min_cosine`; `n_links` counts the other rows linked to a row, and
    `component_id` is the smallest `vec_id` that links reach. Rows without a
    label, and vectors that are null, empty, zero or have a null or non-finite
    component, link with nothing. Repeated rows link like other equal vectors.
    An empty table gives an empty result.
    """
    vector = F.col("embedding").cast("array<double>")
    # Two hashes tell distinct vectors apart, so that vectors themselves need not be compared or moved twice.
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string").alias("kind"), vector.alias("vector"))
    usable = F.col("kind").isNotNull() & _usable(F.col("vector"))
    rows = rows.withColumn("hashes", F.when(usable, F.struct(F.xxhash64("kind", "vector").alias("x"), F.xxhash64("vector", "kind").alias("y"))))
    merged = rows.where("hashes is not null").groupBy("hashes").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("kind").alias("kind"), F.first("vector").alias("vector")
    )
    distinct = tmp.keep(merged.withColumn("size", F.size("vector")), "distinct-vectors")
    folder = f"{tmp.root}/steps/graphs"
    found = tmp.keep(_shard_links(distinct.drop("hashes"), folder, min_cosine, shard_vectors), "shard-links")
    saved, links = found.where("file is not null"), found.where("file is null")
    if not saved.isEmpty():
        links = links.union(tmp.keep(_links_between(saved, folder, min_cosine), "links-between"))
    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")), tmp)
    counts = links.groupBy(F.col("node").alias("id")).agg(F.sum("links").alias("links"))
    groups = distinct.select("hashes", "id", "copies").join(counts, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
    groups = groups.select("hashes", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    alone = rows.where("hashes is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return rows.where("hashes is not null").select("vec_id", "hashes").join(groups, "hashes").select("vec_id", "n_links", "component_id").union(alone)

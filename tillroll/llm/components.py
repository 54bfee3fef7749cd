"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import Scratch


def _to_smallest(links: DataFrame, keep_larger: bool, tmp: Scratch, name: str) -> DataFrame:
    """Link the neighbours of every node, larger ones or smaller ones, to the smallest node around it.

    The smallest neighbours are stored before they are joined. Joined as they
    come, they would be spread by node already, and Spark could not split a node
    with very many links.
    """
    smallest = tmp.keep(links.groupBy("a").agg(F.min("b").alias("root")), f"smallest-{name}")
    linked = links.join(smallest, "a").withColumn("root", F.least("a", "root"))
    ends = linked.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")) if keep_larger else (
        linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b")).where("a != b")
    )
    moved = tmp.keep(ends.distinct(), name)
    tmp.drop(f"smallest-{name}")
    return moved


def connected_components(links: DataFrame, tmp: Scratch) -> DataFrame:
    """Rows (node, component) of all nodes in `links` (columns `a`, `b`); a component is its smallest node.

    Large-star and small-star steps alternate until nothing changes. They never
    hold more links than there were at first, and each node's neighbours meet
    only in aggregates and in joins that Spark can split.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b")
    stars, before, step = tmp.keep(both.distinct(), "links-0"), None, 0
    while True:
        step += 1
        both = stars if step == 1 else stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both, True, tmp, f"larger-{step}")
        tmp.drop(f"links-{step - 1}")
        stars = _to_smallest(larger, False, tmp, f"links-{step}")
        tmp.drop(f"larger-{step}")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
        before = now
